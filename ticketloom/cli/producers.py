"""Commands that generate tickets and publish to the ticket topic."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.cli.arguments import (
    Commands,
    add_command,
    add_connector_options,
    instant,
    stop_on_signal,
)
from ticketloom.settings import Settings
from ticketloom.sinks.kafka import Publisher
from ticketloom.sources import synthetic
from ticketloom.sources.tables import SCHEMAS, read_tickets
from ticketloom.streaming.base import supervise
from ticketloom.workspace import new_folder


def register(subparsers: Commands) -> None:
    """Register the producer subcommands."""
    produce_parser = add_command(subparsers, "produce", _produce)
    volume_group = produce_parser.add_mutually_exclusive_group()
    volume_group.add_argument(
        "--rate",
        type=int,
        default=1,
        help="tickets per second, until stopped; default: 1",
    )
    volume_group.add_argument(
        "--rows", type=int, help="send this many tickets at once and exit"
    )

    publish_parser = add_command(subparsers, "publish", _publish)
    publish_parser.add_argument("tickets", help="the Parquet table of tickets")

    generate_parser = add_command(subparsers, "generate", _generate)
    generate_parser.add_argument("output", help="the new Parquet folder")
    generate_parser.add_argument(
        "--rows", type=int, required=True, help="how many tickets"
    )

    for parser in (produce_parser, publish_parser):
        parser.add_argument(
            "--to-folder",
            metavar="FOLDER",
            help="write the records there instead of to Kafka",
        )
        add_connector_options(parser)
        parser.set_defaults(needs_broker=lambda args: args.to_folder is None)
    now = datetime.now(UTC)
    for parser in (produce_parser, generate_parser):
        parser.add_argument(
            "--seed",
            type=int,
            default=int(now.timestamp()),
            help="default: new on each run",
        )
        parser.add_argument(
            "--start",
            type=instant,
            default=now,
            help="the time of the first of --rows tickets",
        )
        parser.add_argument(
            "--samples",
            help="a Parquet table of request samples; default: built-in texts",
        )


def _create_publisher(args: Namespace) -> Publisher:
    if args.to_folder:
        return Publisher.to_folder(args.to_folder)
    return Publisher.to_topic(Settings.from_environment(), **dict(args.option))


def _load_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.samples:
        return spark.read.schema(SCHEMAS["request_samples"]).parquet(args.samples)
    return synthetic.built_in_samples(spark)


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic tickets to the topic, at a fixed rate or as a single batch."""
    publisher = _create_publisher(args)
    samples_df = _load_samples(spark, args)
    if args.rows is not None:
        publisher.send(
            synthetic.generate_batch(samples_df, args.rows, args.seed, args.start)
        )
        return
    writer = publisher.writer(
        synthetic.generate_stream(samples_df, args.rate, args.seed),
        new_folder(spark, "producer"),
    )
    with stop_on_signal() as stop_event:
        supervise([writer.start()], stop_event)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a ticket table to the topic as keyed JSON records."""
    _create_publisher(args).send(read_tickets(spark, args.tickets))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a table of valid synthetic tickets, deterministic for a given seed and start time."""
    synthetic.generate_batch(
        _load_samples(spark, args), args.rows, args.seed, args.start
    ).write.parquet(args.output)
