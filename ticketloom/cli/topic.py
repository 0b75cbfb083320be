"""Message source selection for commands: Kafka, a stored message table or a folder-backed topic."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from ticketloom.cli.arguments import add_connector_options
from ticketloom.settings import Settings
from ticketloom.sources.folder_topic import read_folder_topic, stream_folder_topic
from ticketloom.sources.kafka import read_topic, stream_topic
from ticketloom.sources.tables import read_table, stream_table


def add_topic_arguments(parser: ArgumentParser) -> None:
    """Add the arguments that select the message source."""
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data",
        metavar="FOLDER",
        help="read ticket_messages of this data folder, not Kafka",
    )
    source_group.add_argument(
        "--from-folder",
        metavar="FOLDER",
        help="read what --to-folder publishes there, not Kafka",
    )
    add_connector_options(parser)
    parser.set_defaults(needs_broker=lambda args: not (args.data or args.from_folder))


def message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the selected source as a streaming DataFrame, starting from the earliest message."""
    options = dict(args.option)
    if args.data:
        return stream_table(spark, args.data, "ticket_messages", **options)
    if args.from_folder:
        return stream_folder_topic(spark, args.from_folder, **options)
    return stream_topic(spark, Settings.from_environment(), **options)


def read_message_table(
    spark: SparkSession, args: Namespace, **kafka_options: str
) -> DataFrame:
    """Read the selected source's current messages as a batch DataFrame."""
    if args.data:
        return read_table(spark, args.data, "ticket_messages")
    if args.from_folder:
        return read_folder_topic(spark, args.from_folder)
    return read_topic(
        spark, Settings.from_environment(), **kafka_options | dict(args.option)
    )
