"""Batch commands that write and maintain stored tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from ticketloom.cli.arguments import Commands, add_command, instant
from ticketloom.cli.topic import add_topic_arguments, read_message_table
from ticketloom.jobs.cleaning import ValidatedTicketStore
from ticketloom.jobs.customer_sketches import CustomerSketches
from ticketloom.jobs.daily_store import DailyStore
from ticketloom.jobs.loading import load_exports, merge_exports
from ticketloom.jobs.reconciliation import reconcile
from ticketloom.jobs.replay import ReplayStore
from ticketloom.learning.labels import train
from ticketloom.model import ENRICHED_SCHEMA
from ticketloom.sinks.files import FileSink
from ticketloom.sources.exports import read_export_lines
from ticketloom.sources.kafka import time_range_options
from ticketloom.sources.tables import read_table, read_tickets

_MAX_DAYS_SHOWN = 31


def register(subparsers: Commands) -> None:
    """Register the batch subcommands."""
    parser = add_command(subparsers, "load", _load)
    parser.add_argument("exports", help="a JSON Lines file, or a folder of them")
    parser.add_argument("table", help="the folder of the ticket table")

    parser = add_command(subparsers, "merge", _merge)
    parser.add_argument(
        "tickets", help="the Parquet table that the first merge starts from"
    )
    parser.add_argument("exports", help="a JSON Lines file, or a folder of them")
    parser.add_argument("table", help="the folder of the merged table")

    parser = add_command(subparsers, "validate", _validate)
    parser.add_argument("tickets", help="the Parquet table of tickets")
    parser.add_argument(
        "store", help="the folder of the clean store and the quarantine"
    )

    parser = add_command(subparsers, "recover", _recover)
    parser.add_argument("store", help="the folder that `validate` wrote")

    parser = add_command(subparsers, "store", _store)
    parser.add_argument("tickets", help="the Parquet table of tickets")
    parser.add_argument("store", help="the folder of the daily store")

    parser = add_command(subparsers, "compact", _compact)
    parser.add_argument("json", help="the json folder that `enrich` writes")
    parser.add_argument("store", help="the folder of the daily store")

    parser = add_command(subparsers, "backfill", _backfill)
    parser.add_argument("store", help="the folder of the daily store")
    parser.add_argument("first_day", type=date.fromisoformat)
    parser.add_argument("last_day", type=date.fromisoformat)
    parser.add_argument(
        "rules", help="the data folder that holds routing_rules and sla_rules"
    )

    parser = add_command(subparsers, "sketch", _sketch)
    parser.add_argument(
        "tickets", help="a Parquet table of tickets that have not been added before"
    )
    parser.add_argument("store", help="the folder of the sketches")
    parser.add_argument(
        "load_no",
        type=int,
        help="a number that rises from load to load, such as 20260413",
    )

    parser = add_command(subparsers, "train", _train)
    parser.add_argument("tickets", help="the Parquet table of tickets")
    parser.add_argument("models", help="the new folder of the classifiers")

    parser = add_command(subparsers, "replay", _replay)
    parser.add_argument("start", type=instant, help="inclusive")
    parser.add_argument("end", type=instant, help="exclusive")
    parser.add_argument("output", help="a folder apart from those of the live jobs")
    add_topic_arguments(parser)

    parser = add_command(subparsers, "reconcile", _reconcile)
    parser.add_argument("tickets", help="the Parquet table of tickets")
    parser.add_argument(
        "output", help="the folder for the tickets that only the topic holds"
    )
    add_topic_arguments(parser)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Enrich tickets from JSON Lines exports and write them to a table."""
    load_exports(spark, args.exports, args.table)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert tickets from export files into a table, inserting missing tickets and applying corrections."""
    merged_df = merge_exports(
        read_tickets(spark, args.tickets),
        read_export_lines(spark, args.exports),
        args.table,
    )
    merged_df.groupBy("merge_action").count().show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split a ticket table into a clean store and a quarantine."""
    ValidatedTicketStore(spark, args.store).load(read_tickets(spark, args.tickets))


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable quarantined tickets and move them to the clean store."""
    ValidatedTicketStore(spark, args.store).recover()


def _store(spark: SparkSession, args: Namespace) -> None:
    """Enrich a ticket table and write it partitioned by creation date."""
    DailyStore(spark, args.store).load(read_tickets(spark, args.tickets))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the enrichment job's small JSON files into a few Parquet files per day."""
    DailyStore(spark, args.store).compact(
        FileSink(spark, args.json, ENRICHED_SCHEMA, "json")
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range of a daily store using effective-dated routing and SLA rules."""
    rule_dfs = (
        read_table(spark, args.rules, name) for name in ("routing_rules", "sla_rules")
    )
    DailyStore(spark, args.store).backfill(args.first_day, args.last_day, *rule_dfs)


def _sketch(spark: SparkSession, args: Namespace) -> None:
    """Add tickets to each team's daily distinct-customer sketches."""
    CustomerSketches(spark, args.store).add(
        read_tickets(spark, args.tickets), args.load_no
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train request type and priority classifiers on a ticket table and save them for `triage`."""
    train(read_tickets(spark, args.tickets), args.models)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a time range of the topic: decode, enrich and store its messages."""
    messages_df = read_message_table(
        spark, args, **time_range_options(args.start, args.end)
    )
    ReplayStore(spark, args.output).run(messages_df, args.start, args.end)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the topic with a ticket table, print the latest daily results and write the missing tickets."""
    daily_summary_df = reconcile(
        read_message_table(spark, args), read_tickets(spark, args.tickets), args.output
    )
    daily_summary_df.orderBy("created_date", ascending=False).show(_MAX_DAYS_SHOWN)
