"""Ticket ingestion queries: generate, publish, decode, validate, enrich and store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.jobs.cleaning import ValidatedTicketStore
from ticketloom.model import POSITION_FIELDS, ROUTED_FIELDS, TICKET_FIELDS
from ticketloom.operators.enrichment import enrich, with_created_time
from ticketloom.operators.records import RECORD_SCHEMA, decode
from ticketloom.operators.rules import TEAM_RULES, apply_rules
from ticketloom.operators.volume import count_tickets
from ticketloom.sinks.kafka import Publisher
from ticketloom.sources.folder_topic import stream_folder_topic
from ticketloom.sources.synthetic import generate_batch
from ticketloom.sources.tables import read_table, stream_table, table_path
from ticketloom.streaming.enrichment import (
    SINKS,
    PointInTimeSlaEnrichment,
    Enrichment,
    Quarantine,
    TeamDispatcher,
)
from ticketloom.streaming.intake import FileIngestion
from ticketloom.streaming.redeliveries import DistinctTickets
from ticketloom.workspace import new_folder


def generate_tickets(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    start: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Generate deterministic synthetic tickets for load tests, matching the ticket table's row count."""
    row_count = read_table(spark, data_dir, "tickets").count()
    return generate_batch(
        read_table(spark, data_dir, "request_samples"), row_count, seed, start
    )


def publish_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ticket table to a file-backed topic, then read back and decode the records."""
    topic_dir = new_folder(spark, "topic")
    Publisher.to_folder(topic_dir).send(read_table(spark, data_dir, "tickets"))
    records = spark.read.schema(RECORD_SCHEMA).parquet(topic_dir)
    string_cols = (
        F.col(name).cast("string").alias(f"record_{name}") for name in records.columns
    )
    return decode(records, "value").select(*string_cols, *TICKET_FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the six ticket fields of each message; all are null if the payload is not a JSON object."""
    return decode(read_table(spark, data_dir, "ticket_messages")).select(
        *POSITION_FIELDS, *TICKET_FIELDS
    )


def validate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ticket table into a clean store and a quarantine, and return both with `reject_reason`."""
    store = ValidatedTicketStore(spark, new_folder(spark, "checked"))
    store.load(read_table(spark, data_dir, "tickets"))
    all_tickets = store.clean().unionByName(store.quarantine())
    return all_tickets.select(
        *TICKET_FIELDS, F.col("first_reason").alias("reject_reason")
    )


def enrich_tickets(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Add the support team, SLA in hours and processing time to each ticket."""
    return enrich(read_table(spark, data_dir, "tickets"), now=now)


def route_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each ticket by the rule effective at its creation time, falling back to the built-in rule."""
    tickets = with_created_time(read_table(spark, data_dir, "tickets"))
    routed = apply_rules(
        tickets, read_table(spark, data_dir, "routing_rules"), TEAM_RULES
    )
    return routed.select(
        "ticket_id", "created_at", "request_type", "rule_id", "support_team"
    )


def stream_enrich_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job: enrich each message and write it to JSON Lines files and the console."""
    job = Enrichment(spark, new_folder(spark, "enriched"))
    return job.catch_up(stream_table(spark, data_dir, "ticket_messages")).read()


def stream_enrich_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job with a typed Parquet sink."""
    job = Enrichment(spark, new_folder(spark, "enriched"), sinks=["parquet"])
    return job.catch_up(stream_table(spark, data_dir, "ticket_messages")).read()


def stream_fanout_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to JSON, Parquet and console sinks, and count the records in each file sink."""
    job = Enrichment(spark, new_folder(spark, "enriched"), sinks=SINKS)
    return job.catch_up(
        stream_table(spark, data_dir, "ticket_messages")
    ).stored_counts()


def stream_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish the ticket table, enrich the records and count the stored tickets."""
    topic_dir = new_folder(spark, "topic")
    Publisher.to_folder(topic_dir).send(read_table(spark, data_dir, "tickets"))
    job = Enrichment(spark, new_folder(spark, "enriched"), sinks=["parquet"])
    return count_tickets(job.catch_up(stream_folder_topic(spark, topic_dir)).read())


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and store valid messages, quarantine invalid ones, and return both with `reject_reason`."""
    job = Quarantine(spark, new_folder(spark, "screened"))
    stored = job.catch_up(stream_table(spark, data_dir, "ticket_messages")).read()
    return stored.select(
        *POSITION_FIELDS, "ticket_id", "reject_reason", "support_team", "sla_hours"
    )


def stream_sla_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message with the SLA effective at its creation time, falling back to the built-in SLA."""
    job = PointInTimeSlaEnrichment(
        spark, new_folder(spark, "dated-slas"), table_path(data_dir, "sla_rules")
    )
    stored = job.catch_up(stream_table(spark, data_dir, "ticket_messages")).read()
    return stored.select(
        *POSITION_FIELDS, "ticket_id", "priority", "rule_id", "sla_hours"
    )


def stream_dispatch_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to its team's directory and read back the output of all five teams."""
    job = TeamDispatcher(spark, new_folder(spark, "teams"))
    return (
        job.catch_up(stream_table(spark, data_dir, "ticket_messages"))
        .read()
        .select(*POSITION_FIELDS, *ROUTED_FIELDS)
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store valid tickets, regardless of how often or how late they are redelivered."""
    job = DistinctTickets(spark, new_folder(spark, "distinct"))
    return (
        job.catch_up(stream_table(spark, data_dir, "ticket_messages"))
        .read()
        .select(*ROUTED_FIELDS)
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and report blank, malformed, invalid and valid lines per file."""
    job = FileIngestion(spark, new_folder(spark, "intake"))
    return job.catch_up(stream_table(spark, data_dir, "ticket_files")).read()
