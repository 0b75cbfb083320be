"""Readers for a data directory, where each Parquet table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.model import MESSAGE_SCHEMA, TICKET_FIELDS, TICKET_SCHEMA
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.sources.batch_size import with_file_limit

# Explicit schemas avoid scanning file footers for schema inference, and streaming reads require them.
SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "ticket_messages": MESSAGE_SCHEMA,
    "ticket_files": "file_name string, line_no bigint, line_text string",
    "request_samples": "sample_id bigint, request_type string, request string",
    "routing_rules": "rule_id bigint, request_type string, target_team string, valid_from timestamp",
    "sla_rules": "rule_id bigint, priority string, target_hours int, valid_from timestamp",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "sensor_events": (
        "record_id bigint, received_at timestamp, device_id bigint, event_time timestamp, event_kind string, "
        "quantity string, unit string, raw_value double, log_level string, log_text string"
    ),
    "sensor_units": (
        "quantity string, unit string, unit_factor double, unit_shift double, lowest_raw double, highest_raw double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read the six ticket fields from a plain Parquet table or the latest snapshot of a versioned table."""
    if VersionedTable.lies_at(spark, path):
        return VersionedTable.open(spark, path).read().select(*TICKET_FIELDS)
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream the named table, starting with its existing files and picking up new ones as they arrive.

    Streaming `ticket_messages` substitutes for the topic when no broker is available. `options` are passed to
    Spark's file source; `maxFilesPerTrigger` or `maxBytesPerTrigger` controls the micro-batch size.
    """
    # The file source rejects a path to a single file but accepts a glob that matches only that file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**with_file_limit(spark, options))
        .parquet(glob_pattern)
    )
