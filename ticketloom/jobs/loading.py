"""Load and upsert export files into a ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.model import ENRICHED_SCHEMA, TICKET_SCHEMA
from ticketloom.operators.enrichment import enrich
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.operators.validation import filter_valid, decode_and_validate
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.sources.exports import read_exports
from ticketloom.workspace import materialize

# Ticket IDs can collide, so these three columns form a composite key. An export may update the other three.
_IDENTITY_COLUMNS = ["ticket_id", "customer_id", "created_at"]
_CONTENT_COLUMNS = ["request", "request_type", "priority"]


def load_exports(spark: SparkSession, exports_path: str, table_path: str) -> DataFrame:
    """Enrich tickets from JSON Lines files, publish them to `table_path` and return the resulting table."""
    table = VersionedTable(spark, table_path, ENRICHED_SCHEMA)
    table.publish(enrich(read_exports(spark, exports_path)))
    return table.read()


def merge_exports(
    tickets: DataFrame, export_lines: DataFrame, table_path: str
) -> DataFrame:
    """Upsert the valid `export_lines` into the table at `table_path` and return the resulting table.

    Version 0 is a copy of `tickets`, which is not modified. Each merge publishes a new version, so an
    interrupted merge leaves the previous version intact.
    """
    table = VersionedTable(
        tickets.sparkSession, table_path, f"{TICKET_SCHEMA}, merge_action string"
    )
    if not table.versions():
        table.publish(tickets.withColumn("merge_action", F.lit("kept")))
    table.publish(apply_corrections(table.read(), get_latest_lines(export_lines)))
    return table.read()


def get_latest_lines(export_lines: DataFrame) -> DataFrame:
    """Return the `content` of each ticket's latest valid line, by file name and then line number."""
    latest_content = F.max_by(
        F.struct(*_CONTENT_COLUMNS), F.struct("file_name", "line_no")
    )
    return (
        filter_valid(decode_and_validate(export_lines, "line_text"))
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(latest_content.alias("content"))
    )


def apply_corrections(
    tickets: DataFrame, corrections: DataFrame, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Upsert `corrections` from `get_latest_lines` into `tickets`, tagging each row with its `merge_action`.

    Tickets ruled out by a Bloom filter pass through without a shuffle. The rest are counted by key to identify
    inserts and hot keys, which have at least `hot_key_threshold` rows. Hot keys are joined separately to avoid
    skew in the main join.
    """
    old_content = F.struct(*_CONTENT_COLUMNS)
    new_content = F.col("content")
    corrections = materialize(corrections, "corrections")
    candidates_df, unmatched_df = split_by_presence(
        tickets.select(*_IDENTITY_COLUMNS, *_CONTENT_COLUMNS),
        corrections,
        *_IDENTITY_COLUMNS,
    )
    is_hot_key = F.col("count") >= hot_key_threshold
    key_counts_df = (
        candidates_df.groupBy(*_IDENTITY_COLUMNS)
        .count()
        .join(corrections, _IDENTITY_COLUMNS, "full")
    )
    merge_keys_df = materialize(
        key_counts_df.filter(new_content.isNotNull() | is_hot_key), "identities"
    )
    hot_keys_df = merge_keys_df.filter(is_hot_key)

    if hot_keys_df.isEmpty():
        joined_df = join_skewed(candidates_df, merge_keys_df, _IDENTITY_COLUMNS, "left")
    else:
        hot_keys_df = materialize(hot_keys_df, "floods")
        non_skewed_df = join_skewed(
            join_skewed(candidates_df, hot_keys_df, _IDENTITY_COLUMNS, "left_anti"),
            merge_keys_df,
            _IDENTITY_COLUMNS,
            "left",
        )
        joined_df = non_skewed_df.unionByName(
            join_skewed(candidates_df, hot_keys_df, _IDENTITY_COLUMNS)
        )
    merge_action = F.when(
        new_content.isNull() | new_content.eqNullSafe(old_content), "kept"
    ).otherwise("updated")
    existing_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *_IDENTITY_COLUMNS,
        F.coalesce(new_content, old_content).alias("content"),
        merge_action.alias("merge_action"),
    )
    inserted_df = (
        merge_keys_df.filter(F.col("count").isNull())
        .drop("count")
        .withColumn("merge_action", F.lit("inserted"))
    )
    return existing_df.unionByName(inserted_df).select(
        *_IDENTITY_COLUMNS, "content.*", "merge_action"
    )
