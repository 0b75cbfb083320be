"""Data quality reports for tickets and payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import (
    digest,
    explode_values,
    first_match,
    share_of_group,
)
from ticketloom.functions.payloads import (
    extract_json_keys,
    infer_field_types,
    extract_type_markers,
)
from ticketloom.functions.text import tidy_code
from ticketloom.functions.times import utc_date
from ticketloom.model import (
    PRIORITIES,
    REQUEST_TYPES,
    ROUTING,
    SLA_HOURS,
    TICKET_FIELDS,
)
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.validation import decode_and_validate
from ticketloom.workspace import materialize


def audit_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Check ticket id uniqueness, returning one row with the total, non-null and distinct counts."""
    counts = tickets.agg(
        F.count("*").alias("n_rows"),
        F.count("ticket_id").alias("n_tickets"),
        F.count_distinct("ticket_id").alias("n_distinct_ids"),
    )
    return counts.withColumn(
        "all_unique", F.col("n_tickets") == F.col("n_distinct_ids")
    )


def find_duplicate_ids(tickets: DataFrame) -> DataFrame:
    """Find duplicate ticket ids and classify each as a redelivery, an edit or an id collision.

    Most ids are unique, so a first pass over the id column filters those out. The remaining rows are aggregated
    by version, then origin, then id, so each step combines map-side even for a heavily skewed id.
    """
    origin_keys = ["ticket_id", "customer_id", "created_at"]
    duplicate_kind = first_match(
        {"collision": F.col("n_origins") > 1, "edited": F.col("n_versions") > 1},
        "redelivered",
    )
    id_counts = tickets.dropna(subset="ticket_id").groupBy("ticket_id").count()
    duplicate_ids = materialize(
        id_counts.filter(F.col("count") > 1).drop("count"), "repeated-ids"
    )
    return (
        join_skewed(tickets, duplicate_ids, ["ticket_id"], "left_semi")
        .groupBy(*origin_keys, digest("request", "request_type", "priority"))
        .count()
        .groupBy(*origin_keys)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .groupBy("ticket_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            F.count("*").alias("n_origins"),
        )
        .withColumn("kind", duplicate_kind)
    )


def profile_fields(tickets: DataFrame) -> DataFrame:
    """Profile each ticket field: null, empty and distinct counts, lengths, and the most frequent value."""
    value, row_count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), row_count)
    profile = (
        tickets.unpivot([], list(TICKET_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .groupBy("field_name")
        .agg(
            F.sum(F.when(value.isNull(), row_count)).alias("n_null"),
            F.sum(F.when(value == "", row_count)).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            (F.sum(F.length(value) * row_count) / F.sum(non_null_count)).alias(
                "mean_length"
            ),
            F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))[
                "value"
            ].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    fields = tickets.sparkSession.range(1, numPartitions=1).select(
        explode_values(TICKET_FIELDS).alias("field_name")
    )
    return fields.join(profile, "field_name", "left").fillna(
        0, ["n_null", "n_empty", "n_distinct"]
    )


def find_default_fallbacks(tickets: DataFrame) -> DataFrame:
    """Report unknown request types and priorities, their intended values, and whether the default was wrong."""

    def is_listed(
        value: Column, request_types: list[str], priorities: list[str]
    ) -> Column:
        is_request_type = F.col("field_name") == "request_type"
        is_match = F.when(is_request_type, value.isin(request_types)).otherwise(
            value.isin(priorities)
        )
        return F.coalesce(is_match, F.lit(False))

    known_values = list(REQUEST_TYPES), list(PRIORITIES)
    mapped_values = list(ROUTING.entries), list(SLA_HOURS.entries)
    normalized = tidy_code("raw_value")
    return (
        tickets.unpivot(
            "customer_id", ["request_type", "priority"], "field_name", "raw_value"
        )
        .filter(~is_listed(F.col("raw_value"), *known_values))
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        .withColumn(
            "meant_value", F.when(is_listed(normalized, *known_values), normalized)
        )
        .withColumn("harmed", is_listed(F.col("meant_value"), *mapped_values))
    )


def count_daily_outcomes(messages: DataFrame) -> DataFrame:
    """Return the count and share of valid messages and of each reject reason per arrival date."""
    return (
        decode_and_validate(messages)
        .groupBy(
            utc_date("msg_timestamp").alias("arrival_date"),
            F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
        )
        .agg(F.count("*").alias("n_messages"))
        .withColumn("day_share", share_of_group("n_messages", "arrival_date"))
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type, when it was first and last seen, and whether the schema expects it.

    Payloads have few distinct schemas, so messages are aggregated by schema before exploding into fields.
    """
    by_schema = messages.groupBy(
        extract_json_keys("msg_value").alias("keys"),
        extract_type_markers("msg_value").alias("initials"),
    )
    return (
        by_schema.agg(
            F.count("*").alias("n_messages"),
            F.min("msg_timestamp").alias("first_arrival"),
            F.max("msg_timestamp").alias("last_arrival"),
        )
        .select("*", F.inline(infer_field_types(F.col("keys"), F.col("initials"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .withColumn(
            "expected",
            F.col("field_name").isin(*TICKET_FIELDS) & (F.col("json_type") == "string"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find export files with the same lines, in the same order, as a `first_file` whose name sorts earlier.

    Each file is fingerprinted by two sums of 64-bit hashes of its numbered lines. Sums combine map-side, so
    files never need to be reassembled.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "line_no", "line_text").cast("decimal(38, 0)"))
        for seed in range(2)
    ]
    fingerprints = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.array(*hash_sums).alias("content")
    )
    canonical_files = fingerprints.groupBy("n_lines", "content").agg(
        F.min("file_name").alias("first_file")
    )
    return (
        join_skewed(fingerprints, canonical_files, ["n_lines", "content"])
        .filter(F.col("file_name") != F.col("first_file"))
        .select("file_name", "first_file", "n_lines")
    )
