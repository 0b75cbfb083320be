"""Health reports for the ticket topic: partition skew, offset gaps, keys, late messages and outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import digest, floor_div
from ticketloom.functions.times import (
    MINUTE,
    micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from ticketloom.model import POSITION_FIELDS, TICKET_FIELDS
from ticketloom.operators.enrichment import with_created_time
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import (
    time_bucket,
    with_previous,
    with_running_aggregate,
)
from ticketloom.operators.records import decode
from ticketloom.operators.validation import filter_valid, decode_and_validate
from ticketloom.workspace import materialize

# A topic has few partitions, so offsets are bucketed to parallelize operations that run in offset order.
_OFFSETS_PER_BUCKET = 1 << 17


def _offset_bucket() -> Column:
    return floor_div(F.col("msg_offset"), _OFFSETS_PER_BUCKET)


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's offsets, arrival times, volume and load relative to the mean."""
    return (
        messages.groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("msg_timestamp").alias("first_arrival"),
            F.max("msg_timestamp").alias("last_arrival"),
            F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("payload_bytes"),
            F.count_if(F.col("msg_key").isNull()).alias("n_null_keys"),
        )
        .withColumn(
            "load_ratio",
            F.col("n_messages") / F.avg("n_messages").over(Window.partitionBy()),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition, with the arrival times before and after each gap."""
    offsets = messages.select(*POSITION_FIELDS, "msg_timestamp")
    return (
        with_previous(offsets, ["msg_partition"], ["msg_offset"], _offset_bucket())
        .select(
            "msg_partition",
            (F.col("previous.msg_offset") + 1).alias("gap_first"),
            (F.col("msg_offset") - 1).alias("gap_last"),
            (F.col("msg_offset") - F.col("previous.msg_offset") - 1).alias("n_missing"),
            F.col("previous.msg_timestamp").alias("arrival_before"),
            F.col("msg_timestamp").alias("arrival_after"),
        )
        .filter(F.col("n_missing") > 0)
    )


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Find tickets with no ordering guarantee due to null keys, mismatched keys or multiple partitions."""
    key = F.col("msg_key")
    return (
        decode(messages, fields=["ticket_id"])
        .filter(F.col("ticket_id") != "")
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(key.isNull()).alias("n_unkeyed"),
            F.count_if(key != F.col("ticket_id").cast("binary")).alias("n_miskeyed"),
            F.count_distinct("msg_partition").alias("n_partitions"),
        )
        .filter(
            (F.col("n_unkeyed") > 0)
            | (F.col("n_miskeyed") > 0)
            | (F.col("n_partitions") > 1)
        )
    )


def count_late_by_watermark(
    messages: DataFrame,
    watermark_minutes: Sequence[int] = (0, 1, 10, 60, 1440),
    max_clock_skew: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count tickets that lag their partition's running maximum event time by more than each watermark delay.

    Tickets dated more than `max_clock_skew` after their arrival are excluded, since a single future timestamp
    would make all subsequent tickets look late.
    """
    event_times = materialize(
        with_created_time(decode(messages, fields=["created_at"]))
        .filter(
            F.col("created_time") <= shift_timestamp("msg_timestamp", max_clock_skew)
        )
        .select(*POSITION_FIELDS, "created_time"),
        "creation-times",
    )
    agg_cols = {"newest": "created_time"}
    with_max = with_running_aggregate(
        event_times, ["msg_partition"], "msg_offset", _offset_bucket(), F.max, agg_cols
    )
    counts = _count_above_thresholds(
        with_max, micros_between("created_time", "newest"), watermark_minutes
    )
    return counts.toDF("wait_minutes", "n_messages", "n_late", "late_share")


def count_duplicates_beyond_retention(
    messages: DataFrame, retention_minutes: Sequence[int] = (1, 10, 60, 1440, 10080)
) -> DataFrame:
    """Count duplicates of valid tickets whose delay after the original exceeds each retention period."""
    arrival = F.col("msg_timestamp")
    valid = filter_valid(decode_and_validate(messages))
    arrivals = materialize(
        valid.select(digest(*TICKET_FIELDS).alias("ticket"), arrival), "arrivals"
    )
    duplicated_tickets = (
        arrivals.groupBy("ticket")
        .agg(F.min(arrival).alias("first_arrival"), F.count("*").alias("n_arrivals"))
        .filter(F.col("n_arrivals") > 1)
    )
    # Duplicates may share the original's timestamp, so subtract the original from the zero-delay count.
    delay_counts = (
        join_skewed(arrivals, duplicated_tickets, ["ticket"])
        .groupBy("ticket", micros_between("first_arrival", arrival).alias("delay"))
        .count()
    )
    weight = F.col("count") - (F.col("delay") == 0).cast("int")
    counts = _count_above_thresholds(
        delay_counts, F.col("delay"), retention_minutes, weight
    )
    return counts.toDF("memory_minutes", "n_copies", "n_beyond", "beyond_share")


def _count_above_thresholds(
    df: DataFrame, duration: Column, thresholds: Sequence[int], weight: Column | int = 1
) -> DataFrame:
    """Return the weighted row total and the count and share of rows above each threshold.

    `duration` is in microseconds and `thresholds` are in minutes.
    """

    def weighted_count(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, weight)))

    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("minutes"),
            weighted_count(F.lit(True)).alias("all"),
            weighted_count(duration > micros(threshold * MINUTE)).alias("beyond"),
        )
        for threshold in thresholds
    ]
    counts = df.agg(F.array(*threshold_aggs).alias("limits")).select(F.inline("limits"))
    return counts.withColumn("share", F.try_divide("beyond", "all"))


def find_longest_idle_periods(
    messages: DataFrame, limit: int = 20, lookahead: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find the longest idle periods and count the messages that arrive within `lookahead` after each."""
    arrivals = messages.select("msg_timestamp")
    longest_first = [F.desc("silence_micros"), "silence_start"]
    idle_periods = (
        with_previous(
            arrivals.distinct(), [], ["msg_timestamp"], time_bucket("msg_timestamp")
        )
        .filter(F.col("previous").isNotNull())
        .select(
            F.col("previous.msg_timestamp").alias("silence_start"),
            F.col("msg_timestamp").alias("silence_end"),
            micros_between("previous.msg_timestamp", "msg_timestamp").alias(
                "silence_micros"
            ),
        )
        .orderBy(*longest_first)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*longest_first)).alias("silence_rank"),
            "*",
        )
    )
    # A lookahead window spans at most two buckets of the same length, so at most 2 * `limit` rows are broadcast.
    first_bucket = period_number("silence_end", lookahead)
    buckets = idle_periods.withColumn(
        "period", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    return (
        arrivals.join(
            F.broadcast(buckets),
            period_number("msg_timestamp", lookahead) == F.col("period"),
        )
        .filter(
            micros_between("silence_end", "msg_timestamp").between(
                0, micros(lookahead) - 1
            )
        )
        .groupBy(*idle_periods.columns)
        .agg(F.count("*").alias("n_after"))
    )
