"""Replay a time range of the topic as a bounded batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.model import ENRICHED_SCHEMA, POSITION_SCHEMA
from ticketloom.operators.enrichment import enrich
from ticketloom.operators.records import decode
from ticketloom.sinks.folders import Folder
from ticketloom.sinks.versioned import VersionedTable


def resolve_offset_ranges(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Resolve `start` (inclusive) and `end` (exclusive) to offsets for each partition, as a broker would.

    A timestamp resolves to the lowest offset that arrived at or after it. Partitions with no messages at or
    after `start` are omitted, and those with none at or after `end` are read through their last message.
    """
    offset = F.col("msg_offset")
    start_offset, end_offset = (
        F.min(F.when(F.col("msg_timestamp") >= F.lit(timestamp), offset))
        for timestamp in (start, end)
    )
    return (
        messages.groupBy("msg_partition")
        .agg(
            start_offset.alias("start_offset"),
            F.coalesce(end_offset, F.max(offset) + 1).alias("end_offset"),
        )
        .filter(F.col("start_offset").isNotNull())
    )


def filter_by_offset_ranges(messages: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Return the messages within the ranges from `resolve_offset_ranges`.

    A first pass over partitions, offsets and timestamps finds the earliest and latest arrival times. Filtering
    on those bounds lets the payload scan skip the rest of the topic's history.
    """
    offset = F.col("msg_offset")
    arrival_time = F.col("msg_timestamp")
    in_range = (F.col("start_offset") <= offset) & (offset < F.col("end_offset"))
    in_range_df = messages.join(offset_ranges, "msg_partition").filter(in_range)
    bounds = in_range_df.agg(
        F.unix_micros(F.min(arrival_time)), F.unix_micros(F.max(arrival_time))
    ).first()
    return in_range_df.filter(
        arrival_time.between(
            *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
        )
    )


class ReplayStore:
    """Storage for replayed `tickets` and their source offset `ranges`, isolated from any streaming job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if (Folder(spark, root) / "_checkpoint").exists():
            raise ValueError(
                f"{root} belongs to a streaming job; replay into a folder of its own."
            )
        self.tickets = VersionedTable(
            spark, f"{root}/tickets", f"{POSITION_SCHEMA}, {ENRICHED_SCHEMA}"
        )
        self.ranges = VersionedTable(
            spark,
            f"{root}/ranges",
            "msg_partition bigint, start_offset bigint, end_offset bigint",
        )

    def run(self, messages: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """Decode, enrich, store and return the messages in the offset ranges for `start` to `end`."""
        self.ranges.publish(resolve_offset_ranges(messages, start, end))
        self.tickets.publish(
            enrich(decode(filter_by_offset_ranges(messages, self.ranges.read())))
        )
        return self.tickets.read()
