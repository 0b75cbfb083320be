"""Sessionization of tickets by customer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import HOUR, MINUTE, period_number, shift_timestamp
from ticketloom.streaming.event_time import filter_timely_messages
from ticketloom.streaming.periods import TimePartitionedJob


class CustomerSessions(TimePartitionedJob):
    """Group each customer's tickets into sessions that end after more than `gap` of inactivity.

    Tickets in the same time bucket of length `gap` always share a session, so they are pre-aggregated to one row:
    at most 48 per customer per day with a 30-minute gap. Sessions are split at partition boundaries on write and
    merged on read, so a batch rewrites only the partitions of its own tickets, however old they are.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = 30 * MINUTE,
        period: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, root, period)
        self.gap = gap
        self.pieces = self._periodic_table(
            "pieces",
            "customer_id string, first_time timestamp, last_time timestamp, total_tickets bigint, "
            "tightest_sla_hours int",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._placed(filter_timely_messages(stream), "created_time").select(
            "customer_id",
            "period",
            period_number("created_time", self.gap).alias("group_no"),
            F.col("created_time").alias("first_time"),
            F.col("created_time").alias("last_time"),
            F.lit(1).alias("total_tickets"),
            F.col("sla_hours").alias("tightest_sla_hours"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ("customer_id", "period")
        self.pieces.merge(
            _merge_spans_by_group(batch_df, *keys),
            lambda spans: self._joined(spans, *keys),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._joined(self.pieces.read(), "customer_id")

    def _joined(self, spans: DataFrame, *keys: str) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy("first_time")
        prev_max_end = F.max("last_time").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans.withColumn(
            "follows_pause",
            F.col("first_time") > shift_timestamp(prev_max_end, self.gap),
        )
        sessionized_df = flagged_df.withColumn(
            "group_no", F.count_if("follows_pause").over(window_spec)
        )
        return _merge_spans_by_group(sessionized_df, *keys)


def _merge_spans_by_group(spans: DataFrame, *keys: str) -> DataFrame:
    return (
        spans.groupBy(*keys, "group_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("total_tickets").alias("total_tickets"),
            F.min("tightest_sla_hours").alias("tightest_sla_hours"),
        )
        .drop("group_no")
    )
