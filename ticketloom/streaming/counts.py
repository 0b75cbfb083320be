"""Streaming aggregations: running totals, daily and hourly counts, and heavy-hitter customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import is_urgent
from ticketloom.functions.times import HOUR, period_start, shift_timestamp, utc_month
from ticketloom.model import (
    POSITION_FIELDS,
    POSITION_SCHEMA,
    TICKET_FIELDS,
    TICKET_SCHEMA,
)
from ticketloom.operators.enrichment import filter_timestamped_tickets, route
from ticketloom.operators.records import decode
from ticketloom.operators.sketches import update_frequency_summary, get_heavy_hitters
from ticketloom.operators.validation import filter_valid, decode_and_validate
from ticketloom.operators.volume import count_tickets
from ticketloom.streaming.base import MicroBatchJob
from ticketloom.streaming.event_time import with_time_fault
from ticketloom.workspace import cached


class RunningCounts(MicroBatchJob):
    """Count tickets by request type, priority and team, and publish a full snapshot after each batch.

    The state store holds one counter per observed combination of request type and priority.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.snapshots = self._table(
            "snapshots",
            "request_type string, priority string, support_team string, total_tickets bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_tickets(
            route(decode(stream, fields=["ticket_id", "request_type", "priority"]))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must be re-executed for Spark to commit its state. It publishes an identical snapshot.
        self.snapshots.publish(batch)

    def read(self) -> DataFrame:
        return self.snapshots.read()


class DailyCounts(MicroBatchJob):
    """Maintain a warehouse table of valid ticket counts by creation date, including arbitrarily late arrivals."""

    _KEY = ("month", "created_date", "request_type", "priority", "support_team")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = self._table(
            "daily_counts",
            "created_date date, request_type string, priority string, support_team string, "
            "total_tickets bigint, last_arrival timestamp, month date",
            partition_by="month",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        tickets = filter_timestamped_tickets(
            filter_valid(decode_and_validate(stream))
        ).withColumn("month", utc_month("created_time"))
        return tickets.select(
            *self._KEY,
            F.lit(1).alias("total_tickets"),
            F.col("msg_timestamp").alias("last_arrival"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch, self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop("month")

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(
            F.sum("total_tickets").alias("total_tickets"),
            F.max("last_arrival").alias("last_arrival"),
        )


class HourlyCounts(MicroBatchJob):
    """Count valid tickets by team and creation hour, and quarantine those with an unreliable creation time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = self._table(
            "hourly_counts",
            "support_team string, window_start timestamp, window_end timestamp, "
            "total_tickets bigint, n_urgent bigint, month date",
            partition_by="month",
        )
        self.set_aside = self._append_store(
            "set_aside",
            f"{POSITION_SCHEMA}, msg_timestamp timestamp, {TICKET_SCHEMA}, time_fault string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_time_fault(stream)
            .select(
                *POSITION_FIELDS,
                "msg_timestamp",
                *TICKET_FIELDS,
                "support_team",
                "created_time",
                "time_fault",
            )
            .withColumn(
                "request", F.when(F.col("time_fault").isNotNull(), F.col("request"))
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        has_valid_time = F.col("time_fault").isNull()
        window_start = period_start("created_time", HOUR)
        with cached(batch):
            self.set_aside.append(batch.filter(~has_valid_time), batch_id)
            increments = batch.filter(has_valid_time).select(
                "support_team",
                window_start.alias("window_start"),
                shift_timestamp(window_start, HOUR).alias("window_end"),
                F.lit(1).alias("total_tickets"),
                is_urgent().cast("int").alias("n_urgent"),
                utc_month(window_start).alias("month"),
            )
            self.counts.merge(increments, self._add_up, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().drop("month")

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(
            "month", "support_team", "window_start", "window_end"
        ).agg(
            F.sum("total_tickets").alias("total_tickets"),
            F.sum("n_urgent").alias("n_urgent"),
        )


class HeavyCustomers(MicroBatchJob):
    """Find customers with more than `min_share` of all messages, using a frequency sketch of size `counters`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_share: float = 0.005,
        counters: int = 2000,
    ) -> None:
        super().__init__(spark, root)
        if min_share * (counters + 1) < 2:
            raise ValueError(
                f"{counters} counters cannot tell a share of {min_share} from half of it."
            )
        self.min_share = min_share
        self.counters = counters
        self.summary = self._table("summary", "value string, weight bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream, fields=["customer_id"]).select(
            F.col("customer_id").alias("value")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.summary.publish(
            update_frequency_summary(batch, self.summary.read(), self.counters),
            batch_id,
        )

    def read(self) -> DataFrame:
        heavy_hitters = get_heavy_hitters(
            self.summary.read(), self.counters, self.min_share
        )
        return heavy_hitters.toDF("customer_id", "est_messages", "n_total")
