"""Streaming notices for expired SLA deadlines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import HOUR, micros
from ticketloom.operators.enrichment import with_deadline
from ticketloom.operators.validation import decode_and_validate
from ticketloom.streaming.periods import TimePartitionedJob
from ticketloom.workspace import cached

_TICKET_COLUMNS = ("ticket_id", "customer_id", "support_team", "due_at")
_TICKET_SCHEMA = (
    "ticket_id string, customer_id string, support_team string, due_at timestamp"
)
# Initial value of the stream clock before any message arrives, in epoch microseconds.
_MIN_CLOCK_MICROS = -(2**62)


class ExpiryNotices(TimePartitionedJob):
    """Emit one notice per valid ticket when the stream clock reaches the ticket's deadline.

    The clock is the maximum arrival time seen so far, so a replay produces the same notices as the live stream.
    Notices contain only the ticket's identifying columns, because a duplicate processed later may have an earlier
    arrival time. First arrivals are upserted into a table partitioned by deadline. Each batch reads only the
    partitions it writes to and those the clock advances through.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: timedelta = HOUR
    ) -> None:
        super().__init__(spark, root, period)
        self.clock = self._table("clock", "micros bigint")
        self.arrivals = self._periodic_table(
            "arrivals", f"{_TICKET_SCHEMA}, first_arrival timestamp, first_batch bigint"
        )
        self.notices = self._append_store("notices", _TICKET_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Rejected messages have no deadline and are not stored, but they still advance the clock.
        due_at = F.when(F.col("reject_reason").isNull(), F.col("due_at"))
        messages = with_deadline(decode_and_validate(stream)).withColumn(
            "due_at", due_at
        )
        return self._placed(
            messages.select(
                *_TICKET_COLUMNS, F.col("msg_timestamp").alias("first_arrival")
            ),
            "due_at",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # The clock is published last, so a replayed batch that passes this check still reads the previous value.
        if self.clock.is_published(batch_id):
            return
        previous_clock = self._time()
        with cached(batch):
            current_clock = batch.agg(
                F.greatest(F.unix_micros(F.max("first_arrival")), F.lit(previous_clock))
            ).first()[0]
            tickets = batch.dropna(subset="due_at").withColumn(
                "first_batch", F.lit(batch_id).cast("bigint")
            )
            self.arrivals.merge(tickets, _get_first_arrivals, batch_id)

        candidate_partitions = self.arrivals.changed_in(
            batch_id
        ) | self._periods_between(previous_clock, current_clock)
        needs_notice = ~_is_due(previous_clock) | (F.col("first_batch") == batch_id)
        expired_tickets = self.arrivals.read(
            candidate_partitions
            & self._periods_between(_MIN_CLOCK_MICROS, current_clock)
        ).filter(_is_due(current_clock))
        self.notices.append(expired_tickets.filter(needs_notice), batch_id)
        self.clock.publish(
            self.spark.range(current_clock, current_clock + 1, numPartitions=1).toDF(
                "micros"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the tickets that have an expiry notice, with the earliest `first_arrival` seen so far."""
        last_batch_id = self.clock.latest_version()
        current_clock = self._time()
        return (
            self.arrivals.read(self._periods_between(_MIN_CLOCK_MICROS, current_clock))
            .filter(_is_due(current_clock) & (F.col("first_batch") <= last_batch_id))
            .select(
                *_TICKET_COLUMNS,
                "first_arrival",
                (F.col("first_arrival") > F.col("due_at")).alias("arrived_expired"),
            )
        )

    def _time(self) -> int:
        return (
            self.clock.read().first().micros
            if self.clock.versions()
            else _MIN_CLOCK_MICROS
        )

    def _periods_between(self, start_micros: int, end_micros: int) -> set[str]:
        period_micros = micros(self.period)
        return {
            name
            for name in self.arrivals.partitions()
            if start_micros // period_micros <= int(name) <= end_micros // period_micros
        }


def _is_due(clock_micros: int) -> Column:
    return F.unix_micros("due_at") <= clock_micros


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("first_arrival", "first_batch"))
    return arrivals.groupBy(*_TICKET_COLUMNS, "period").agg(*min_exprs)
