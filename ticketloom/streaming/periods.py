"""Jobs with time-partitioned state, so that each batch only processes the partitions its timestamps affect."""

from collections.abc import Iterable
from datetime import timedelta
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from ticketloom.functions.times import DAY, HOUR, period_number
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.streaming.base import MicroBatchJob


class TimePartitionedJob(MicroBatchJob):
    """A job whose tables have one partition per `period`, numbered from the Unix epoch.

    Hourly partitions keep small batches cheap. Daily partitions produce fewer files and suit backfill-only jobs.
    The granularity does not affect the results.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: timedelta = HOUR
    ) -> None:
        if period < HOUR or period % HOUR or DAY % period:
            raise ValueError(
                f"A period is a number of hours that divides a day, not {period}."
            )
        super().__init__(spark, root, layout=f"{period // HOUR}-hour-periods")
        self.period = period

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        layout = cls.stored_layout(spark, root)
        return (
            cls(spark, root, period=int(layout.partition("-")[0]) * HOUR)
            if layout
            else super().open(spark, root)
        )

    def _periodic_table(self, name: str, schema: str) -> VersionedTable:
        return self._table(name, f"{schema}, period bigint", partition_by="period")

    def _placed(self, df: DataFrame, time_col: Column | str) -> DataFrame:
        return df.withColumn("period", period_number(time_col, self.period))

    def _widened(
        self,
        periods: Iterable[str],
        back: timedelta = 0 * HOUR,
        ahead: timedelta = 0 * HOUR,
    ) -> set[str]:
        """Return the partitions covering the range from `back` before each of `periods` to `ahead` after it."""
        offsets = range(-ceil(back / self.period), ceil(ahead / self.period) + 1)
        return {str(int(period) + offset) for period in periods for offset in offsets}

    def _whole_days(self, periods: Iterable[str]) -> set[str]:
        """Return all partitions of the UTC days that contain `periods`."""
        per_day = DAY // self.period
        return {
            str(int(period) // per_day * per_day + offset)
            for period in periods
            for offset in range(per_day)
        }
