"""Persisted daily sketches for estimating distinct customer counts over any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators import sketches
from ticketloom.sinks.versioned import VersionedTable


class CustomerSketches:
    """A table with one sketch of at most 16 KB per team and day. Tickets are scanned once, at ingestion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "support_team string, created_date date, n_rows bigint, sketch binary, month date"
        self.table = VersionedTable(spark, path, schema, partition_by="month")

    def add(self, tickets: DataFrame, load_no: int) -> None:
        """Merge new tickets into the daily sketches, no matter how late they arrive.

        `load_no` must increase with each load. Retrying the latest load is safe.
        """
        daily = sketches.daily_customer_sketches(tickets)
        self.table.merge(daily, _merge_and_add_month, version=load_no)

    def rolling(self, window_days: int = 28) -> DataFrame:
        """Estimate distinct customers per team for each day and its trailing `window_days` calendar days."""
        return sketches.estimate_rolling_customers(self.table.read(), window_days)

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Estimate distinct customers per team over an inclusive date range."""
        sketches_df = self.table.read().filter(
            F.col("month").between(first_day.replace(day=1), last_day)
        )
        return sketches.estimate_customers_between(sketches_df, first_day, last_day)


def _merge_and_add_month(daily: DataFrame) -> DataFrame:
    return sketches.merge_customer_sketches(daily).withColumn(
        "month", F.trunc("created_date", "month")
    )
