"""Cleaning a stream of sensor readings and log events, and loading it into a warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match
from ticketloom.functions.times import HOUR, period_start, utc_month
from ticketloom.sources.tables import SCHEMAS
from ticketloom.streaming.base import MicroBatchJob
from ticketloom.streaming.redeliveries import ROCKSDB_STATE_CONFIG, deduplicate_stream
from ticketloom.workspace import cached


class SensorExport(MicroBatchJob):
    """Export valid sensor readings to storage, quarantine the rest, and maintain hourly aggregates in a warehouse.

    The stream has the `events` schema: `user_id` is the device, `event_type` the reading type and
    `props` its JSON attributes. By default redelivered events are deduplicated however late they arrive;
    set `remember` to limit state retention, measured in processing time.
    """

    # State eviction can wait for the next non-empty batch.
    preferred_settings = ROCKSDB_STATE_CONFIG | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    def __init__(
        self, spark: SparkSession, root: str, remember: timedelta | None = None
    ) -> None:
        super().__init__(spark, root)
        self.remember = remember
        self.readings = self._append_store(
            "readings",
            "event_id bigint, reading_time timestamp, device_id bigint, event_type string, value double, "
            "attributes map<string, string>",
        )
        self.quarantine = self._append_store(
            "quarantine", f"{SCHEMAS['events']}, reject_reason string"
        )
        self.warehouse = self._table(
            "hourly_readings",
            "event_type string, hour_start timestamp, n_readings bigint, "
            "min_value double, max_value double, sum_value double, month date",
            partition_by="month",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        value = F.col("value")
        rules = {
            "missing_time": F.col("ts").isNull(),
            "missing_device": F.col("user_id").isNull(),
            "missing_type": F.coalesce(F.trim("event_type"), F.lit("")) == "",
            "bad_value": value.isNull()
            | F.isnan(value)
            | (F.abs(value) == float("inf")),
        }
        return deduplicate_stream(stream, stream.columns, self.remember).withColumn(
            "reject_reason", first_match(rules)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reject_reason").isNull()
        with cached(batch_df):
            # Force evaluation even if the outputs already exist: Spark only commits state for a computed batch.
            batch_df.count()
            self.readings.append(_as_readings(batch_df.filter(is_valid)), batch_id)
            self.quarantine.append(batch_df.filter(~is_valid), batch_id)
        updates_df = self.readings.read([batch_id]).select(
            "event_type",
            period_start("reading_time", HOUR).alias("hour_start"),
            F.lit(1).alias("n_readings"),
            *(
                F.col("value").alias(name)
                for name in ("min_value", "max_value", "sum_value")
            ),
            utc_month("reading_time").alias("month"),
        )
        self.warehouse.merge(updates_df, _add_up, batch_id)

    def read(self) -> DataFrame:
        """Return the count, min, max and mean for each reading type and UTC hour from the warehouse."""
        hourly = self.warehouse.read().withColumn(
            "mean_value", F.col("sum_value") / F.col("n_readings")
        )
        return hourly.drop("sum_value", "month")


def _as_readings(events: DataFrame) -> DataFrame:
    return events.withColumnsRenamed(
        {"ts": "reading_time", "user_id": "device_id"}
    ).withColumns(
        {
            "event_type": F.trim("event_type"),
            "attributes": F.from_json("props", "map<string, string>"),
        }
    )


def _add_up(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("month", "event_type", "hour_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    )
