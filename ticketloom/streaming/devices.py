"""Streaming jobs for device readings and logs from the gateway."""

from abc import abstractmethod
from collections.abc import Collection
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.times import DAY, HOUR
from ticketloom.operators import devices
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.validation import filter_rejected
from ticketloom.sources.tables import SCHEMAS
from ticketloom.streaming.periods import TimePartitionedJob
from ticketloom.workspace import cached, scratch_space


def _join_event_devices(df: DataFrame, events: DataFrame, how: str) -> DataFrame:
    return join_skewed(df, events.select("device_id").distinct(), ["device_id"], how)


class DeviceJob(TimePartitionedJob):
    """Base class for jobs that maintain deduplicated valid `events` and a per-device `report` derived from them.

    A duplicate has the same event time as the original, so it lands in the same partition and is removed however
    late it arrives. Each batch recomputes the report only for its own devices and only in the affected partitions.
    The Parquet table at `units_path` lists the accepted units; without it the job is read-only.
    """

    report_schema: ClassVar[str]
    report_time: ClassVar[str] = "hour_start"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        units_path: str | None = None,
        period: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, root, period)
        self.units_path = units_path
        self.events = self._periodic_table("events", devices.CLEAN_EVENT_SCHEMA)
        self.report = self._periodic_table("report", self.report_schema)

    @abstractmethod
    def report_of(self, events: DataFrame) -> DataFrame:
        """Compute report rows from deduplicated valid events."""

    def reach(
        self, changed_partitions: Collection[str]
    ) -> tuple[Collection[str], Collection[str]]:
        """Return the affected report partitions and the event partitions needed to recompute them."""
        return changed_partitions, changed_partitions

    def events_behind(
        self,
        stored_events: DataFrame,
        new_events: DataFrame,
        existing_report: DataFrame,
    ) -> DataFrame:
        """Select the stored events needed to recompute `existing_report` for the devices in `new_events`."""
        return _join_event_devices(stored_events, new_events, "left_semi")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.units_path is None:
            raise ValueError("The job needs a table of units to run.")
        return devices.validate_events(
            stream,
            self.spark.read.schema(SCHEMAS["sensor_units"]).parquet(self.units_path),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.report.is_published(batch_id):
            return
        with cached(
            self._placed(devices.select_valid_events(batch), "event_time")
        ) as valid_events, scratch_space(self.spark):
            self.events.merge(valid_events, lambda events: events.distinct(), batch_id)
            affected_partitions, source_partitions = self.reach(
                self.events.changed_in(batch_id)
            )
            existing_report = self.report.read(affected_partitions)
            recomputed_rows = self.report_of(
                self.events_behind(
                    self.events.read(source_partitions), valid_events, existing_report
                )
            )
            unchanged_rows = _join_event_devices(
                existing_report, valid_events, "left_anti"
            )
            self.report.refresh(
                affected_partitions,
                unchanged_rows.unionByName(
                    self._placed(recomputed_rows, self.report_time)
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.report.read().drop("period")


class DeviceFigures(DeviceJob):
    """Store valid device events in standard units, quarantine the rest, and maintain hourly statistics per series."""

    report_schema = (
        "device_id bigint, quantity string, hour_start timestamp, n_readings bigint, "
        "min_value double, max_value double, mean_value double"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        units_path: str | None = None,
        period: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, root, units_path, period)
        self.quarantine = self._append_store(
            "quarantine", f"{SCHEMAS['sensor_events']}, reject_reason string"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.append(filter_rejected(batch), batch_id)
            super().store(batch, batch_id)

    def report_of(self, events: DataFrame) -> DataFrame:
        return devices.compute_hourly_stats(events.filter(devices.is_reading()))


class DeviceAnomalies(DeviceJob):
    """Alert when a sensor's readings are outliers relative to its baseline from the previous day.

    Late readings also change the next day's baseline, so they can trigger or retract that day's alerts.
    """

    report_schema = (
        "device_id bigint, quantity string, hour_start timestamp, n_readings bigint, n_outliers bigint, "
        "first_outlier timestamp, peak_score double, baseline_mean double, baseline_sd double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(devices.is_reading()))

    def reach(
        self, changed_partitions: Collection[str]
    ) -> tuple[Collection[str], Collection[str]]:
        affected_partitions = self._whole_days(
            str(int(period) + DAY // self.period) for period in changed_partitions
        ).union(changed_partitions)
        return affected_partitions, self._widened(
            self._whole_days(changed_partitions), back=DAY, ahead=DAY
        )

    def report_of(self, events: DataFrame) -> DataFrame:
        return devices.find_outlier_hours(events)


class DeviceFaults(DeviceJob):
    """Summarize a device's readings in the hour before each logged error, updating as late readings arrive."""

    report_schema = (
        "device_id bigint, fault_time timestamp, quantity string, n_errors bigint, n_readings bigint, "
        "min_value double, max_value double, mean_value double, last_time timestamp, last_value double"
    )
    report_time = "fault_time"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(devices.is_reading() | devices.is_error()))

    def reach(
        self, changed_partitions: Collection[str]
    ) -> tuple[Collection[str], Collection[str]]:
        affected_partitions = self._widened(changed_partitions, ahead=HOUR)
        return affected_partitions, self._widened(affected_partitions, back=HOUR)

    def events_behind(
        self,
        stored_events: DataFrame,
        new_events: DataFrame,
        existing_report: DataFrame,
    ) -> DataFrame:
        # Every fault is in this batch or already in the report, so there is no need to scan stored events for faults.
        existing_faults = _join_event_devices(
            existing_report, new_events, "left_semi"
        ).select("device_id", "fault_time")
        new_faults = new_events.filter(devices.is_error()).select(
            "device_id", new_events.event_time.alias("fault_time")
        )
        return devices.filter_events_near_faults(
            stored_events, existing_faults.unionByName(new_faults), lookback=HOUR
        )

    def report_of(self, events: DataFrame) -> DataFrame:
        return devices.build_fault_context(events, lookback=HOUR)
