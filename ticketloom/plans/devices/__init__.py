"""Queries over device sensor readings and logs."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.times import DAY
from ticketloom.operators.devices import (
    select_valid_events,
    is_reading,
    resample,
    validate_events,
)
from ticketloom.sources.tables import read_table, stream_table, table_path
from ticketloom.streaming.devices import (
    DeviceAnomalies,
    DeviceFaults,
    DeviceFigures,
    DeviceJob,
)
from ticketloom.workspace import new_folder


def _run_job(
    job_type: type[DeviceJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(
        spark,
        new_folder(spark, job_type.__name__),
        table_path(data_dir, "sensor_units"),
        period=DAY,
    )
    return job.catch_up(stream_table(spark, data_dir, "sensor_events")).read()


def stream_sensor_hourly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the gateway stream and return hourly statistics per device and quantity in standard units."""
    return _run_job(DeviceFigures, spark, data_dir)


def stream_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a sensor's readings are over four standard deviations from its previous day's mean."""
    return _run_job(DeviceAnomalies, spark, data_dir)


def stream_sensor_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the device's readings in the hour before each logged error."""
    return _run_job(DeviceFaults, spark, data_dir)


def resample_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensor readings to a common ten-minute grid, filling gaps of up to an hour."""
    readings = read_table(spark, data_dir, "sensor_events").filter(is_reading())
    return resample(
        select_valid_events(
            validate_events(readings, read_table(spark, data_dir, "sensor_units"))
        ).distinct()
    )
