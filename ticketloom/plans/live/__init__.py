"""Tables and alerts that streaming jobs keep current."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.times import DAY
from ticketloom.learning.labels import train
from ticketloom.sources.tables import read_table, stream_table
from ticketloom.streaming.base import StreamJob
from ticketloom.streaming.counts import (
    DailyCounts,
    HeavyCustomers,
    HourlyCounts,
    RunningCounts,
)
from ticketloom.streaming.escalations import Escalations
from ticketloom.streaming.expiry import ExpiryNotices
from ticketloom.streaming.latest import LatestTickets
from ticketloom.streaming.sensors import SensorExport
from ticketloom.streaming.sessions import CustomerSessions
from ticketloom.streaming.surges import UrgentSurges
from ticketloom.streaming.triage import Triage
from ticketloom.workspace import new_folder


def _run_job(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    table: str = "ticket_messages",
    **settings: object
) -> DataFrame:
    stream = stream_table(spark, data_dir, table)
    return (
        job(spark, new_folder(spark, job.__name__), **settings).catch_up(stream).read()
    )


def stream_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of running ticket counts by request type, priority and team."""
    return _run_job(RunningCounts, spark, data_dir)


def stream_daily_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily counts of valid tickets into the warehouse, updating earlier days as late data arrives."""
    return _run_job(DailyCounts, spark, data_dir)


def stream_hourly_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid tickets by team and creation hour, excluding those dated over a day from their arrival."""
    return _run_job(HourlyCounts, spark, data_dir)


def stream_latest_ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid ticket per message key, treating null payloads as tombstones."""
    return _run_job(LatestTickets, spark, data_dir)


def stream_urgent_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which at least three, and at least 40%, of a team's tickets are urgent."""
    return _run_job(UrgentSurges, spark, data_dir, period=DAY)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's tickets, starting a new session after a gap of over 30 minutes."""
    return _run_job(CustomerSessions, spark, data_dir, period=DAY)


def stream_sla_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each ticket whose SLA has expired as of the last message."""
    return _run_job(ExpiryNotices, spark, data_dir, period=DAY)


def stream_priority_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that follow a lower-priority one with the same customer and request type within a day."""
    return _run_job(Escalations, spark, data_dir, period=DAY)


def stream_triage_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ticket table, then suggest a team and SLA for messages with an unknown type or priority."""
    model_dir = new_folder(spark, "classifiers")
    train(read_table(spark, data_dir, "tickets"), model_dir)
    job = Triage(spark, new_folder(spark, "triage"), model_dir)
    return job.catch_up(stream_table(spark, data_dir, "ticket_messages")).read()


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (customers with over 0.5% of all messages) using a fixed number of counters."""
    return _run_job(HeavyCustomers, spark, data_dir)


def stream_sensor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the sensor event stream, and return the hourly statistics loaded into the warehouse."""
    return _run_job(SensorExport, spark, data_dir, "events")
