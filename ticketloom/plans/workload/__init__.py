"""Team workload plans: ticket volume, arrival patterns and SLA deadlines."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.learning.forecast import forecast_volume
from ticketloom.operators import sla, volume
from ticketloom.operators.enrichment import route, with_deadline
from ticketloom.sources.tables import read_table


def ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by request type, priority and support team."""
    return volume.count_tickets(route(read_table(spark, data_dir, "tickets")))


def ticket_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and customers by month, team and priority with all subtotals, for dashboards."""
    return volume.count_with_subtotals(read_table(spark, data_dir, "tickets"))


def team_priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly report with one row per team and one column per priority."""
    return volume.weekly_priority_matrix(read_table(spark, data_dir, "tickets"))


def team_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily volume, running total, weekly average and week-over-week change."""
    return volume.compute_daily_trend(read_table(spark, data_dir, "tickets"))


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's tickets by weekday and hour in Paris time, for shift planning."""
    return volume.weekday_hour_heatmap(read_table(spark, data_dir, "tickets"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a team's volume exceeded twice its maximum for that hour of day over the previous week."""
    return volume.find_hourly_spikes(read_table(spark, data_dir, "tickets"))


def forecast_team_volume(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 4, 13)
) -> DataFrame:
    """Forecast each team's daily ticket volume over two weeks, for staffing."""
    return forecast_volume(read_table(spark, data_dir, "tickets"), first_day)


def sla_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's SLA deadline, or null if its creation time cannot be parsed."""
    tickets = with_deadline(read_table(spark, data_dir, "tickets"))
    return tickets.select(
        "ticket_id", "created_at", "support_team", "sla_hours", "created_time", "due_at"
    )


def sla_business_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's SLA deadline using business hours (weekdays, 08:00 to 18:00 Paris time)."""
    tickets = sla.with_business_hours_deadline(read_table(spark, data_dir, "tickets"))
    return tickets.select(
        "ticket_id", "created_at", "sla_hours", "clock_start", "due_at"
    )


def sla_windows_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open SLA windows and tickets due within the hour, per team and hour."""
    return sla.count_open_windows_by_hour(read_table(spark, data_dir, "tickets"))


def sla_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent SLA windows per team and week, and when it occurred."""
    return sla.compute_weekly_peak_load(read_table(spark, data_dir, "tickets"))


def team_due_queue(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 4, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Return each team's tickets with an open SLA window as of `moment`, earliest deadline first."""
    return sla.build_due_queue(read_table(spark, data_dir, "tickets"), moment)
