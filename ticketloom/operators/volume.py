"""Ticket volume by team and time. Window functions run over aggregates, never over raw tickets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import explode_values, is_urgent, share_of_group
from ticketloom.functions.office_hours import OFFICE_ZONE
from ticketloom.functions.times import (
    DAY,
    HOUR,
    period_number,
    period_start,
    utc_date,
    utc_month,
    utc_week,
)
from ticketloom.model import PRIORITIES, TEAMS
from ticketloom.operators.enrichment import (
    filter_timestamped_tickets,
    route,
    with_created_time,
)


def count_tickets(routed: DataFrame) -> DataFrame:
    """Compute `total_tickets` by request type, priority and team for a batch or streaming DataFrame.

    Counts non-null ticket ids, including duplicates.
    """
    groups = routed.groupBy("request_type", "priority", "support_team")
    return groups.agg(F.count("ticket_id").alias("total_tickets"))


def count_with_subtotals(tickets: DataFrame) -> DataFrame:
    """Count tickets and distinct customers for every grouping set of month, team and priority.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for month, 2 for team and 1 for priority. Rows are
    pre-aggregated by customer and dimensions before the cube expands them eightfold.
    """
    dimensions = ["created_month", "support_team", "priority"]
    return (
        with_created_time(route(tickets))
        .withColumn("created_month", utc_month("created_time"))
        .groupBy(*dimensions, "customer_id")
        .agg(F.count("ticket_id").alias("tickets"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("tickets").alias("total_tickets"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        .select("rolled_up", *dimensions, "total_tickets", "n_customers")
    )


def weekly_priority_matrix(tickets: DataFrame) -> DataFrame:
    """Return one row per week and team, with a count per priority, the team's share and its mean SLA."""
    priority = F.col("priority")
    conditions = {f"n_{name.lower()}": priority == name for name in PRIORITIES}
    conditions["n_other"] = priority.isNull() | ~priority.isin(*PRIORITIES)
    weekly = (
        filter_timestamped_tickets(tickets)
        .groupBy(utc_week("created_time").alias("week_start"), "support_team")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.count("*").alias("n_rows"),
            F.avg("sla_hours").alias("mean_sla_hours"),
        )
    )
    week_share = share_of_group("n_rows", "week_start").alias("week_share")
    return weekly.select(
        "week_start", "support_team", *conditions, week_share, "mean_sla_hours"
    )


def compute_daily_trend(tickets: DataFrame) -> DataFrame:
    """Compute each team's volume, running total, 7-day mean and week-over-week change for days with tickets."""
    team_counts = [
        F.count_if(F.col("support_team") == team).alias(team) for team in TEAMS
    ]
    daily = (
        filter_timestamped_tickets(tickets)
        .groupBy("created_date")
        .agg(*team_counts)
        .unpivot("created_date", list(TEAMS), "support_team", "n_rows")
    )
    team_window = Window.partitionBy("support_team").orderBy(
        F.unix_date("created_date")
    )
    total = F.sum("n_rows")
    return daily.select(
        "support_team",
        "created_date",
        "n_rows",
        total.over(team_window).alias("running_rows"),
        (total.over(team_window.rangeBetween(-6, 0)) / 7).alias("mean_7d"),
        (
            F.try_divide("n_rows", total.over(team_window.rangeBetween(-7, -7))) - 1
        ).alias("week_change"),
    )


def weekday_hour_heatmap(tickets: DataFrame, time_zone: str = OFFICE_ZONE) -> DataFrame:
    """Count each team's tickets by weekday and hour in `time_zone`, filling missing combinations with zero."""
    dimensions = ["support_team", "iso_weekday", "local_hour"]
    counts = (
        filter_timestamped_tickets(tickets)
        .withColumn("wall_time", F.from_utc_timestamp("created_time", time_zone))
        .withColumn("iso_weekday", F.weekday(utc_date("wall_time")) + 1)
        .withColumn(
            "local_hour",
            F.pmod(period_number("wall_time", HOUR), F.lit(24)).cast("int"),
        )
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n_rows"), F.count_if(is_urgent()).alias("n_urgent"))
    )
    grid = (
        tickets.sparkSession.range(1, numPartitions=1)
        .select(explode_values(TEAMS).alias("support_team"))
        .withColumn("iso_weekday", explode_values(range(1, 8)))
        .withColumn("local_hour", explode_values(range(24)))
    )
    filled = grid.join(counts, dimensions, "left").fillna(0)
    return filled.withColumn("team_share", share_of_group("n_rows", "support_team"))


def find_hourly_spikes(
    tickets: DataFrame, min_rows: int = 5, factor: float = 2, lookback_days: int = 7
) -> DataFrame:
    """Find hours when a team's volume exceeds `factor` times its same-hour peak in the prior `lookback_days`."""
    hourly = (
        filter_timestamped_tickets(tickets)
        .groupBy("support_team", period_start("created_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    baseline_window = (
        Window.partitionBy(
            "support_team", F.pmod(period_number("hour_start", HOUR), F.lit(24))
        )
        .orderBy(period_number("hour_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    row_count = F.col("n_rows")
    baseline = F.col("baseline")
    return (
        hourly.withColumn("baseline", F.max(row_count).over(baseline_window))
        .filter((row_count >= min_rows) & (row_count > baseline * factor))
        .select("support_team", "hour_start", "n_rows", "baseline", "n_customers")
    )
