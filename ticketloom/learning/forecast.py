"""Forecast daily ticket volume per team."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import explode_values
from ticketloom.functions.times import DAY
from ticketloom.model import TEAMS
from ticketloom.operators.enrichment import filter_created_between

_BASELINE_DAYS = 28


def forecast_volume(
    tickets: DataFrame, first_day: date, days: int = 14, history_weeks: int = 8
) -> DataFrame:
    """Forecast each team's daily ticket count for `days` days from `first_day`, using only earlier data.

    The forecast is the median for the same weekday over the last `history_weeks` weeks, because volume has weekly
    seasonality and the median is robust to outliers such as incidents and holidays. For comparison, `flat_rows`
    is a baseline (the mean of the previous 28 days) and `actual_rows` is the observed count.
    """
    day_offset = F.col("day")
    min_day_offset = -max(7 * history_weeks, _BASELINE_DAYS)
    forecast_start = datetime.combine(first_day, time(), UTC)
    daily_counts_df = (
        filter_created_between(
            tickets, forecast_start + min_day_offset * DAY, forecast_start + days * DAY
        )
        .groupBy(
            "support_team", F.datediff("created_date", F.lit(first_day)).alias("day")
        )
        .count()
    )
    date_spine_df = tickets.sparkSession.range(
        min_day_offset, days, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("day"),
        explode_values(TEAMS).alias("support_team"),
    )
    team_window = Window.partitionBy("support_team")
    weekday_window = Window.partitionBy("support_team", F.pmod(day_offset, F.lit(7)))
    # Treat days before a team's first ticket as missing data, and later days without tickets as zero volume.
    history_start = F.greatest(
        F.min(F.when(F.col("count") > 0, day_offset)).over(team_window),
        F.lit(-7 * history_weeks),
    )
    history_count = F.when(
        day_offset.between(F.col("history_start"), -1), F.col("count")
    )
    baseline_count = F.when(day_offset.between(-_BASELINE_DAYS, -1), F.col("count"))
    return (
        date_spine_df.join(daily_counts_df, ["support_team", "day"], "left")
        .fillna(0)
        .withColumn("history_start", history_start)
        .select(
            "support_team",
            F.date_add(F.lit(first_day), day_offset).alias("forecast_date"),
            F.zeroifnull(F.median(history_count).over(weekday_window)).alias(
                "forecast_rows"
            ),
            F.avg(baseline_count).over(team_window).alias("flat_rows"),
            F.col("count").alias("actual_rows"),
        )
        .filter(F.col("forecast_date") >= first_day)
    )
