"""SLA deadlines and load, measured as the number of concurrently open SLA windows.

Tickets have no close event, so an SLA window runs from creation (inclusive) to the deadline (exclusive).
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import floor_div, is_urgent
from ticketloom.functions.office_hours import OfficeHours
from ticketloom.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    period_start,
    shift_timestamp,
    utc_week,
)
from ticketloom.model import MAX_SLA_HOURS
from ticketloom.operators.enrichment import (
    filter_created_between,
    filter_timestamped_tickets,
    route,
    with_created_time,
)
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import with_rank
from ticketloom.operators.validation import filter_valid, decode_and_validate, validate
from ticketloom.workspace import materialize


def with_business_hours_deadline(
    tickets: DataFrame, office_hours: OfficeHours = OfficeHours()
) -> DataFrame:
    """Add team, SLA, `clock_start` and `due_at` for an SLA that counts business hours only."""
    business_micros = F.col("_reading")
    return (
        with_created_time(route(tickets))
        .withColumn("_reading", office_hours.reading_at("created_time"))
        .withColumn("clock_start", office_hours.resumes_from(business_micros))
        .withColumn(
            "due_at",
            office_hours.reaches(business_micros + F.col("sla_hours") * micros(HOUR)),
        )
        .drop("_reading")
    )


def compute_sla_transit_share(messages: DataFrame) -> DataFrame:
    """Compute the share of the SLA elapsed before valid tickets reached the topic, per arrival week and priority.

    Each ticket's share is clamped to [0, 1] so that one bad timestamp cannot distort the weekly mean.
    """
    transit_share = micros_between("created_time", "msg_timestamp") / micros_between(
        "created_time", "due_at"
    )
    return (
        filter_timestamped_tickets(filter_valid(decode_and_validate(messages)))
        .withColumn(
            "lost_share", F.least(F.greatest(transit_share, F.lit(0)), F.lit(1))
        )
        .groupBy(utc_week("msg_timestamp").alias("arrival_week"), "priority")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("lost_share") >= 0.5).alias("n_half_lost"),
            F.count_if(F.col("lost_share") == 1).alias("n_all_lost"),
            F.avg("lost_share").alias("mean_lost_share"),
        )
    )


def count_open_windows_by_hour(tickets: DataFrame) -> DataFrame:
    """Count each team's open SLA windows at every hour boundary: total, urgent, and due within the hour.

    A window of n hours contains exactly n hour boundaries, beginning with the first at or after its start.
    Tickets are pre-aggregated by that first hour, so only the counts are exploded across the following hours.
    """
    first_hour = -floor_div(-F.unix_micros("created_time"), micros(HOUR))
    cohorts = (
        filter_timestamped_tickets(tickets)
        .groupBy("support_team", "sla_hours", first_hour.alias("first_hour"))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_urgent()).alias("n_urgent"))
    )
    last_hour = F.col("first_hour") + F.col("sla_hours") - 1
    return (
        cohorts.withColumn("hour", F.explode(F.sequence("first_hour", last_hour)))
        .groupBy(
            "support_team",
            F.timestamp_micros(F.col("hour") * micros(HOUR)).alias("at_hour"),
        )
        .agg(
            F.sum("n_rows").alias("n_open"),
            F.sum("n_urgent").alias("n_urgent"),
            F.sum(
                F.when(F.col("hour") == last_hour, F.col("n_rows")).otherwise(0)
            ).alias("n_due_soon"),
        )
    )


def compute_weekly_peak_load(tickets: DataFrame) -> DataFrame:
    """Return the peak load at any ticket's creation time, and when it was first reached, per team and week.

    Uses a sweep line: each SLA window emits +1 at its start and -1 at its end, and the load is the running sum.
    Per-minute totals identify candidate peak minutes, so only the events in those minutes are shuffled and sorted.
    """
    sla_windows = materialize(
        filter_timestamped_tickets(tickets).select(
            "support_team", "created_time", "sla_hours"
        ),
        "sla-windows",
    )
    endpoints = F.array(
        F.struct(F.col("created_time").alias("instant"), F.lit(1).alias("step")),
        F.struct(
            shift_timestamp("created_time", HOUR, F.col("sla_hours")).alias("instant"),
            F.lit(-1).alias("step"),
        ),
    )
    events = sla_windows.select("support_team", F.inline(endpoints)).withColumn(
        "minute", period_start("instant", MINUTE)
    )
    candidates = materialize(_find_candidate_peak_minutes(events), "peak-minutes")

    minute_window = Window.partitionBy("support_team", "minute").orderBy("instant")
    return (
        _aggregate_load_deltas(
            join_skewed(events, candidates, ["support_team", "minute"]),
            *candidates.columns,
            "instant"
        )
        .withColumn("load", F.col("load_before") + F.sum("change").over(minute_window))
        .filter(F.col("raised") > 0)
        .groupBy("support_team", "week_start", "n_rows")
        .agg(
            F.max("load").alias("peak_load"),
            F.min_by("instant", F.struct(-F.col("load"), "instant")).alias("peak_at"),
        )
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain the weekly peak, with their `load_before` and the week's `n_rows`.

    The load when a minute's last ticket is created is at least the end-of-minute load, so the week's highest
    such load is a lower bound on the peak. A minute is pruned if it would stay below that bound even with
    none of its SLA windows closing.
    """
    week_window = Window.partitionBy("support_team", "week_start")
    return (
        _aggregate_load_deltas(events, "support_team", "minute")
        .withColumn(
            "load_after",
            F.sum("change").over(Window.partitionBy("support_team").orderBy("minute")),
        )
        .filter(F.col("raised") > 0)
        .withColumns(
            {
                "load_before": F.col("load_after") - F.col("change"),
                "week_start": utc_week("minute"),
            }
        )
        .withColumns(
            {
                "n_rows": F.sum("raised").over(week_window),
                "peak_at_least": F.max("load_after").over(week_window),
            }
        )
        .filter(F.col("load_before") + F.col("raised") >= F.col("peak_at_least"))
        .select("support_team", "minute", "week_start", "n_rows", "load_before")
    )


def _aggregate_load_deltas(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("raised")
    )


def build_due_queue(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Return each team's valid tickets with an open SLA window at `as_of`, ranked by earliest deadline."""
    as_of = as_of.astimezone(UTC)
    now = F.lit(as_of)
    entry_cols = ["ticket_id", "customer_id", "sla_hours", "due_at"]
    open_tickets = filter_created_between(
        tickets, as_of - MAX_SLA_HOURS * HOUR, as_of
    ).filter(now < F.col("due_at"))
    entries = (
        filter_valid(validate(open_tickets))
        .select("support_team", *entry_cols)
        .distinct()
    )
    queue = with_rank(
        entries,
        ["support_team"],
        ["due_at", "sla_hours", "ticket_id", "customer_id"],
        "queue_position",
    )
    minutes_left = floor_div(micros_between(now, "due_at"), micros(MINUTE))
    return queue.select(
        "support_team",
        "queue_position",
        *entry_cols,
        minutes_left.alias("minutes_left")
    )
