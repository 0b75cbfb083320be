"""Customer activity and retention metrics. Input may be heavily skewed toward a single customer."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import is_urgent, argmax_column, share_of_group
from ticketloom.functions.times import (
    HOUR,
    SECOND,
    WEEK,
    micros,
    micros_between,
    utc_date,
    utc_week,
)
from ticketloom.model import TEAMS
from ticketloom.operators.enrichment import filter_timestamped_tickets, route
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import (
    median_per_key,
    time_bucket,
    top_per_key,
    with_previous,
    with_rank,
)
from ticketloom.workspace import materialize

# Maximum number of rows per customer to process in a single task.
SKEW_THRESHOLD_ROWS = 100_000

_Transform = Callable[[DataFrame], DataFrame]


def filter_known_customers(tickets: DataFrame) -> DataFrame:
    """Return the tickets with a non-null `customer_id`."""
    return tickets.filter(F.col("customer_id").isNotNull())


def count_customer_tickets_by_team(tickets: DataFrame) -> DataFrame:
    """Return one row per customer with `n_rows`, `n_urgent` and a count column named after each team."""
    team_counts = [
        F.count_if(F.col("support_team") == team).alias(team) for team in TEAMS
    ]
    return (
        route(filter_known_customers(tickets))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_urgent()).alias("n_urgent"),
            *team_counts,
        )
    )


def _apply_with_skew_split(
    tickets: DataFrame,
    volumes: DataFrame,
    busy_rows: int,
    default_fn: _Transform,
    skew_fn: _Transform,
) -> DataFrame:
    """Apply `skew_fn` to the tickets of customers whose `n_rows` exceeds `busy_rows`, and `default_fn` to the rest."""
    hot_keys = volumes.filter(F.col("n_rows") > busy_rows).select("customer_id")
    if hot_keys.isEmpty():
        return default_fn(tickets)
    hot_keys = materialize(hot_keys, "busy-customers")
    skewed, non_skewed = (
        join_skewed(tickets, hot_keys, ["customer_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return default_fn(non_skewed).unionByName(skew_fn(skewed))


def _get_contacts_with_gaps(
    tickets: DataFrame, keys: Sequence[str], order: Sequence[str], busy_rows: int
) -> DataFrame:
    """Return distinct contacts with the `previous` contact for the same key and the `gap` in microseconds."""
    volumes = (
        filter_known_customers(tickets)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_rows"))
    )
    default_fn, skew_fn = (
        partial(fn, keys, order)
        for fn in (_link_contacts_single_sort, _link_contacts_bucketed)
    )
    return _with_gap(
        _apply_with_skew_split(tickets, volumes, busy_rows, default_fn, skew_fn)
    )


def _link_contacts_single_sort(
    keys: Sequence[str], order: Sequence[str], tickets: DataFrame
) -> DataFrame:
    """Add the `previous` contact and deduplicate in one shuffle, since duplicates are adjacent after sorting."""
    contact = F.struct(*order)
    return (
        filter_timestamped_tickets(filter_known_customers(tickets))
        .select(*keys, *order)
        .withColumn(
            "previous", F.lag(contact).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(~contact.eqNullSafe(F.col("previous")))
    )


def _link_contacts_bucketed(
    keys: Sequence[str], order: Sequence[str], tickets: DataFrame
) -> DataFrame:
    contacts = (
        filter_timestamped_tickets(filter_known_customers(tickets))
        .select(*keys, *order)
        .distinct()
    )
    return with_previous(contacts, keys, order, time_bucket("created_time"))


def _with_gap(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn(
        "gap", micros_between("previous.created_time", "created_time")
    )


def build_customer_profiles(
    tickets: DataFrame, busy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return one row per customer with total and urgent ticket counts, main team and contact statistics.

    For customers with at most `busy_rows` rows, contacts are collected into one array in a single shuffle. Only
    customers above that threshold are split into time buckets. Both paths produce the same result.
    """
    volumes = materialize(
        count_customer_tickets_by_team(tickets).select(
            "customer_id", "n_rows", "n_urgent", argmax_column(TEAMS).alias("main_team")
        ),
        "customer-volumes",
    )
    contact_stats = _apply_with_skew_split(
        tickets,
        volumes,
        busy_rows,
        _contact_stats_from_arrays,
        _contact_stats_from_buckets,
    )
    return volumes.join(contact_stats, "customer_id", "left").fillna({"active_days": 0})


def _contact_stats_from_arrays(tickets: DataFrame) -> DataFrame:
    """Compute each customer's first and last contact time, active days and exact median gap."""
    times = F.col("times")
    gaps = F.col("gaps")
    n_gaps = F.size("times") - 1
    next_times = F.slice(times, 2, n_gaps)
    middle_gap_sum = F.get(gaps, F.shiftright(n_gaps - 1, 1)) + F.get(
        gaps, F.shiftright(n_gaps, 1)
    )
    return (
        filter_timestamped_tickets(filter_known_customers(tickets))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("created_time")).alias("times"))
        .withColumn(
            "gaps",
            F.sort_array(
                F.transform(next_times, lambda time, i: micros_between(times[i], time))
            ),
        )
        .select(
            "customer_id",
            times[0].alias("first_seen"),
            times[n_gaps].alias("last_seen"),
            F.size(F.array_distinct(F.transform(times, utc_date)))
            .cast("bigint")
            .alias("active_days"),
            (middle_gap_sum / (2 * micros(SECOND))).alias("median_gap_seconds"),
        )
    )


def _contact_stats_from_buckets(tickets: DataFrame) -> DataFrame:
    """Compute the same statistics as `_contact_stats_from_arrays`, distributing skewed customers across tasks."""
    is_first_of_day = ~utc_date("created_time").eqNullSafe(
        utc_date("previous.created_time")
    )
    lagged = _link_contacts_bucketed(["customer_id"], ["created_time"], tickets)
    contacts = materialize(
        _with_gap(lagged).withColumn("opens_day", is_first_of_day).drop("previous"),
        "contacts",
    )
    activity = contacts.groupBy("customer_id").agg(
        F.min("created_time").alias("first_seen"),
        F.max("created_time").alias("last_seen"),
        F.count_if("opens_day").alias("active_days"),
    )
    gaps = contacts.dropna(subset="gap").withColumn(
        "seconds", F.col("gap") / micros(SECOND)
    )
    return activity.join(
        median_per_key(gaps, ["customer_id"], "seconds", "median_gap_seconds"),
        "customer_id",
        "left",
    )


def get_top_customers_by_team(tickets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each team's top customers by distinct ticket IDs, with their share of the team's total."""
    volumes = (
        route(tickets.dropna(subset=["ticket_id", "customer_id"]))
        .groupBy("support_team", "customer_id")
        .agg(F.count_distinct("ticket_id").alias("n_tickets"))
    )
    team_totals = volumes.groupBy("support_team").agg(
        F.sum("n_tickets").alias("team_tickets")
    )
    top_customers = top_per_key(
        volumes,
        ["support_team"],
        [F.desc("n_tickets"), "customer_id"],
        limit,
        "customer_rank",
    )
    team_share = (F.col("n_tickets") / F.col("team_tickets")).alias("team_share")
    return top_customers.join(team_totals, "support_team").select(
        "support_team", "customer_rank", "customer_id", "n_tickets", team_share
    )


def compute_volume_concentration(tickets: DataFrame) -> DataFrame:
    """Rank all customers by ticket volume, with the cumulative ticket count and share at each rank.

    Customers with equal volumes add equal increments, so running totals can be derived from the rank and a table
    of distinct volumes. For N tickets, that table has at most about sqrt(2N) rows.
    """
    volume = F.col("total_tickets")
    volumes = (
        filter_known_customers(tickets)
        .groupBy("customer_id")
        .agg(F.count("ticket_id").alias("total_tickets"))
    )
    ranked = with_rank(volumes, [], [volume.desc(), "customer_id"], "customer_rank")

    running_window = Window.orderBy(volume.desc())
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_by_volume = (
        ranked.groupBy(volume)
        .count()
        .select(
            volume,
            F.sum("count").over(running_window).alias("last_rank"),
            F.sum(volume * F.col("count"))
            .over(running_window)
            .alias("tickets_at_last_rank"),
            F.sum(volume * F.col("count")).over(global_window).alias("all_tickets"),
        )
    )
    running_total = F.col("tickets_at_last_rank") - volume * (
        F.col("last_rank") - F.col("customer_rank")
    )
    return join_skewed(ranked, totals_by_volume, ["total_tickets"]).select(
        "customer_id",
        "total_tickets",
        "customer_rank",
        running_total.alias("running_tickets"),
        F.try_divide(running_total, "all_tickets").alias("running_share"),
    )


def weekly_repeats(
    tickets: DataFrame, within: timedelta = WEEK, busy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compute repeat contact metrics per team and week.

    A contact is a repeat if it occurs at most `within` after the customer's previous contact with the same team.
    """
    is_repeat = F.col("gap") <= micros(within)
    group_keys = ["support_team", "week_start"]
    return (
        _get_contacts_with_gaps(
            tickets, ["customer_id", "support_team"], ["created_time"], busy_rows
        )
        .withColumn("week_start", utc_week("created_time"))
        .groupBy(
            *group_keys,
            F.when(is_repeat, F.col("customer_id")).alias("repeat_customer"),
        )
        .count()
        .withColumn(
            "repeats",
            F.when(F.col("repeat_customer").isNull(), 0).otherwise(F.col("count")),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_contacts"),
            F.sum("repeats").alias("n_repeats"),
            (F.sum("repeats") / F.sum("count")).alias("repeat_rate"),
            F.count("repeat_customer").alias("n_repeat_customers"),
        )
    )


def transitions(tickets: DataFrame, busy_rows: int = SKEW_THRESHOLD_ROWS) -> DataFrame:
    """Compute the count, share and mean gap of team-to-team transitions between a customer's consecutive contacts."""
    return (
        _get_contacts_with_gaps(
            tickets, ["customer_id"], ["created_time", "support_team"], busy_rows
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.support_team").alias("from_team"),
            F.col("support_team").alias("to_team"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            (F.avg("gap") / micros(HOUR)).alias("mean_gap_hours"),
        )
        .withColumn("from_share", share_of_group("n_transitions", "from_team"))
        .select("from_team", "to_team", "n_transitions", "from_share", "mean_gap_hours")
    )


def compute_retention_cohorts(tickets: DataFrame) -> DataFrame:
    """Group customers into cohorts by first active week and count those active in that and each later week."""
    active_weeks = (
        filter_timestamped_tickets(filter_known_customers(tickets))
        .select("customer_id", utc_week("created_time").alias("week"))
        .distinct()
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("n_active"))
        .select(
            "cohort_week", "weeks_later", cohort_size.alias("cohort_size"), "n_active"
        )
        .withColumn("active_share", F.col("n_active") / F.col("cohort_size"))
    )
