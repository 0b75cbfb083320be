"""Request text analysis: frequent patterns, resubmissions and trending terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import digest, with_pushdown_barrier, floor_div
from ticketloom.functions.text import distinct_terms, request_pattern
from ticketloom.functions.times import SECOND, micros, micros_between, utc_week
from ticketloom.operators.enrichment import filter_timestamped_tickets, route
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import top_per_key
from ticketloom.operators.validation import filter_valid, validate
from ticketloom.workspace import materialize


def find_frequent_patterns(tickets: DataFrame, limit: int = 20) -> DataFrame:
    """Find each team's most frequent requests after masking numbers and ticket ids."""
    counts = (
        route(tickets.filter(F.col("request").isNotNull()))
        .withColumn(
            "request_pattern", with_pushdown_barrier(request_pattern("request"))
        )
        .filter(F.col("request_pattern") != "")
        .groupBy("support_team", "request_pattern")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    top = top_per_key(
        counts,
        ["support_team"],
        [F.desc("n_rows"), "request_pattern"],
        limit,
        "pattern_rank",
    )
    return top.select(
        "support_team", "pattern_rank", "request_pattern", "n_rows", "n_customers"
    )


def find_resubmissions(tickets: DataFrame) -> DataFrame:
    """Find valid tickets whose customer already sent the same text under another id on the same UTC day.

    `original_id` is the day's first ticket with that text. Rows sharing an id are redeliveries and are
    deduplicated to the earliest creation time. Tickets are matched on a hash key, avoiding pairwise comparison.
    """
    deduplicated = materialize(
        filter_timestamped_tickets(filter_valid(validate(tickets)))
        .groupBy(
            digest("customer_id", "created_date", "request").alias("same_request"),
            "ticket_id",
            "customer_id",
        )
        .agg(F.min("created_time").alias("created_time")),
        "sent-requests",
    )
    originals = (
        deduplicated.groupBy("same_request")
        .agg(
            F.min(F.struct("created_time", "ticket_id")).alias("original"),
            F.count("*").alias("n_ids"),
        )
        .filter(F.col("n_ids") > 1)
    )
    seconds_later = floor_div(
        micros_between("original.created_time", "created_time"), micros(SECOND)
    )
    return (
        join_skewed(deduplicated, originals, ["same_request"])
        .filter(F.col("ticket_id") != F.col("original.ticket_id"))
        .withColumns(
            {"original_id": F.col("original.ticket_id"), "seconds_later": seconds_later}
        )
        .select(
            "ticket_id", "customer_id", "created_time", "original_id", "seconds_later"
        )
    )


def find_trending_terms(
    tickets: DataFrame, limit: int = 10, min_rows: int = 5
) -> DataFrame:
    """Find the request terms with the highest week-over-week growth, where the previous week has tickets."""
    # explode_outer gives requests without terms a null term, so every week with tickets is retained.
    term_counts = materialize(
        filter_timestamped_tickets(tickets)
        .withColumn("week_start", utc_week("created_time"))
        .withColumn("term", F.explode_outer(distinct_terms("request")))
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("n_rows")),
        "term-uses",
    )
    comparable_weeks = term_counts.select(
        F.date_add("week_start", 7).alias("week_start")
    ).distinct()
    previous_week = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current_count = F.col("n_rows")
    previous_count = F.col("n_before")
    trending_terms = (
        term_counts.dropna(subset="term")
        .withColumn(
            "n_before", F.coalesce(F.sum(current_count).over(previous_week), F.lit(0))
        )
        .filter((current_count >= min_rows) & (current_count > previous_count))
        .withColumn("growth", (current_count + 1) / (previous_count + 1))
    )
    return (
        top_per_key(
            trending_terms,
            ["week_start"],
            [F.desc("growth"), "term"],
            limit,
            "term_rank",
        )
        .join(comparable_weeks, "week_start")
        .select("week_start", "term_rank", "term", "n_rows", "n_before", "growth")
    )
