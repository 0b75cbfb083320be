"""Approximate aggregations using mergeable sketches, which avoid rescanning historical data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import floor_div
from ticketloom.functions.times import micros_between, utc_date
from ticketloom.operators.customers import filter_known_customers
from ticketloom.operators.enrichment import (
    filter_timestamped_tickets,
    with_created_time,
)
from ticketloom.operators.records import decode

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_KLL_SIZE = 8192
_DELAY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}


def daily_customer_sketches(tickets: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog `sketch` of customer ids per team and day."""
    # Hash the id first: sketches ignore the empty string, which is a valid customer id.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LOG_REGISTERS)
    return (
        filter_timestamped_tickets(filter_known_customers(tickets))
        .groupBy("support_team", "created_date")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches for the same team and day, such as those from separate loads."""
    return sketches.groupBy("support_team", "created_date").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_customers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate each team's distinct customers per day and over a trailing window of `days` calendar days."""
    rolling_window = (
        Window.partitionBy("support_team")
        .orderBy(F.unix_date("created_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "support_team",
        "created_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("customers_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            f"customers_{days}d"
        ),
    )


def estimate_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each team's distinct customers from `start_date` to `end_date`, both inclusive."""
    return (
        sketches.filter(F.col("created_date").between(start_date, end_date))
        .groupBy("support_team")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_customers"))
    )


def daily_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from ticket creation to arrival on the topic, per arrival date.

    The sketch stores 64-bit integers, so each estimate is an observed delay even with centuries of clock skew.
    """
    delay = micros_between("created_time", "msg_timestamp")
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(delay, _KLL_SIZE),
        F.lit(list(_DELAY_QUANTILES.values())),
    )
    return (
        with_created_time(decode(messages, fields=["created_at"]))
        .filter(F.col("created_time").isNotNull())
        .groupBy(utc_date("msg_timestamp").alias("arrival_date"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(delay < 0).alias("n_negative"),
            quantiles.alias("at"),
        )
        .withColumns(
            {name: F.col("at")[index] for index, name in enumerate(_DELAY_QUANTILES)}
        )
        .drop("at")
    )


def update_frequency_summary(
    values: DataFrame, summary: DataFrame, num_counters: int
) -> DataFrame:
    """Add the non-null `value`s to a Misra-Gries summary of at most `num_counters` values.

    A summary has the columns `value` and `weight`; the row with a null value stores the exact total. A weight
    never exceeds the true count and underestimates it by at most total / (`num_counters` + 1), regardless of
    how the input was batched or ordered (Agarwal et al., "Mergeable Summaries", 2012).
    """
    is_total = F.col("value").isNull()
    weight = F.col("weight")
    increments = values.filter(~is_total).select(
        F.explode(F.array("value", F.lit(None))).alias("value")
    )
    sort_order = [weight.desc(), F.asc_nulls_first("value")]
    top_counts = (
        increments.withColumn("weight", F.lit(1).cast("bigint"))
        .unionByName(summary)
        .groupBy("value")
        .agg(F.sum(weight).alias("weight"))
        .orderBy(*sort_order)
        .limit(num_counters + 2)
    )
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_weight = F.coalesce(
        F.nth_value(weight, num_counters + 2).over(global_window), F.lit(0)
    )
    decremented_weight = F.when(is_total, weight).otherwise(weight - cutoff_weight)
    return top_counts.withColumn("weight", decremented_weight).filter(weight > 0)


def get_heavy_hitters(
    summary: DataFrame, num_counters: int, min_share: float
) -> DataFrame:
    """Return the values in a summary whose true count may exceed `min_share` of the `total`."""
    total = F.max("weight").over(Window.partitionBy())
    upper_bound = F.col("weight") + floor_div(F.col("total"), num_counters + 1)
    may_be_frequent = F.col("value").isNotNull() & (
        upper_bound > F.col("total") * min_share
    )
    return summary.withColumn("total", total).filter(may_be_frequent)
