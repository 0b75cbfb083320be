"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MONDAY,
    assert_same_rows,
    create_df,
    make_message,
    collect_sorted_rows,
    run_sql,
    ticket,
)
from ticketloom.functions.times import SECOND, shift_timestamp
from ticketloom.model import TICKET_FIELDS
from ticketloom.operators import sketches
from ticketloom.operators.sampling import sample_for_routing_review, stratified_sample
from ticketloom.plans.customers import approx_rolling_customers
from ticketloom.plans.quality import review_sample
from ticketloom.plans.statements import with_shared_relations
from ticketloom.plans.topic import approx_delay_quantiles
from ticketloom.sources.tables import read_table

QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}


def run_exact_query(data_dir, sql):
    return run_sql(data_dir, with_shared_relations(sql))[1]


@pytest.mark.side_by_side
def test_rolling_customer_estimates_are_close_to_exact_counts(spark, any_data):
    customers = defaultdict(list)
    sql = "SELECT support_team, created_date, customer_id FROM timed_tickets WHERE customer_id IS NOT NULL"
    for team, day, customer in run_exact_query(any_data, sql):
        customers[team, day.toordinal()].append(customer)

    rows = approx_rolling_customers(spark, any_data).collect()
    assert len(rows) == len(customers)
    for row in rows:
        daily_ids = [
            customers[row.support_team, row.created_date.toordinal() - lag]
            for lag in range(28)
        ]
        assert row.n_rows == len(daily_ids[0])
        for estimate, distinct_ids in [
            (row.customers_day, set(daily_ids[0])),
            (row.customers_28d, set().union(*daily_ids)),
        ]:
            assert abs(estimate - len(distinct_ids)) <= max(2, 0.04 * len(distinct_ids))


def test_sketches_merge_across_loads_and_support_date_range_queries(spark):
    def build_sketches(min_id, max_id):
        tickets = create_df(spark, [ticket()]).withColumn(
            "customer_id", F.explode(F.sequence(F.lit(min_id), F.lit(max_id)))
        )
        return sketches.daily_customer_sketches(tickets)

    merged = sketches.merge_customer_sketches(
        build_sketches(1, 150_000).union(build_sketches(50_001, 200_000))
    )
    (row,) = sketches.estimate_customers_between(
        merged, date(2026, 3, 1), MONDAY.date()
    ).collect()
    assert abs(row.n_customers - 200_000) <= 8000
    assert sketches.estimate_customers_between(
        merged, date(2026, 1, 1), date(2026, 3, 1)
    ).isEmpty()


@pytest.mark.side_by_side
def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    sql = """SELECT msg_timestamp::DATE, list_sort(list(epoch_us(msg_timestamp) - epoch_us(created_time)))
        FROM message_facts WHERE created_time IS NOT NULL GROUP BY 1"""
    delays_by_day = dict(run_exact_query(any_data, sql))
    rows = approx_delay_quantiles(spark, any_data).collect()
    assert len(rows) == len(delays_by_day)
    for row in rows:
        delays = delays_by_day[row.arrival_date]
        assert (row.n_messages, row.n_negative) == (len(delays), bisect_left(delays, 0))
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(delays, row[column]) + 1
            max_rank = bisect_right(delays, row[column])
            tolerance = 0.002 * len(delays) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_delay_quantiles_are_accurate_with_high_volume_and_extreme_clock_skew(spark):
    n_messages = 300_000
    template = create_df(
        spark,
        [make_message(0, ticket(created_at="1026-03-02T09:00:00.000001Z"))],
        "ticket_messages",
    )
    messages = (
        template.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_messages))))
        .repartition(6)
        .withColumn(
            "msg_timestamp",
            shift_timestamp("msg_timestamp", SECOND / 1000, F.col("step")),
        )
    )
    (row,) = sketches.daily_delay_quantiles(messages).collect()
    base_delay_micros = (MONDAY - MONDAY.replace(year=1026)).days * 86_400_000_000 - 1
    for column, quantile in QUANTILES.items():
        rank, remainder = divmod(row[column] - base_delay_micros, 1000)
        assert remainder == 0
        assert abs(rank - quantile * n_messages) <= 0.002 * n_messages


@pytest.mark.side_by_side
def test_review_sample_draws_unbiased_two_percent_per_stratum(spark, any_data):
    strata = defaultdict(list)
    sql = f"SELECT DISTINCT {', '.join(TICKET_FIELDS)}, support_team FROM ticket_facts WHERE reject_reason IS NULL"
    for row in sorted(run_exact_query(any_data, sql)):
        strata[row[5:7]].append(row)

    sample = collect_sorted_rows(review_sample(spark, any_data))
    for key, members in strata.items():
        stratum_sample = {row for row in sample if row[5:7] == key}
        assert len(stratum_sample) == ceil(len(members) / 50)
        assert all(
            row[:7] in members and row[7] == len(members) for row in stratum_sample
        )
    assert len(sample) == sum(ceil(len(members) / 50) for members in strata.values())
    n_lower_half = sum(
        strata[row[5:7]].index(row[:7]) < len(strata[row[5:7]]) / 2 for row in sample
    )
    assert abs(n_lower_half - len(sample) / 2) <= 3 * len(sample) ** 0.5


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, awkward_data):
    tickets = read_table(spark, awkward_data, "tickets")
    reshuffled = tickets.union(tickets.filter("customer_id = 'CUST-1000'")).repartition(
        5
    )
    assert_same_rows(
        sample_for_routing_review(reshuffled, seed=1),
        sample_for_routing_review(tickets, seed=1),
    )
    assert collect_sorted_rows(
        sample_for_routing_review(tickets, seed=1)
    ) != collect_sorted_rows(sample_for_routing_review(tickets, seed=2))


def test_sample_size_is_exact_for_large_and_null_strata(spark):
    df = spark.range(100_003).withColumn("stratum", F.when(F.col("id") >= 2, "large"))
    sample = stratified_sample(df, ["stratum"], one_in=7, seed=0)
    assert_same_rows(sample.groupBy("stratum").count(), [(None, 1), ("large", 14_286)])
