"""Tests for skew-safe ordering operators against window functions, and graph algorithms against plain Python."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from ticketloom.functions.columns import floor_div
from ticketloom.operators.graph import connected_components, find_roots
from ticketloom.operators.ordering import (
    median_per_key,
    with_previous,
    with_rank,
    with_running_aggregate,
)
from ticketloom.session import unless_configured

BUCKET_WIDTHS = [1, 37, 10_000]


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    data = [
        (rng.choice("aaab"), position, rng.choice([None, *range(-5, 6)]))
        for position in rng.sample(range(-500, 500), 400)
    ]
    return spark.createDataFrame(
        [*data, ("alone", 0, None)], "key string, position bigint, amount bigint"
    )


def make_ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_previous_row_matches_lag_across_buckets(rows, width):
    assert_same_rows(
        with_previous(rows, ["key"], ["position"], floor_div(F.col("position"), width)),
        rows.withColumn(
            "previous",
            F.lag(F.struct("position", "amount")).over(make_ordered_window()),
        ),
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_matches_window_across_buckets(rows, width, aggregate):
    bucket = floor_div(F.col("position"), width)
    assert_same_rows(
        with_running_aggregate(
            rows, ["key"], "position", bucket, aggregate, {"before": "amount"}
        ),
        rows.select(
            "*",
            aggregate("amount").over(
                make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        ),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_matches_row_number_across_partitions(spark, rows, keys):
    order_by = [F.desc("amount"), "position", "key"]
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_rank(rows, keys, order_by, "rank")
    assert len(ranked.inputFiles()) > 1
    assert_same_rows(
        ranked,
        rows.select(
            "*", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ),
    )


def test_median_is_exact_for_ties_close_values_and_bucket_boundaries(spark):
    rng = Random(4)
    values_by_key = {
        "one": [7],
        "far apart": [1, 10**15],
        "all equal": [5] * 10,
        "tie ends at the middle": [3, 3, 3, 4, 9, 9],
        "one band": rng.choices(range(10_000, 10_020), k=500),
        None: rng.choices(range(1, 10**9), k=1001),
    }
    pairs = [(key, value) for key, values in values_by_key.items() for value in values]
    medians = median_per_key(
        spark.createDataFrame(pairs, "key string, value bigint"),
        ["key"],
        "value",
        "median",
    )
    assert_same_rows(
        medians, [(key, float(median(values))) for key, values in values_by_key.items()]
    )


def test_connected_components_on_path_star_cycle_and_random_graphs(spark):
    rng = Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1400)),
        *((2000 + i, 2000 + (i + 1) % 9) for i in range(9)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)),
        (5000, 5000),
    ]
    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [
            component for component in expected if component not in overlapping
        ] + [edge.union(*overlapping)]

    labels = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    actual = (
        labels.groupBy("component").agg(F.collect_list("node").alias("nodes")).collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(map(sorted, expected))


def test_find_roots_on_deep_forest(spark):
    rng = Random(3)
    parent_of = {
        node: node - rng.choice([1, 1, 1, 2]) for node in range(2, 400) if node % 250
    }

    def traverse_to_root(node):
        root, depth, path_length = node, 0, 0
        while root in parent_of:
            root, depth, path_length = parent_of[root], depth + 1, path_length + root
        return node, root, depth, path_length

    edges = [(node, parent, node) for node, parent in parent_of.items()]
    actual = find_roots(
        spark.createDataFrame(edges, "node int, parent int, length bigint")
    )
    assert_same_rows(actual, map(traverse_to_root, parent_of))
