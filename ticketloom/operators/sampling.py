"""Reproducible random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import digest, floor_div
from ticketloom.model import TICKET_FIELDS
from ticketloom.operators.enrichment import route
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.validation import filter_valid, validate
from ticketloom.workspace import materialize

# The leading 12 bits of the row hash give 4,096 buckets per stratum.
_BUCKET_BITS = 12


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample one in `one_in` distinct rows from each stratum, rounded up, and add the stratum's `group_size`.

    The rows with the lowest seeded hashes are selected, so row order and duplicates do not affect the result.
    A first pass counts rows by hash prefix to find the buckets needed to reach the sample size. Only the rows
    in those buckets are then shuffled in full, and each bucket is sorted independently.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1.")
    bucket_keys = [*strata, "_bucket"]
    hashed = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns))
    hashed = hashed.withColumn("_bucket", F.shiftright("_draw", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    sample_size = floor_div(F.col("group_size") + (one_in - 1), one_in)
    preceding_count = F.sum("_size").over(stratum_window.orderBy("_bucket")) - F.col(
        "_size"
    )
    selected_buckets = materialize(
        hashed.groupBy(*bucket_keys)
        .agg(F.count_distinct(digest(*rows.columns)).alias("_size"))
        .withColumn("group_size", F.sum("_size").over(stratum_window))
        .select(
            *bucket_keys, "group_size", (sample_size - preceding_count).alias("_wanted")
        )
        .filter(F.col("_wanted") > 0),
        "sample-buckets",
    )
    return (
        join_skewed(hashed, selected_buckets, bucket_keys)
        .distinct()
        .withColumn(
            "_turn",
            F.row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("_draw", *rows.columns)
            ),
        )
        .filter(F.col("_turn") <= F.col("_wanted"))
        .select(*rows.columns, "group_size")
    )


def sample_for_routing_review(
    tickets: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample valid tickets, stratified by team and priority, for manual review of the routing."""
    valid_tickets = route(filter_valid(validate(tickets))).select(
        *TICKET_FIELDS, "support_team"
    )
    return stratified_sample(valid_tickets, ["support_team", "priority"], one_in, seed)
