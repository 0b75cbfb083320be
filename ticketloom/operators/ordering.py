"""Window and ranking operators that stay parallel on skewed keys.

A window partitioned by a key sorts all of that key's rows in one task. These operators split each key's rows
into consecutive buckets, process the buckets in parallel, and combine the results using one or two rows per
bucket. `bucket` is an expression that is non-decreasing in the sort order, such as `time_bucket`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketloom.functions.times import MINUTE, period_number
from ticketloom.operators.joins import join_skewed
from ticketloom.workspace import materialize

# Values in the same histogram bin of `median_per_key` differ by less than 5%.
_BINS_PER_DOUBLING = 16


def time_bucket(timestamp: Column | str) -> Column:
    """Return the 15-minute bucket containing `timestamp`. A year of data has about 35,000 buckets per key."""
    return period_number(timestamp, 15 * MINUTE)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> DataFrame:
    """Add `previous`, a struct of the non-key columns of the key's preceding row (null for its first row).

    Rows must be unique on `keys` and `order` combined, and the first column of `order` must be non-null.
    """
    value_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    is_first = F.col("_is_first")
    is_last = F.col("_is_last")

    def lag_row(window: WindowSpec) -> Column:
        previous_row = F.struct(
            *(F.lag(name).over(window).alias(name) for name in value_cols)
        )
        return F.when(F.lag(order[0]).over(window).isNotNull(), previous_row)

    lagged = (
        rows.withColumn("_stretch", bucket)
        .withColumns(
            {
                "previous": lag_row(bucket_window),
                "_is_last": F.lead(order[0]).over(bucket_window).isNull(),
            }
        )
        .withColumn("_is_first", F.col("previous").isNull())
    )
    first_rows = (
        lagged.filter(is_first | is_last)
        .withColumn("previous", lag_row(key_window))
        .filter(is_first)
    )
    return (
        lagged.filter(~is_first)
        .unionByName(first_rows)
        .select(*keys, *value_cols, "previous")
    )


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    agg_func: Callable[[str], Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """For each `name: column` pair, add `name` as the aggregate of `column` over the key's preceding rows, if any.

    `agg_func` must be able to merge its own partial results, like sum, min and max. `order` must be non-null and
    unique within a key. `rows` is scanned twice; one scan builds a seed row per bucket that aggregates all
    preceding buckets.
    """
    bucket_keys = [*keys, "_stretch"]
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucketed = rows.withColumn("_stretch", bucket)
    seed_rows = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(agg_func(column).alias(column) for column in columns.values()))
        .withColumns(
            {
                column: agg_func(column).over(preceding_buckets)
                for column in columns.values()
            }
        )
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(column).over(preceding_rows)
                for name, column in columns.items()
            }
        )
        .filter(F.col(order).isNotNull())
        .drop("_stretch")
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add `name`, the 1-based rank of each row within its key by `order`, which must have no ties.

    Spark's range partitioner chooses the buckets, so they are balanced for any distribution of values.
    It relies on sampling, so the sorted rows are materialized to give both later passes the same boundaries.
    """
    bucketed = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_stretch": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranked",
    )
    bucket_keys = [*keys, "_stretch"]
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_stretch"))
    offsets = bucket_sizes.select(
        *bucket_keys, (last_rank - F.col("_last_serial")).alias("_offset")
    )
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns, (F.col("_serial") + F.col("_offset")).alias(name)
    )


def median_per_key(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return one row per key with the exact median of `value_col` as `name`. Values must be positive.

    `rows` is scanned twice. The first pass builds a fine-grained histogram per key to locate the bins containing
    the one or two middle values. The second pass sorts only the values in those bins.
    """
    bin_keys = [*keys, "_band"]
    row_count = F.col("count")
    count_below = F.col("_below")
    contains_median = F.col("_total").between(
        2 * count_below, 2 * (count_below + row_count)
    )

    def count_preceding(order: str, partition_cols: Sequence[str]) -> Column:
        return (
            F.sum(row_count).over(Window.partitionBy(*partition_cols).orderBy(order))
            - row_count
        )

    binned = rows.select(
        *keys, value_col, F.floor(F.log2(value_col) * _BINS_PER_DOUBLING).alias("_band")
    )
    median_bins = materialize(
        binned.groupBy(*bin_keys)
        .count()
        .withColumns(
            {
                "_below": count_preceding("_band", keys),
                "_total": F.sum(row_count).over(Window.partitionBy(*keys)),
            }
        )
        .filter(contains_median)
        .drop("count"),
        "middle-bands",
    )
    return (
        join_skewed(binned, median_bins, bin_keys)
        .groupBy(*median_bins.columns, value_col)
        .count()
        .withColumn("_below", count_below + count_preceding(value_col, bin_keys))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(name))
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top `limit` rows per key, with their rank as `name`. Each task shuffles only its local top rows."""
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= limit)
