"""Join helpers for skewed keys and low match rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit rows in the Bloom filter of `split_by_presence` (4 MB including keys).
_FILTER_ROWS = 1 << 18


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, on `keys` (null-safe) and the optional condition `also`.

    Spark broadcasts a lookup that is under the broadcast threshold. Above it, adaptive query execution (AQE)
    splits a hot key across tasks, but only if both sides come directly from a shuffle and nothing depends on
    the join's partitioning. Grouping the lookup by the keys just before the join, or the result just after it,
    silently disables that optimization. Joining on a struct of the keys forces dedicated shuffles for the join.
    The keys must have the same types on both sides.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides."
        )
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    # Compare the hashes before the keys because Spark sorts fastest on a numeric prefix.
    keys_match = (F.xxhash64(join_key) == F.xxhash64("_key")) & (
        join_key == F.col("_key")
    )
    return rows.join(
        keyed_lookup, keys_match if also is None else keys_match & also, how
    ).drop("_key")


def split_by_presence(
    rows: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `keys` may be in `lookup` and definite non-matches.

    Only the first DataFrame needs to be joined with `lookup`. Membership is tested with a broadcast Bloom filter
    of bounded size: high key cardinality adds false positives, never false negatives. The keys must have the same
    types on both sides. If `lookup` is empty at runtime, AQE prunes the first DataFrame along with its scan.
    """
    key_hash = F.xxhash64(*keys)
    slot = key_hash.bitwiseAND(_FILTER_ROWS - 1)
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        for shift in (40, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom = F.broadcast(
        lookup.groupBy(slot.alias("slot")).agg(F.bit_or(bitmask).alias("present"))
    )
    probes = rows.select(
        F.struct("*").alias("row"), slot.alias("slot"), bitmask.alias("bits")
    )
    might_match = F.col("present").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    candidates = probes.join(bloom, "slot").filter(might_match)
    unmatched = probes.join(bloom, "slot", "left").filter(~might_match)
    return candidates.select("row.*"), unmatched.select("row.*")
