"""Mix sources to target weights, producing shards that each resemble a uniform sample of the whole mix.

Each source's sample is shuffled and split into equal-sized blocks. A binary tree over the shards then divides
the exact block quotas: every node distributes its blocks between its two children with one multivariate
hypergeometric draw, matching the distribution of a global block shuffle. Each leaf takes a contiguous range of
every source's permuted blocks, and documents are shuffled within each shard. Only ids and sizes are shuffled
until `apply_mix` joins the full rows.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from math import ceil, gcd

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.frames import word_count
from ticketloom.llm.tasks import map_groups, map_partitions
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import with_rank, with_running_aggregate
from ticketloom.workspace import materialize

_LEVELS_PER_SHUFFLE = 8
_MAX_CORRECTIONS = 4
# NumPy's exact hypergeometric sampling requires a population below this size.
_MAX_BLOCKS = 10**9
_NODE_SCHEMA = "first_shard long, n_shards long, source_no long, quota long, first_slot long, n_slots long"


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build a column that looks up each source's weight by name, defaulting to 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Build a column that assigns the weights round-robin to the sources in name order."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("source_no") - 1) % len(weights)
    ]


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size`. Size defaults to the word count, or 0 for null text.

    Rows with the same id and source, including nulls, count as one document and their sizes are summed.
    """
    size = word_count(F.col("text")) if size is None else F.zeroifnull(size)
    return materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(size).alias("size")), "sizes"
    )


def plan_targets(
    sizes: DataFrame, weight: Column, *, volume: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """Compute the target size of each source from the output of `measure_documents`.

    Returns `source`, `source_no`, `source_size`, `n_documents`, `weight` and `target`. A budget of `volume` times
    the corpus size is allocated in proportion to `weight`, an expression over the first four columns. Targets are
    capped at `max_epochs` times the source size; the excess is redistributed by weight, or dropped if all sources
    are capped. Sources are numbered from 1 in code point order, nulls last.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    ranked = with_rank(totals, [], [F.asc_nulls_last("source")], "source_no")
    sources = materialize(
        ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "sources",
    )
    max_target = (max_epochs * F.col("source_size")).cast("double")

    # Water-filling: raise the target per unit of weight until no additional source reaches its cap.
    target_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * target_per_weight >= max_target
        remaining_budget, uncapped_weight = sources.agg(
            volume * F.sum("source_size")
            - F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= target_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_target, F.col("weight") * target_per_weight)
            )
        target_per_weight = remaining_budget / uncapped_weight


def sample_mix(
    sizes: DataFrame,
    targets: DataFrame,
    *,
    block_size: int = 16_384,
    blocks_per_shard: int = 256,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled copy of a document: `doc_id`, `source`, `size`, `epoch`, `shard` and `position`.

    Documents are never truncated. Repeat counts within a source differ by at most one, and documents of size 0
    are excluded. Each source is within `tolerance` of its target unless its documents are too large, and always
    within half the size of its largest document. Shards differ by at most one block. Ties are broken by hashing
    `seed` and the ids, so the result does not depend on partitioning. An empty corpus returns no rows.
    """
    sampled = _add_repeat_counts(
        join_skewed(sizes.filter(F.col("size") > 0), targets, ["source"]),
        tolerance,
        seed,
    )
    copies = sampled.filter(F.col("times") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    with_offsets = _add_cumulative_size(
        copies, F.xxhash64(F.lit(seed), F.lit("layout"), "epoch", "doc_id"), "size"
    )
    with_blocks = materialize(
        with_offsets.withColumn("block", F.floor(F.col("before") / block_size)),
        "blocks",
    )
    quotas = with_blocks.groupBy("source_no").agg((F.max("block") + 1).alias("quota"))
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "epoch", "doc_id")
    )
    return with_blocks.join(
        assign_blocks_to_shards(quotas, blocks_per_shard, seed), ["source_no", "block"]
    ).select(
        "doc_id",
        "source",
        "size",
        "epoch",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )


def assign_blocks_to_shards(
    quotas: DataFrame, blocks_per_shard: int, seed: int = 0
) -> DataFrame:
    """Assign a `shard` to every `block` (0 to `quota` - 1) of each `source_no` by recursive binary splitting.

    A task holds one tree node at a time, which takes six numbers per source regardless of data size.
    """
    quotas = materialize(quotas.select("source_no", "quota"), "quotas")
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    if n_blocks >= _MAX_BLOCKS:
        raise ValueError(
            f"{n_blocks} blocks are too many to deal exactly; choose larger ones."
        )
    n_shards = max(1, ceil(n_blocks / blocks_per_shard))
    nodes = quotas.select(
        F.lit(0).alias("first_shard"),
        F.lit(n_shards).alias("n_shards"),
        "source_no",
        "quota",
        F.lit(0).alias("first_slot"),
        F.col("quota").alias("n_slots"),
    )
    for _ in range(ceil((n_shards - 1).bit_length() / _LEVELS_PER_SHUFFLE)):
        nodes = map_groups(
            nodes, partial(_split_node, n_blocks, n_shards, seed), _NODE_SCHEMA
        )
    leaves = nodes.repartition("first_shard", "source_no")
    return map_partitions(
        leaves,
        partial(_map_slots_to_blocks, seed),
        "source_no long, block long, shard long",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Join `docs` to a `mix` from `sample_mix`, partitioned by shard and sorted by position within each shard.

    Adds `epoch`, `shard` and `position`, replacing any existing columns with those names.
    """
    mix_columns = ("epoch", "shard", "position")
    packed = docs.drop(*mix_columns).select(
        F.struct("*").alias("row"), "doc_id", "source"
    )
    return (
        join_skewed(packed, mix, ["doc_id", "source"])
        .select("row.*", *mix_columns)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def _add_cumulative_size(df: DataFrame, sort_key: Column, size_col: str) -> DataFrame:
    """Add `before`, the sum of `size_col` over rows of the same source with a lower `sort_key`.

    Each source is split into on the order of sqrt(n) range buckets, so no task processes an entire large source.
    """
    bucket = F.floor(F.col("draw") / 2.0**63 * F.sqrt("n_documents"))
    summed = with_running_aggregate(
        df.withColumn("draw", sort_key),
        ["source_no"],
        "draw",
        bucket,
        F.sum,
        {"before": size_col},
    )
    return summed.withColumn("before", F.zeroifnull("before"))


def _add_repeat_counts(docs: DataFrame, tolerance: float, seed: int) -> DataFrame:
    """Add `times`: the source's number of full epochs, plus one for a random sample that covers the remainder.

    Each pass adds or removes documents in random order until the `gap` to the target is closed. The first pass
    can be off by up to half a document, which later passes correct using smaller documents.
    """
    size = F.col("size")
    gap = F.col("gap")
    repeat_count = F.col("times")
    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    can_adjust = F.when(gap > 0, repeat_count == full_epochs).otherwise(
        repeat_count > full_epochs
    ) & (size < 2 * F.abs(gap))
    exceeds_tolerance = F.abs(gap) > tolerance * F.col("target")
    should_adjust = (F.col("movable") > 0) & (F.col("before") + size / 2 < F.abs(gap))
    state = docs.withColumns(
        {
            "times": full_epochs,
            "gap": F.col("target") - full_epochs * F.col("source_size"),
        }
    )

    for attempt in range(1 + _MAX_CORRECTIONS):
        candidates = state.withColumn(
            "movable",
            F.when(
                can_adjust & (exceeds_tolerance | F.lit(attempt == 0)), size
            ).otherwise(0),
        )
        with_offsets = _add_cumulative_size(
            candidates, F.xxhash64(F.lit(seed), F.lit(attempt), "doc_id"), "movable"
        )
        delta = F.when(should_adjust, F.signum(gap).cast("long")).otherwise(0)
        sampled = materialize(
            with_offsets.select(*docs.columns, (repeat_count + delta).alias("times")),
            "chosen",
        )
        totals = sampled.groupBy("source_no", "target").agg(
            F.sum(size * repeat_count).alias("taken")
        )
        gaps = totals.select(
            "source_no", (F.col("target") - F.col("taken")).alias("gap")
        )
        state = join_skewed(sampled, materialize(gaps, "gaps"), ["source_no"])
        if state.filter(can_adjust & exceeds_tolerance).isEmpty():
            break
    return sampled


def _split_node(
    n_blocks: int, n_shards: int, seed: int, node: list[tuple]
) -> Iterator[tuple]:
    """Split a node up to `_LEVELS_PER_SHUFFLE` levels deep. A node has one row per source with slots in it."""
    _, _, source_no, quota, first_slot, n_slots = np.array(sorted(node)).T

    def split(
        first_shard: int,
        shard_count: int,
        starts: np.ndarray,
        counts: np.ndarray,
        levels: int,
    ) -> Iterator[tuple]:
        if shard_count == 1 or not levels:
            for i in np.flatnonzero(counts):
                yield first_shard, shard_count, source_no[i], quota[i], starts[
                    i
                ], counts[i]
            return
        half = shard_count // 2
        capacity = (
            first_shard + half
        ) * n_blocks // n_shards - first_shard * n_blocks // n_shards
        left_counts = np.random.default_rng(
            [seed, first_shard, shard_count]
        ).multivariate_hypergeometric(counts, capacity)
        yield from split(first_shard, half, starts, left_counts, levels - 1)
        yield from split(
            first_shard + half,
            shard_count - half,
            starts + left_counts,
            counts - left_counts,
            levels - 1,
        )

    return split(*node[0][:2], first_slot, n_slots, _LEVELS_PER_SHUFFLE)


def _map_slots_to_blocks(seed: int, leaves: Iterator[tuple]) -> Iterator[tuple]:
    """Map slots to blocks with an affine permutation, seeded per source so that every leaf derives the same one."""
    for shard, _, source_no, quota, first_slot, n_slots in leaves:
        min_stride, shift = (
            np.random.default_rng([seed, source_no]).integers(quota, size=2).tolist()
        )
        stride = next(
            candidate for candidate in count(min_stride) if gcd(candidate, quota) == 1
        )
        for slot in range(first_slot, first_slot + n_slots):
            yield source_no, (slot * stride + shift) % quota, shard
