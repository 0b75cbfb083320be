"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

Identical texts are first deduplicated into one *node*. Nodes that match in an LSH band share a *bucket*, and nodes
known to be connected share a *label*. Candidate pairs are only generated inside a task, within a *tile* of bounded size:

1. Each label tests one edge, to the bucket leader it co-occurs with most often. This takes linear work and merges
   most of a large duplicate cluster. It repeats while oversized buckets remain and keep shrinking.
2. Buckets that still contain multiple labels are split into blocks. Every pair of blocks that could contain a
   missing edge forms a tile, so no candidate is skipped, and a tile emits only edges between different labels.
   A long text takes multiple slots (`seats`) in its block, which bounds both a tile's bytes and its pair count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import minhash
from ticketloom.llm.frames import text_or_empty
from ticketloom.llm.similarity import SequentialTest, SimilarityConfig
from ticketloom.llm.tasks import map_groups, map_partitions, get_column_type
from ticketloom.operators.graph import connected_components, find_roots
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.session import unless_configured
from ticketloom.workspace import materialize

# Maximum average number of tiles per bucket member. Above this, another merge round is tried before tiling.
_TILE_BUDGET = 4
_BYTES_PER_SLOT = 64 << 10
# Keep Arrow batches small: several off-heap copies of each batch of texts are held during transfer to Python.
_SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    Text is split on ASCII whitespace, and only A to Z are lowercased. `component_id` is the smallest id in a
    connected component of near-duplicates, and `kept` flags the document with that id. Null, empty and blank texts
    have no shingles and never match. Texts are never truncated. Rows that share an id are evaluated on their own
    text, duplicate rows get the same result, null ids sort last, and other columns are ignored. `block_size`
    controls the work per tile and does not affect the result.
    """
    return _assign_components(docs, similarity, block_size).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicates`, with all columns and repeated rows deduplicated."""
    duplicates = materialize(
        _assign_components(docs, similarity, block_size)
        .groupBy("doc_id", "digest", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1)),
        "duplicates",
    )
    candidates, unaffected = split_by_presence(docs, duplicates, "doc_id")
    keyed = candidates.select(
        F.struct("*").alias("row"), "doc_id", _digest().alias("digest")
    )
    retained = join_skewed(
        keyed, duplicates.filter(~F.col("kept")), ["doc_id", "digest"], "left_anti"
    )
    return unaffected.union(
        retained.dropDuplicates(["doc_id", "digest"]).select("row.*")
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty("text"), 256))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = docs.select(
        "doc_id",
        _digest().alias("digest"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    schema = f"doc_id {get_column_type(texts, 'doc_id')}, digest binary, n_bytes long, n_shingles long, signature binary"
    with unless_configured(docs.sparkSession, _SMALL_ARROW_BATCH_CONFIG):
        sketches = materialize(
            map_partitions(texts, partial(_compute_sketches, similarity), schema),
            "sketches",
        )
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "n_bytes", "n_shingles", "signature")
            )
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    labels = _EdgeSearch(docs, nodes, similarity, block_size).labels()
    labelled_nodes = materialize(
        nodes.select("node", "digest", "doc_id").join(labels, "node"), "linked"
    )
    min_id_by_label = labelled_nodes.groupBy("label").agg(
        F.min("doc_id").alias("reached")
    )
    min_id_by_digest = join_skewed(labelled_nodes, min_id_by_label, ["label"]).select(
        "digest", "reached"
    )
    components = nodes.join(min_id_by_digest, "digest", "left").select(
        "digest", F.least("reached", "doc_id").alias("reached")
    )
    component_id = F.coalesce("reached", "doc_id")
    return join_skewed(sketches, components, ["digest"], "left").select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


class _EdgeSearch:
    """Finds edges between near-duplicate nodes. `members` has columns `bucket`, `band`, `node`, `seats` and `label`."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
    ) -> None:
        self.docs = docs.select("doc_id", "text")
        self.nodes = nodes
        self.similarity = similarity
        self.test = SequentialTest(similarity)
        self.block_size = block_size

    def labels(self) -> DataFrame:
        """Return the connected component `label` of each `node` that shares a bucket with another."""
        members = self._shared_buckets()
        labels = members.select("node", "label").distinct()
        previous_cost = float("inf")
        for attempt in count():
            edges = self._links(self._leader_tiles(members, attempt))
            merges = find_roots(
                edges.toDF("node", "parent").withColumn("length", F.lit(0))
            ).select("node", "root")
            labels = _apply_label_merges(labels, merges)
            members = materialize(_apply_label_merges(members, merges), "members")
            buckets = materialize(self._open_buckets(members), "open-buckets")
            total_size, cost = buckets.agg(
                F.sum("size"), F.sum(F.col("size") * F.col("mixed_blocks"))
            ).first()
            if (
                not total_size
                or cost <= _TILE_BUDGET * total_size
                or 2 * cost > previous_cost
            ):
                break
            previous_cost = cost
        return _apply_label_merges(
            labels,
            connected_components(self._links(self._block_tiles(members, buckets))),
        )

    def _shared_buckets(self) -> DataFrame:
        band_rows = self.similarity.band_rows
        band = F.col("band")
        bands = F.explode(F.sequence(F.lit(0), F.lit(self.similarity.bands - 1)))
        n_slots = F.least(
            F.ceil(F.col("n_bytes") / _BYTES_PER_SLOT), F.lit(self.block_size)
        )
        members = (
            self.nodes.withColumn("seats", n_slots)
            .withColumn("band", bands)
            .select(
                F.xxhash64(
                    band, F.substring("signature", band * band_rows + 1, band_rows)
                ).alias("bucket"),
                "band",
                "node",
                "seats",
            )
        )
        shared_buckets = materialize(
            members.groupBy("bucket").count().filter("count > 1").select("bucket"),
            "buckets",
        )
        candidates, _ = split_by_presence(members, shared_buckets, "bucket")
        return materialize(
            candidates.join(shared_buckets, "bucket").withColumn(
                "label", F.col("node")
            ),
            "members",
        )

    def _leader_tiles(self, members: DataFrame, attempt: int) -> DataFrame:
        """Build one two-node tile per label. The leader has the smaller label, so the edges form a forest."""
        rank = F.struct(
            "label", F.xxhash64("node", F.lit(attempt)).alias("draw"), "node"
        )
        leaders = members.groupBy("bucket").agg(F.min(rank).alias("leader"))
        best_pairs = (
            join_skewed(members, leaders, ["bucket"])
            .filter(F.col("label") != F.col("leader.label"))
            .groupBy("label", "node", "leader")
            .count()
            .groupBy("label")
            .agg(F.max(F.struct("count", "node", "leader")).alias("best"))
        )
        endpoints = F.array(
            F.struct("best.node", "label"),
            F.struct("best.leader.node", "best.leader.label"),
        )
        tiles = best_pairs.select(F.col("label").alias("tile"), F.inline(endpoints))
        return join_skewed(tiles, self.nodes, ["node"]).withColumns(
            {"band": F.lit(0), "side": F.lit(0)}
        )

    def _open_buckets(self, members: DataFrame) -> DataFrame:
        """Return buckets with multiple labels, with block counts for the dominant label and for the rest."""
        by_label = members.groupBy("bucket", "label").agg(F.sum("seats").alias("seats"))
        sizes = by_label.groupBy("bucket").agg(
            F.sum("seats").alias("size"),
            F.max(F.struct("seats", "label")).alias("main"),
        )
        return sizes.filter(F.col("size") > F.col("main.seats")).select(
            "bucket",
            "size",
            F.col("main.label").alias("main_label"),
            F.ceil(F.col("main.seats") / self.block_size).alias("main_blocks"),
            F.ceil((F.col("size") - F.col("main.seats")) / self.block_size).alias(
                "mixed_blocks"
            ),
        )

    def _block_tiles(self, members: DataFrame, buckets: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a bucket, unless both belong to the dominant label."""
        n_mixed = F.col("mixed_blocks")
        n_main = F.col("main_blocks")
        node_hash = F.xxhash64("node")
        is_main = F.col("label") == F.col("main_label")
        block = F.col("block")
        other_block = F.col("other")
        return (
            join_skewed(members, buckets, ["bucket"])
            .join(self.nodes, "node")
            .withColumn(
                "block",
                F.when(is_main, n_mixed + F.pmod(node_hash, n_main)).otherwise(
                    F.pmod(node_hash, n_mixed)
                ),
            )
            .withColumn(
                "other",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.when(is_main, n_mixed).otherwise(n_mixed + n_main) - 1,
                    )
                ),
            )
            .withColumn(
                "tile",
                F.concat_ws(
                    ":",
                    "bucket",
                    "band",
                    F.least(block, other_block),
                    F.greatest(block, other_block),
                ),
            )
            .withColumn("side", F.signum(block - other_block).cast("int"))
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges from a `source` label to a smaller `target`, fetching text only for unpruned pairs."""
        signatures = tiles.select(
            F.col("tile").cast("string"),
            "band",
            "side",
            "node",
            "label",
            "n_shingles",
            "signature",
        )
        schema = "tile string, node long, label long, partners array<long>"
        candidates = materialize(
            map_groups(
                signatures,
                partial(_prune_candidates, self.similarity, self.test),
                schema,
            ),
            "survivors",
        )
        candidate_keys = materialize(
            self.nodes.join(candidates, "node", "left_semi").select(
                "node", "doc_id", "digest"
            ),
            "needed",
        )
        candidate_docs, _ = split_by_presence(self.docs, candidate_keys, "doc_id")
        texts = join_skewed(
            candidate_docs.withColumn("digest", _digest()),
            candidate_keys,
            ["doc_id", "digest"],
        )
        with_texts = join_skewed(
            candidates,
            texts.select("node", F.col("text").cast("binary")).distinct(),
            ["node"],
        )
        verify = partial(_verify_candidates, self.similarity.shingle_words, self.test)
        with unless_configured(self.docs.sparkSession, _SMALL_ARROW_BATCH_CONFIG):
            return materialize(
                map_groups(with_texts, verify, "source long, target long"), "links"
            )


def _apply_label_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    merged = join_skewed(rows, merges.toDF("label", "merged"), ["label"], "left")
    return merged.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _compute_sketches(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    multipliers = minhash.generate_permutations(
        similarity.signature_size, similarity.seed
    )
    for doc_id, digest, text in rows:
        hashes = _get_unique_shingle_hashes(text, similarity.shingle_words)
        # The lowest bit is always set, so drop it and keep the next 8 bits.
        signature = (
            (minhash.compute_signature(hashes, multipliers) >> 1)
            .astype(np.uint8)
            .tobytes()
            if len(hashes)
            else None
        )
        yield doc_id, digest, len(text), len(hashes), signature


def _get_unique_shingle_hashes(text: bytes, width: int) -> np.ndarray:
    hashes = np.sort(minhash.hash_shingles(text.lower().split(), width))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _prune_candidates(
    similarity: SimilarityConfig, test: SequentialTest, members: list[tuple]
) -> Iterator[tuple]:
    """Yield the tile members in pairs that survive pruning. Each pair is recorded in one member's partner list.

    A two-block tile has sides -1 and 1; a single-block tile has only side 0.
    """
    tiles, bands, *numeric_columns, signatures = zip(*members, strict=True)
    sides, nodes, labels, sizes = map(np.array, numeric_columns)
    signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(members), -1)
    passes_size_filter = test.reaches_threshold(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    candidate_mask = (
        np.equal.outer(sides, -sides)
        & np.less.outer(labels, labels)
        & passes_size_filter
    )
    left, right = test.survivors(signatures, *np.nonzero(candidate_mask))
    if not len(left):
        return
    # A pair that matches in multiple bands is handled only in the first.
    earlier_bands = (
        signatures[:, : bands[0] * similarity.band_rows]
        .copy()
        .view(f"V{similarity.band_rows}")
    )
    partners: dict[int, list[int]] = {}
    is_paired = np.zeros(len(members), bool)
    left_indices, starts = np.unique(left, return_index=True)
    for left_index, right_indices in zip(
        left_indices.tolist(), np.split(right, starts[1:]), strict=True
    ):
        new_partners = right_indices[
            ~(earlier_bands[right_indices] == earlier_bands[left_index]).any(axis=1)
        ]
        if len(new_partners):
            partners[left_index] = nodes[new_partners].tolist()
            is_paired[left_index] = is_paired[new_partners] = True
    for i in np.flatnonzero(is_paired):
        yield tiles[0], nodes[i], labels[i], partners.get(i, [])


def _verify_candidates(
    width: int, test: SequentialTest, members: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of verified edges between a tile's labels, using union-find to skip connected pairs."""
    labels = {node: label for _, node, label, _, _ in members}
    texts = {node: text for _, node, _, _, text in members}
    hashes = {
        node: _get_unique_shingle_hashes(text, width) for node, text in texts.items()
    }
    parents = {label: label for label in labels.values()}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    def are_near_duplicates(left: int, right: int) -> bool:
        n_shared = len(np.intersect1d(hashes[left], hashes[right], assume_unique=True))
        if not test.reaches_threshold(
            n_shared, len(hashes[left]) + len(hashes[right]) - n_shared
        ):
            return False
        left_shingles, right_shingles = (
            minhash.build_shingle_set(texts[node].lower().split(), width)
            for node in (left, right)
        )
        return test.reaches_threshold(
            len(left_shingles & right_shingles), len(left_shingles | right_shingles)
        )

    for _, node, label, partners, _ in members:
        for partner in partners:
            target, source = sorted((find_root(label), find_root(labels[partner])))
            if source != target and are_near_duplicates(node, partner):
                parents[source] = target
                yield source, target
