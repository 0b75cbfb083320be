"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which says little about containment unless both set sizes are known. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are therefore partitioned by size, and each partition converts
the containment threshold into its own Jaccard threshold. The similarity between a short item and a very long
document is too small to detect, so each partition splits the document into consecutive windows of bounded size.

If a document contains a fraction t of an item's q shingles, then under each permutation the item's MinHash value
matches that of some window of w shingles with probability at least t q / (q + w), wherever those shingles occur.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from math import ceil, log
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm import minhash
from ticketloom.llm.frames import document_key, text_or_empty
from ticketloom.llm.tasks import map_partitions, get_column_type
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.workspace import materialize

# Lowercases A-Z and replaces ASCII punctuation with spaces, so matching ignores case and punctuation.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Ratio of a size partition's window length to its minimum item size, both in shingles.
_WINDOW_RATIO = 8
_BLOOM_BYTES_PER_KEY = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `document`, `item_id` and the exact `containment` for each benchmark item found in a document.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`, and `document` is a `document_key`. A
    document matches an item if it contains at least `threshold` of the item's distinct shingles, ignoring ASCII
    case and punctuation. The false negative probability per pair is at most `miss_probability`, regardless of
    document length.

    Null text and text without words never match. An item with fewer than `shingle_words` words is too short to
    indicate contamination and only matches a document with exactly those words. Duplicate rows on either side
    count once, and other columns are ignored.

    Items stay on the executors, and `docs` is scanned twice regardless of the item count. Only a Bloom filter of
    at most `block_bytes` is broadcast; a saturated filter lets more keys into the join but never drops a match.
    Text is shuffled only for candidates.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("The threshold and the miss probability lie between 0 and 1.")
    multipliers = minhash.generate_permutations(
        ceil(log(miss_probability) / log(1 - threshold / (1 + _WINDOW_RATIO))), seed=0
    )
    text = text_or_empty("text").cast("binary").alias("text")
    texts = docs.select("doc_id", document_key().alias("document"), text)
    items = benchmark.select("item_id", text).withColumn(
        "item", F.xxhash64("item_id", "text")
    )
    pairs = materialize(
        _find_candidate_pairs(texts, items, shingle_words, multipliers, block_bytes),
        "contamination-candidates",
    )

    prefiltered_docs, _ = split_by_presence(
        texts, pairs.select("document.doc_id"), "doc_id"
    )
    candidate_docs = join_skewed(
        prefiltered_docs.drop("doc_id"),
        pairs.select("document"),
        ["document"],
        "left_semi",
    ).distinct()
    candidate_items = join_skewed(pairs, items.distinct(), ["item"])
    # The document row has a null item and sorts first, so its text is sent once rather than once per candidate.
    combined = candidate_docs.unionByName(
        candidate_items, allowMissingColumns=True
    ).select("document", "item", "item_id", "text")
    combined = combined.repartition("document").sortWithinPartitions("document", "item")
    verify = partial(_verify_candidates, shingle_words, Fraction(str(threshold)))
    schema = f"document {get_column_type(texts, 'document')}, item_id {get_column_type(items, 'item_id')}, containment double"
    return materialize(
        map_partitions(combined, verify, schema), "contamination"
    ).distinct()


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize the `matches` from `find_benchmark_items` for each row of `docs`.

    Returns `doc_id`, `contaminated`, `n_items`, the maximum `containment` (0 without a match) and `items`, a
    sorted, comma-separated list of matched item IDs.
    """
    per_document = matches.groupBy("document").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_set("item_id")).cast("array<string>").alias("items"),
    )
    return join_skewed(
        docs.select(document_key().alias("document")),
        per_document,
        ["document"],
        "left",
    ).select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("containment").alias("containment"),
        F.concat_ws(",", "items").alias("items"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that appear in the `matches` from `find_benchmark_items`, preserving all columns."""
    candidate_docs, clean_docs = split_by_presence(
        docs, matches.select("document.doc_id"), "doc_id"
    )
    keyed_docs = candidate_docs.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    return clean_docs.union(
        join_skewed(
            keyed_docs, matches.select("document"), ["document"], "left_anti"
        ).select("row.*")
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    multipliers: np.ndarray,
    max_bytes: int,
) -> DataFrame:
    """Return distinct (`document`, `item`) pairs where a document window shares a MinHash value with the item."""
    generate_keys = partial(_generate_item_keys, width, multipliers)
    signatures = map_partitions(
        items.select("item", "text"),
        generate_keys,
        "item long, window long, keys array<long>",
    )
    signatures = materialize(signatures.distinct(), "benchmark-signatures")
    index = signatures.select("item", F.explode("keys").alias("key"))
    n_items, windows = signatures.agg(
        F.count("*"), F.sort_array(F.collect_set("window"))
    ).first()

    filter_bytes = min(max_bytes, _BLOOM_BYTES_PER_KEY * n_items * len(multipliers))
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, filter_bytes)
    )
    generate_probes = partial(_generate_window_keys, bloom, windows, width, multipliers)
    probes = map_partitions(
        texts.select("document", "text"),
        generate_probes,
        f"document {get_column_type(texts, 'document')}, key long",
    )
    return join_skewed(probes, index, ["key"]).select("document", "item").distinct()


def _encode_signature_keys(signatures: np.ndarray, window_size: int) -> np.ndarray:
    """Pack each entry's size partition, permutation index and value into a 64-bit join key, mixed bijectively."""
    permutations = np.arange(signatures.shape[-1], dtype=np.uint64)
    return (
        (
            (signatures | (permutations << 32 | window_size.bit_length() << 56))
            * _HASH_MULTIPLIER
        )
        .view(np.int64)
        .ravel()
    )


def _generate_item_keys(
    width: int, multipliers: np.ndarray, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each item with its size partition's window size and its signature keys. Skip items without words."""
    for item, text in rows:
        if words := _tokenize(text):
            hashes = np.unique(minhash.hash_shingles(words, width))
            window_size = _WINDOW_RATIO << (len(hashes).bit_length() - 1)
            yield item, window_size, _encode_signature_keys(
                minhash.compute_signature(hashes, multipliers), window_size
            ).tolist()


def _build_bloom_filter(index: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a blocked Bloom filter of 2^n 64-bit slots. Executors set two bits in one slot for each `key`."""
    bloom = np.zeros(1 << max(0, max_bytes.bit_length() - 4), np.int64)
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright("key", shift).cast("int"))
        for shift in (52, 58)
    )
    slot = F.shiftright("key", 30).bitwiseAND(len(bloom) - 1)
    slots, bits = (
        index.groupBy(slot)
        .agg(F.bit_or(first_bit.bitwiseOR(second_bit)))
        .toArrow()
        .columns
    )
    bloom[slots.to_numpy()] = bits.to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = bloom.take(keys >> 30 & len(bloom) - 1)
    return (bits >> (keys >> 52 & 63) & bits >> (keys >> 58 & 63) & 1).astype(bool)


def _generate_window_keys(
    bloom: Broadcast,
    windows: Sequence[int],
    width: int,
    multipliers: np.ndarray,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    """Yield each document's window signature keys that pass the Bloom filter.

    Signatures are computed once at the smallest window size and merged for larger windows.
    """
    for document, text in rows:
        words = _tokenize(text)
        if not (words and windows):
            continue
        base_size = min(windows[0], 512)
        signatures = minhash.compute_window_signatures(
            minhash.hash_shingles(words, width), multipliers, base_size
        )
        for window_size in windows:
            keys = _encode_signature_keys(
                np.minimum.reduceat(
                    signatures, np.arange(0, len(signatures), window_size // base_size)
                ),
                window_size,
            )
            yield from (
                (document, key)
                for key in set(keys[_might_contain(bloom.value, keys)].tolist())
            )


def _verify_candidates(
    width: int, threshold: Fraction, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for document, group in groupby(rows, itemgetter(0)):
        doc_shingles = minhash.build_shingle_set(_tokenize(next(group)[-1]), width)
        for _, _, item_id, text in group:
            item_shingles = minhash.build_shingle_set(_tokenize(text), width)
            if (
                containment := Fraction(
                    len(item_shingles & doc_shingles), len(item_shingles)
                )
            ) >= threshold:
                yield document, item_id, float(containment)
