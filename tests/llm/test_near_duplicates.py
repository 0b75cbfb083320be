"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_table_rows,
    table,
    create_texts_df,
)
from tests.support import assert_same_rows
from ticketloom.llm import minhash, near_duplicates
from ticketloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ticketloom.llm.queries import near_duplicate_groups
from ticketloom.llm.similarity import SequentialTest, SimilarityConfig
from ticketloom.llm.tasks import map_groups


def brute_force_near_duplicates(texts, shingle_words):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[left_id] & shingles[right_id])
            >= 4 * (min_size + max_size)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_on_sample_corpus(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_data, "documents")
    }
    assert_same_rows(
        near_duplicate_groups(spark, sample_data), brute_force_near_duplicates(texts, 2)
    )


def test_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(spark):
    rng = Random(0)
    original = generate_prose(rng, 150)
    shared_prefix = generate_prose(rng, 80)
    long_text = generate_prose(rng, 60_000)
    cluster = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
    partial_overlaps = [f"{shared_prefix} {generate_prose(rng, 25)}" for _ in range(60)]
    chain = [generate_prose(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # 100, 80 and 63 shingles: the first two are exactly at the Jaccard threshold, the last two just below it.
    boundary_texts = [" ".join(map(str, range(length))) for length in (104, 84, 67)]
    texts = [
        *cluster,
        *partial_overlaps,
        *chain,
        *boundary_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *EDGE_CASE_TEXTS * 2,
        " ONE\n",
    ]
    rng.shuffle(texts)

    groups_df = find_near_duplicates(create_texts_df(spark, texts), block_size=4)
    assert_same_rows(groups_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))


def test_splits_long_texts_across_tiles_even_when_row_count_fits_one_tile(
    spark, monkeypatch
):
    max_tile_sizes = []

    def spy_map_groups(tiles_df, func, schema):
        max_tile_sizes.append(
            tiles_df.groupBy("tile").count().agg({"count": "max"}).first()[0] or 0
        )
        return map_groups(tiles_df, func, schema)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    rng = Random(2)
    shared_prefix = generate_prose(rng, 200)
    texts = [
        f"{shared_prefix} {generate_prose(rng, rng.randint(22, 34))}".ljust(600_000)
        for _ in range(48)
    ]
    groups_df = find_near_duplicates(create_texts_df(spark, texts), block_size=48)
    assert_same_rows(groups_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))
    assert 2 < max(max_tile_sizes) <= 24


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(1)
    text_a, text_b, text_c = (generate_prose(rng, 100) for _ in range(3))
    expected = [
        (1, text_a, "a", "b"),
        (1, text_b, "c", "d"),
        (None, text_c, "e", "f"),
        (7, None, "g", "h"),
        (8, None, "", ""),
    ]
    duplicates = [
        expected[0],
        expected[3],
        (2, text_a + " more", "", ""),
        (None, text_a, "", ""),
    ]
    docs = table(
        spark,
        expected + duplicates,
        "doc_id long, text string, digest string, row string",
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(result_df, expected)


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicates(create_texts_df(spark, [])).collect() == []


def test_minhash_match_counts_are_consistent_with_independent_permutations():
    rng = np.random.default_rng(0)
    multipliers = minhash.generate_permutations(288, seed=0)
    shingle_sets = (rng.integers(2**64, size=100, dtype=np.uint64) for _ in range(2000))
    match_counts = [
        (
            minhash.compute_signature(s[:90], multipliers)
            == minhash.compute_signature(s[10:], multipliers)
        ).sum()
        for s in shingle_sets
    ]
    assert np.mean(match_counts) == pytest.approx(288 * 0.8, rel=0.005)
    assert np.var(match_counts) == pytest.approx(288 * 0.8 * 0.2, rel=0.15)


@pytest.mark.parametrize(("agreement", "surviving"), [(0.8, 5000), (0.5, 0)])
def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    agreement, surviving
):
    config = SimilarityConfig()
    mismatches = (
        np.random.default_rng(0).random((5001, config.signature_size)) > agreement
    )
    mismatches[0] = False
    left, _ = SequentialTest(config).survivors(
        mismatches.astype(np.uint8), np.arange(1, 5001), np.zeros(5000, int)
    )
    assert len(left) == surviving


def test_lower_miss_probability_prunes_less_aggressively():
    conservative, aggressive = (
        SequentialTest(SimilarityConfig(miss_probability=p)).least_matches
        for p in (1e-9, 1e-2)
    )
    assert all(
        conservative[n_compared] < min_matches
        for n_compared, min_matches in aggressive.items()
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 0.3}, {"miss_probability": 1}]
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)
