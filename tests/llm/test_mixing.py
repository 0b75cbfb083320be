"""Test mix targets against hand-computed values and check sampling invariants."""

from collections import Counter
from random import Random
from statistics import pvariance

import pytest

from tests.llm.support import read_table_rows, table, write_documents
from tests.support import assert_same_rows
from ticketloom.llm.mixing import (
    assign_blocks_to_shards,
    sample_mix,
    measure_documents,
    apply_mix,
    plan_targets,
    weights_by_name,
    round_robin_weights,
)
from ticketloom.llm.queries import source_mix

SIZES_SCHEMA = "doc_id long, source string, size long"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Splitting 900 words 5 : 2 : 1 : 5 : 2 caps "B", "é" and null immediately, then "a" after redistribution.
    sizes_df = table(
        spark,
        [(1, "B", 100), (2, "a", 100), (3, "b", 350), (4, "é", 50), (5, None, 0)],
        SIZES_SCHEMA,
    )
    targets_df = plan_targets(
        sizes_df, round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2
    )
    assert_same_rows(
        targets_df.select("source", "weight", "target"),
        [
            ("B", 5.0, 200.0),
            ("a", 2.0, 200.0),
            ("b", 1.0, 400.0),
            ("é", 5.0, 100.0),
            (None, 2.0, 0.0),
        ],
    )


def test_caps_volume_at_capacity_of_weighted_sources(spark):
    sizes_df = table(spark, [(1, "a", 10), (2, "b", 90), (3, None, 20)], SIZES_SCHEMA)
    targets_df = plan_targets(sizes_df, weights_by_name({"a": 1, None: 3}))
    assert_same_rows(
        targets_df.select("source", "target"), [("a", 10.0), ("b", 0.0), (None, 20.0)]
    )


def test_mix_meets_targets_on_sample_corpus(spark, sample_data):
    rows = source_mix(spark, sample_data).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(sample_data, "documents")
    }
    targets = {row.source: row.target for row in rows}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.01
        )


def test_assigns_each_block_once_to_equal_shards_with_hypergeometric_variance(spark):
    quotas = {1: 6000, 2: 3000, 3: 2999, 4: 1}
    rows = assign_blocks_to_shards(
        table(spark, quotas.items(), "source_no long, quota long"), blocks_per_shard=20
    ).collect()
    assert sorted((row.source_no, row.block) for row in rows) == [
        (n, b) for n in quotas for b in range(quotas[n])
    ]
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(600), 20)
    first_source_counts = Counter(row.shard for row in rows if row.source_no == 1)
    assert pvariance(
        [first_source_counts[shard] for shard in range(600)]
    ) == pytest.approx(20 * 0.5 * 0.5, rel=0.2)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rng = Random(0)
    regular_rows = [
        (i, "word " * rng.randint(1, 40), rng.choice(["a", "a", None]), "own")
        for i in range(400)
    ]
    edge_case_rows = [
        (None, "no id", "b", ""),
        (500, "twice", "b", ""),
        (500, "twice", "b", ""),
        (501, "x " * 9000, "b", ""),
    ]
    edge_case_rows += [(502, None, "b", ""), (503, "", "c", "")]
    docs = table(
        spark,
        regular_rows + edge_case_rows,
        "doc_id long, text string, source string, shard string",
    )

    def build_mix(df):
        sizes_df = measure_documents(df)
        targets_df = plan_targets(
            sizes_df,
            weights_by_name({"a": 1, "b": 99, "c": 1, None: 1}),
            volume=1.5,
            max_epochs=2,
        )
        return apply_mix(
            df,
            sample_mix(
                sizes_df,
                targets_df,
                block_size=100,
                blocks_per_shard=10,
                tolerance=0.05,
            ),
        )

    result_df = build_mix(docs)
    rows = result_df.collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        "source",
        "epoch",
        "shard",
        "position",
    ]
    assert Counter(row.doc_id for row in rows if row.source in ("b", "c")) == {
        None: 2,
        500: 4,
        501: 2,
    }
    for shard in {row.shard for row in rows}:
        positions = list(
            dict.fromkeys(row.position for row in rows if row.shard == shard)
        )
        assert positions == list(range(len(positions)))
    assert_same_rows(build_mix(docs.repartition(5)), rows)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_documents(tmp_path, [])).collect() == []
