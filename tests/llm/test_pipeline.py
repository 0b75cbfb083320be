"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

from random import Random

import corpus_pipeline
from tests.llm.support import generate_prose, write_table
from ticketloom.llm.tables import read_corpus_table
from ticketloom.workspace import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    benchmark_item = generate_prose(rng, 25)
    texts = dict(enumerate(generate_prose(rng, 150) for _ in range(40)))
    texts |= {
        50: None,
        51: texts[0].upper(),
        52: texts[1],
        53: f"{texts[2]} and more",
        54: f"{generate_prose(rng, 900)} {benchmark_item}",
    }
    texts[3] += " mail jo@mail.example"
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3], text and len(text))
        for doc_id, text in texts.items()
    ]
    write_table(tmp_path, "benchmark", [(1, benchmark_item)])
    data_dir = write_table(tmp_path, "documents", [*rows, rows[4]])

    docs = input_df = read_corpus_table(spark, data_dir, "documents")
    dropped_ids, results = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        ids_before = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
        dropped_ids[name] = ids_before - {row.doc_id for row in results[name]}

    assert list(dropped_ids.values())[:4] == [{50, 51}, {52, 53}, {54}, set()]
    texts[3] = texts[3].replace("jo@mail.example", "[EMAIL]")
    assert sorted(row.doc_id for row in results["pii"]) == list(range(40))
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
        for row in results["mixing"]
    )
    assert [
        sum(row.source == source for row in results["mixing"])
        for source in ("a", "b", None)
    ] == [28, 21, 11]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", [])
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
