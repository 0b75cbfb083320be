"""Tests for quality metrics against reference SQL, and for filtering against labels and synthetic low-quality text."""

from collections import Counter
from math import ceil, log2, sqrt
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_native_plan,
    generate_prose,
    read_table_rows,
    table,
    write_documents,
)
from tests.support import assert_same_rows, count_shuffled_rows
from ticketloom.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_language_references,
    jensen_shannon_distance,
)
from ticketloom.llm.queries import document_quality
from ticketloom.llm.statements import QUALITY_MEASURES_SQL

DOCS_SCHEMA = "doc_id long, text string, lang string, kept string"


def test_sample_corpus_metrics_match_sql_and_verdicts_match_labels(spark, sample_data):
    result = document_quality(spark, sample_data)
    assert_native_plan(result)
    assert_columns_match_sql(result, sample_data, "documents", QUALITY_MEASURES_SQL)
    kept_by_id = {
        row.doc_id: row.kept for row in result.collect() if not row.base_failed
    }
    verdicts = [
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_table_rows(sample_data, "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert (1, False) not in verdicts
    assert verdicts.count((0, False)) > 10 * verdicts.count((0, True))


@pytest.mark.parametrize("empty", [False, True])
def test_metrics_match_sql_for_edge_case_and_boundary_texts(spark, tmp_path, empty):
    def make_numeric_text(count):
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_numeric_text(49),
        make_numeric_text(50),
        f"{make_numeric_text(75)} {make_numeric_text(25)}",
        f"{make_numeric_text(74)} {make_numeric_text(25)}",
    ]
    data_dir = write_documents(
        tmp_path,
        [] if empty else [*EDGE_CASE_TEXTS, *boundary_texts, "spam " * 100_000],
    )
    assert_columns_match_sql(
        document_quality(spark, data_dir), data_dir, "documents", QUALITY_MEASURES_SQL
    )


def test_drops_low_quality_and_wrong_language_docs_but_keeps_unknown_languages(spark):
    rng = Random(0)
    valid_rows = [
        (n, generate_prose(rng, rng.randint(50, 400), lang), lang, "x")
        for n in range(60)
        for lang in COMMON_WORDS
    ]
    valid_rows += [
        valid_rows[0],
        (None, generate_prose(rng, 200), None, "x"),
        (61, generate_prose(rng, 200).upper(), "rare", "x"),
    ]
    text = generate_prose(rng, 400)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        generate_prose(rng, 900, "de"),
        None,
        "too short",
    ]
    low_quality_texts.append(" ".join(str(rng.random()) for _ in range(200)))
    docs = table(
        spark,
        valid_rows
        + [(100 + n, text, "en", "x") for n, text in enumerate(low_quality_texts)],
        DOCS_SCHEMA,
    )

    references = fit_language_references(docs)
    assert {row.lang: row.common_words[0] for row in references.collect()} == {
        "en": "the",
        "de": "der",
    }
    assert_same_rows(drop_low_quality(docs, references), valid_rows)
    unscored_df = assess_quality(docs, references).filter(
        "word_distance IS NULL AND character_distance IS NULL"
    )
    assert {row.doc_id for row in unscored_df.collect()} == {None, 61, 104, 105}


def test_null_language_docs_are_scored_by_character_distance_only(spark):
    rng = Random(1)
    texts = [
        *(generate_prose(rng, 200) for _ in range(30)),
        generate_prose(rng, 3000, "de"),
        generate_prose(rng, 200).upper(),
    ]
    docs = table(
        spark, ((n, text, None, "x") for n, text in enumerate(texts)), DOCS_SCHEMA
    )
    assert {
        row.doc_id
        for row in drop_low_quality(docs, fit_language_references(docs)).collect()
    } == set(range(31))


@pytest.mark.parametrize("frequent", ["the", "nevertheless"])
def test_rare_long_words_are_not_shuffled(spark, frequent):
    rng = Random(2)
    rare_words = [
        ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(2000)]
        for _ in range(50)
    ]
    texts = (
        " ".join([frequent, frequent, *COMMON_WORDS["en"]] * 10 + words)
        for words in rare_words
    )
    docs = table(
        spark, ((n, text, "en", "x") for n, text in enumerate(texts)), DOCS_SCHEMA
    ).coalesce(2)
    references = []
    assert (
        count_shuffled_rows(
            spark, lambda: references.extend(fit_language_references(docs).collect())
        )
        < 10_000
    )
    assert [row.common_words[0] for row in references] == [frequent]


@pytest.mark.parametrize("common_words", [1, 3, 20])
@pytest.mark.side_by_side
def test_common_word_frequencies_match_python_reference_for_any_word_length(
    spark, common_words
):
    rng = Random(3)
    corpus = {
        "short": [generate_prose(rng, 100 + n) for n in range(10)],
        "mixed": [
            generate_prose(rng, 100 + n) + " nevertheless -------- | however," * n
            for n in range(10)
        ],
        "tied": ["zu abcdefgh " * 30] * 10,
        "flat": [
            " ".join("".join(rng.choices("éñжя字", k=9)) for _ in range(300))
            for _ in range(10)
        ],
        None: ["one " * 60 + "otherwise"] * 10,
    }

    def compute_expected_reference(texts):
        weights = Counter()
        for words in map(str.split, texts):
            for word in words:
                weights[word] += ceil(10**7 / len(words))
        top_words = sorted(
            filter(str.isalpha, weights), key=lambda word: (-weights[word], word)
        )[:common_words]
        bins = [
            *(weights[word] for word in top_words),
            weights["--------"] + weights["|"],
        ]
        return top_words, [
            weight / weights.total() for weight in (*bins, weights.total() - sum(bins))
        ]

    rows = [
        (1, text, lang, "x")
        for lang, texts in corpus.items()
        for text in (*texts, *EDGE_CASE_TEXTS)
    ]
    docs = table(spark, [*rows, (None, "nevertheless " * 60, "rare", "x")], DOCS_SCHEMA)
    references = fit_language_references(docs, common_words=common_words).collect()
    assert {row.lang: (row.common_words, row.word_shares) for row in references} == {
        lang: compute_expected_reference(texts) for lang, texts in corpus.items()
    }


def test_jensen_shannon_distances(spark):
    pairs = [([2, 2], [5, 5]), ([1, 0], [0, 3]), ([1, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, sqrt(1.5 - 0.75 * log2(3))])
