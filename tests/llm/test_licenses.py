"""Test license name detection against reference SQL, and fuzzy notice matching against hand-computed results."""

import re
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_native_plan,
    generate_prose,
    table,
    create_texts_df,
    write_documents,
)
from tests.support import assert_same_rows
from ticketloom.llm.license_templates import NOTICES, LicenseTemplate
from ticketloom.llm.licenses import WORD_PATTERN, find_licenses
from ticketloom.llm.queries import document_licenses
from ticketloom.llm.statements import LICENSE_NAMES_SQL


def test_license_names_match_sql_on_sample_corpus(spark, sample_data):
    result_df = document_licenses(spark, sample_data)
    assert_native_plan(result_df)
    assert_columns_match_sql(result_df, sample_data, "documents", LICENSE_NAMES_SQL)
    assert {(row.labels, row.score) for row in result_df.collect()} >= {
        ("", 0.0),
        ("cc-by,cc-by-nc", 1.0),
    }


@pytest.mark.parametrize("empty", [False, True])
def test_license_names_match_sql_on_edge_cases(spark, tmp_path, empty):
    license_texts = [
        "CC-BY cc_by CC\nBY cc cc by",
        "MIT licensed, émit license, mit\u00a0license, MİT license, MIT",
        "GNU General Public Licence; GNU [General] Public... License",
        f"{generate_prose(Random(0), 50_000)} apache license",
        "mit license " * 500,
    ]
    data_dir = write_documents(
        tmp_path, [] if empty else [*EDGE_CASE_TEXTS, *license_texts]
    )
    assert_columns_match_sql(
        document_licenses(spark, data_dir), data_dir, "documents", LICENSE_NAMES_SQL
    )


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        ["before", *words, "after"],
        [*words[:10], "one", "two", *words[10:25], *words[28:]],
        [*words[:20], "changed", *words[21:]],
        words[8:],
        words[9:],
        [*words, *words],
        [*words[20:], *words[:20]],
        [
            word
            for start in range(0, 40, 8)
            for word in (*words[start + 4 : start + 8], *words[start : start + 4])
        ],
    ]
    matches_df = find_licenses(
        create_texts_df(spark, map(" ".join, texts)),
        [LicenseTemplate("made-up", " ".join(words))],
    )
    assert_same_rows(
        matches_df.select("document.doc_id", "first_word", "end_word", "similarity"),
        [
            (0, 1, 41, 1.0),
            (1, 0, 39, 0.875),
            (2, 0, 40, 0.975),
            (3, 0, 32, 0.8),
            (5, 0, 40, 1.0),
            (5, 40, 80, 1.0),
        ],
    )


def test_distinguishes_standard_notices_in_duplicate_rows_with_null_ids(spark):
    rows = [
        (None, "\n * ".join(re.findall(WORD_PATTERN, notice.text.upper())), "own")
        for notice in NOTICES
    ]
    matches_df = find_licenses(
        table(spark, rows * 2, "doc_id long, text string, words string"), NOTICES
    )
    assert_same_rows(
        matches_df.select("label", "first_word", "similarity"),
        [(notice.label, 0, 1.0) for notice in NOTICES],
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        find_licenses(create_texts_df(spark, []), [LicenseTemplate("none", "...")])
