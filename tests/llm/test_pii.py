"""Test PII patterns against reference regexes, and the CRF against exhaustive enumeration. All PII is synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, create_texts_df
from tests.support import assert_same_rows
from ticketloom.llm.pii import find_pii, fit_pii_model, redact_pii, standard_pii_model
from ticketloom.llm.pii_examples import generate_synthetic_examples
from ticketloom.llm.pii_patterns import find_pattern_spans
from ticketloom.llm.pii_segments import (
    decode_entities,
    find_structured_segments,
    lattice,
)
from ticketloom.llm.pii_tokens import TokenFeatureScorer
from ticketloom.llm.queries import personal_data
from ticketloom.llm.semi_crf import MAX_ENTITY_TOKENS, SemiMarkovCrf


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        doubled_sum = sum(
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and (doubled_sum + sum(extract_digits(value)[::-2])) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-_+( é",
                "a",
                "a@b.c",
                "0",
                "25",
                "256",
                "1.2.3",
                "+1555",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert list(find_pattern_spans("".join(fragments))) == find_reference_spans(
        "".join(fragments)
    )


def test_redacts_pii_and_leaves_other_text_unchanged(spark):
    pii_cases = {
        "Write to Dr. Maria Keller at m.keller@clinic.example.": "Write to Dr. [PERSON] at [EMAIL].",
        "Yesterday Sarah Okafor met Jean-Pierre Roux.": "Yesterday [PERSON] met [PERSON].",
        "a letter from John F. Baxter, unsigned": "a letter from [PERSON], unsigned",
        "seen 10.1.2.173 4111111111111111 today": "seen [IP] [CARD] today",
        "🙂 call (415) 555-0134 or +44 20 7946 0958.": "🙂 call [PHONE] or [PHONE].",
        "pay to DE89 3704 0044 0532 0130 00, please": "pay to [IBAN], please",
        "they live at 221 Baker Street in town": "they live at [ADDRESS] in town",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
        "with SSN 219-09-9999": "with SSN [NATIONAL_ID]",
        "x" * 200_000 + " a@b.example": "x" * 200_000 + " [EMAIL]",
    }
    non_pii_texts = [
        None,
        "",
        "Apache License, Version 2.0. The 3 New Rules of 2019 cost $1,250.50 on 2026-03-02 at 14:30.",
        "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixes order 4111111111111112 in New York",
        "The bus to James Hospital passes George Street. Ask Anna about it.",
        "7" * 50_000,
    ]
    cases = [*pii_cases.items(), *zip(non_pii_texts, non_pii_texts, strict=True)] * 2
    docs = table(
        spark,
        ((None, text, expected) for text, expected in cases),
        "doc_id long, text string, spans string",
    )
    rows = redact_pii(docs, standard_pii_model()).collect()
    assert (
        [row.text for row in rows]
        == [row.spans for row in rows]
        == [expected for _, expected in cases]
    )


def test_model_fitted_on_capped_sample_detects_held_out_entities(spark):
    train_df = table(
        spark,
        generate_synthetic_examples(1500, seed=1),
        "text string, spans array<struct<kind string, start int, end int>>",
    )
    held_out = generate_synthetic_examples(400, seed=2)
    rows = find_pii(
        create_texts_df(spark, (text for text, _ in held_out)),
        fit_pii_model(train_df, 1200),
    ).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(held_out) for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redacts_out_of_vocabulary_names_and_secrets_without_digits(spark):
    # These names and passwords are synthetic test data.
    cases = {
        "Priya Sharma met Wei Zhang": "[PERSON] met [PERSON]",
        "Mark Okafor signed": "[PERSON] signed",
        "We spoke to Łukasz Kowalski and Иван Петров.": "We spoke to [PERSON] and [PERSON].",
        "password: Sunshine": "password: [SECRET]",
        'db_password = "correct-horse-battery"': 'db_password = "[SECRET]"',
        "word " * 2047 + "Aisha Bello signed": "word " * 2047 + "[PERSON] signed",
        "weather: Sunshine": "weather: Sunshine",
        "the password policy changed": "the password policy changed",
    }
    assert_same_rows(
        redact_pii(create_texts_df(spark, cases), standard_pii_model()),
        list(enumerate(cases.values())),
    )


def test_learns_labels_from_text_without_uppercase_digits_or_symbols(spark):
    # These names are synthetic test data.
    names = ["".join(letters) for letters in product("bdk", "aeiou", "lmn", "ao")]
    rows = [
        (f"it was signed by {name} at noon", [("person", 17, 21)]) for name in names
    ]
    train_df = table(
        spark, rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    redacted_df = redact_pii(
        create_texts_df(spark, ["it was signed by priya at noon"]),
        fit_pii_model(train_df),
    )
    assert redacted_df.first().text == "it was signed by [PERSON] at noon"


def test_pruned_decoding_matches_full_lattice_decoding():
    scorer = TokenFeatureScorer(standard_pii_model())
    texts = [text for text, _ in generate_synthetic_examples(150, seed=3)]
    for tokens in map(scorer.tokenizer(), [*texts, " ".join(texts)]):
        indices = range(len(tokens))
        segment_starts = {
            last: list(indices[max(0, last + 1 - MAX_ENTITY_TOKENS) : last + 1])
            for last in indices
        }
        expected = scorer.model.decode(
            lattice(tokens, indices, find_structured_segments(tokens), segment_starts),
            len(tokens),
        )
        assert list(decode_entities(tokens, scorer)) == expected


def test_null_texts_and_empty_tables_have_no_spans(spark):
    assert_same_rows(
        find_pii(create_texts_df(spark, [None, ""]), standard_pii_model()),
        [(0, []), (1, [])],
    )
    assert find_pii(create_texts_df(spark, []), standard_pii_model()).collect() == []


LATTICE = [
    [(start, [f"{start}-{last}", "any"]) for start in range(max(0, last - 2), last + 1)]
    for last in range(5)
]


def make_random_model(seed):
    feature_names = sorted(
        {name for step in LATTICE for _, features in step for name in features}
    )
    rng = np.random.default_rng(seed)
    weights = np.vstack([np.zeros(3), rng.normal(size=(len(feature_names), 3))])
    return SemiMarkovCrf(
        {name: row for row, name in enumerate(feature_names, 1)},
        weights,
        rng.normal(size=(3, 3)),
    )


def enumerate_labellings(model, start=0, prev_label=0):
    """Yield `(score, entities)` for every labelling of the lattice from `start` onward."""
    if start == len(LATTICE):
        yield 0.0, ()
        return
    for end, label in [
        (start + 1, 0),
        *product(range(start + 1, min(start + 3, len(LATTICE)) + 1), (1, 2)),
    ]:
        feature_indices = [
            model.features[name] for name in (f"{start}-{end - 1}", "any") if label
        ]
        segment_score = (
            model.transitions[prev_label, label]
            + model.weights[feature_indices, label].sum()
        )
        for suffix_score, entities in enumerate_labellings(model, end, label):
            yield segment_score + suffix_score, ((start, end, label),) * bool(
                label
            ) + entities


@pytest.mark.parametrize("seed", range(10))
def test_decoding_returns_highest_scoring_labelling(seed):
    model = make_random_model(seed)
    assert (
        tuple(model.decode(LATTICE, len(LATTICE)))
        == max(enumerate_labellings(model))[1]
    )


def test_fitted_model_assigns_high_probability_to_training_labels():
    entities = ((0, 2, 1), (3, 5, 2))
    scores = {
        labelling: score
        for score, labelling in enumerate_labellings(
            SemiMarkovCrf.fit([(LATTICE, entities)] * 20, n_labels=3)
        )
    }
    assert np.exp(scores[entities] - np.logaddexp.reduce(list(scores.values()))) > 0.95
