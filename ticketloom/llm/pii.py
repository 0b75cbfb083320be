"""Detect and redact PII with a semi-Markov CRF, combined with patterns for fixed-format entity types.

The patterns are precise but brittle: a card number directly after an IP address merges with it and fails validation.
The CRF scores all segmentations of the full text, and also detects entity types identifiable only from context.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.frames import bounded_sample, text_or_empty
from ticketloom.llm.pii_examples import Example, generate_synthetic_examples
from ticketloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from ticketloom.llm.pii_segments import (
    decode_entities,
    find_structured_segments,
    lattice,
)
from ticketloom.llm.pii_tokens import TokenFeatureScorer, TokenizedText
from ticketloom.llm.semi_crf import LabelledSequence, SemiMarkovCrf
from ticketloom.llm.tasks import map_partitions, get_column_type

KINDS = (*PATTERN_KINDS, "iban", "national_id", "secret", "person", "address")


def fit_pii_model(labelled: DataFrame, max_examples: int = 20_000) -> SemiMarkovCrf:
    """Train on at most `max_examples` distinct rows of sentence `text` and `spans` (`kind`, `start`, `end`).

    A span labels every token it overlaps. Spans whose kind is not in `KINDS`, or that are longer than
    `MAX_ENTITY_TOKENS`, are treated as non-entity text.
    """
    spans = F.transform("spans", lambda span: F.struct(span.kind, span.start, span.end))
    sample = bounded_sample(
        labelled.select(text_or_empty("text").alias("text"), spans.alias("spans")),
        max_examples,
    )
    return _train_crf(
        (row.text, row.spans or []) for row in sample.orderBy("text", "spans").collect()
    )


@cache
def standard_pii_model(n_examples: int = 4000) -> SemiMarkovCrf:
    """Return a model trained on synthetic sentences, for use on unlabelled corpora."""
    return _train_crf(generate_synthetic_examples(n_examples))


def find_pii(docs: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`, `by_pattern`) for each row of `docs` (`doc_id`, `text`).

    Offsets are in code points, with the end exclusive. Includes all pattern matches, plus model entities not
    contained in a match. Spans are sorted by start offset, then by `KINDS` order. Null and empty texts have no
    spans, texts are never truncated, duplicate rows each produce an output row, and other columns are ignored.
    """
    scorer = TokenFeatureScorer(model)

    def detect_in_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenize = scorer.tokenizer()
        return (
            (doc_id, _detect_spans(tokenize(text), scorer)) for doc_id, text in rows
        )

    spans_schema = (
        "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
    )
    return map_partitions(
        docs.select("doc_id", text_or_empty("text")),
        detect_in_partition,
        f"doc_id {get_column_type(docs, 'doc_id')}, {spans_schema}",
    )


def redact_pii(docs: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Null texts and other columns are unchanged.
    """
    scorer = TokenFeatureScorer(model)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        tokenize = scorer.tokenizer()
        results = (
            _redact_text(tokenize(text.as_py()), scorer) if text.is_valid else None
            for text in texts
        )
        return pa.array(results, pa.string())

    return docs.withColumn("text", redact_batch("text"))


def _train_crf(examples: Iterable[Example]) -> SemiMarkovCrf:
    return SemiMarkovCrf.fit(
        (_build_labelled_example(*example) for example in examples), len(KINDS) + 1
    )


def _build_labelled_example(
    text: str, spans: Iterable[tuple[str, int, int]]
) -> LabelledSequence:
    tokens = TokenizedText(text)
    indices = range(len(tokens))
    token_spans = [tokens.span(i, i) for i in indices]
    entities = []
    for kind, start, end in spans:
        if kind in KINDS and start is not None and end is not None:
            overlapping = [
                i
                for i, (token_start, token_end) in enumerate(token_spans)
                if token_start < end and start < token_end
            ]
            entities += [
                (first, overlapping[-1] + 1, KINDS.index(kind) + 1)
                for first in overlapping[:1]
            ]
    return LabelledSequence(
        list(lattice(tokens, indices, find_structured_segments(tokens), {})),
        entities,
        list(map(tokens.parts, indices)),
    )


def _detect_spans(
    tokens: TokenizedText, scorer: TokenFeatureScorer
) -> list[tuple[str, int, int, bool]]:
    # Every pattern requires a digit or an `@`, so skip pattern matching when the text has neither.
    candidates = (
        [(*span, True) for span in find_pattern_spans(tokens.text)]
        if tokens.figures().any()
        else []
    )
    for first, end, label in decode_entities(tokens, scorer):
        candidates.append((KINDS[label - 1], *tokens.span(first, end - 1), False))

    spans, max_pattern_end = [], 0
    for kind, start, end, by_pattern in sorted(
        candidates, key=lambda span: (span[1], not span[3])
    ):
        if by_pattern or end > max_pattern_end:
            spans.append((kind, start, end, by_pattern))
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact_text(tokens: TokenizedText, scorer: TokenFeatureScorer) -> str:
    text, parts, position = tokens.text, [], 0
    for kind, start, end, _ in _detect_spans(tokens, scorer):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
