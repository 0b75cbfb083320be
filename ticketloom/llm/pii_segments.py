"""Candidate segment generation, feature extraction and decoding for PII detection.

Any sequence of up to `MAX_ENTITY_TOKENS` tokens can be an entity. A *structured* segment, such as a number or an
address, is scored on its overall shape and check digits. All others are *additive*: their token feature scores are summed.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from ticketloom.llm.pii_patterns import extract_digits, is_iban, find_pattern_spans
from ticketloom.llm.pii_tokens import TokenFeatureScorer, TokenizedText
from ticketloom.llm.pii_words import PLACE_SUFFIXES, STREET_SUFFIXES
from ticketloom.llm.semi_crf import (
    MAX_ENTITY_TOKENS,
    Candidates,
    Entity,
    get_segment_features,
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 32

# Maps a last-token index to the first-token indices of the segments that end there.
Segments = dict[int, list[int]]


def find_structured_segments(tokens: TokenizedText) -> Segments:
    """Find segments that contain a digit or `@`, end in a letter or digit, and do not run into prose or a new line."""
    has_digit_or_at_sign = tokens.figures()
    if not has_digit_or_at_sign.any():
        return {}
    positions = np.arange(len(tokens))
    max_start = np.maximum.accumulate(np.where(has_digit_or_at_sign, positions, -1))
    min_start = np.maximum(
        np.maximum.accumulate(positions * tokens.resumptions()),
        positions - MAX_ENTITY_TOKENS + 1,
    )

    def is_valid_start(index: int) -> bool:
        return tokens.pieces[index][-1].isalnum() or tokens.pieces[index][-1] in "+("

    return {
        last: list(filter(is_valid_start, range(min_start[last], max_start[last] + 1)))
        for last in np.flatnonzero(min_start <= max_start).tolist()
        if tokens.pieces[last][-1].isalnum()
    }


def lattice(
    tokens: TokenizedText, token_range: range, structured: Segments, additive: Segments
) -> Iterator[Candidates]:
    """For each token in `token_range`, yield the `structured` and `additive` segments ending there, with their features."""
    text, left_contexts, shapes = tokens.text, {}, []
    for last in token_range:
        start, end = tokens.span(last, last)
        token = text[start:end]
        shapes.append(" " * text[start - 1 : start].isspace() + _get_token_shape(token))
        left_contexts[last] = start, _extract_left_context_features(text, start)
        left_contexts.pop(last - MAX_ENTITY_TOKENS, None)
        word_class = (
            "street"
            if token in STREET_SUFFIXES
            else (
                "place"
                if token in PLACE_SUFFIXES
                else "other" if token.isalpha() else ""
            )
        )
        right_features = [
            f"after={_classify_boundary(text[end : end + 2])}",
            f"last={word_class}",
        ]
        right_features.append(
            f"next={_classify_boundary(text[end : end + 1])}{_get_token_shape(text[end + 1 : end + 2])} last={shapes[-1][-1:]}"
        )
        features = {}
        for first in structured.get(last, ()):
            span_start, left_features = left_contexts[first]
            features[first] = _extract_span_features(
                text[span_start:end],
                shapes[first - token_range.start :],
                left_features,
                right_features,
            )
        for first in additive.get(last, ()):
            if first not in features:
                features[first] = get_segment_features(
                    [tokens.parts(index) for index in range(first, last + 1)]
                )
        yield [(first - token_range.start, names) for first, names in features.items()]


def decode_entities(
    tokens: TokenizedText, scorer: TokenFeatureScorer
) -> Iterator[Entity]:
    """Yield the entities in the highest-scoring labelling of the whole text.

    A token not covered by any structured or additive candidate is always labelled outside, so the ranges between
    such tokens are decoded independently, each including the outside token that follows it.
    """
    structured = find_structured_segments(tokens)
    additive = defaultdict(list)
    for first, last in scorer.contenders(tokens):
        additive[last].append(first)
    token_ranges: list[range] = []
    for first, last in sorted(
        (min(starts), last)
        for last, starts in (*structured.items(), *additive.items())
        if starts
    ):
        end = min(last + 2, len(tokens))
        if token_ranges and first < token_ranges[-1].stop:
            token_ranges[-1] = range(
                token_ranges[-1].start, max(end, token_ranges[-1].stop)
            )
        else:
            token_ranges.append(range(first, end))
    for token_range in token_ranges:
        for first, end, label in scorer.model.decode(
            lattice(tokens, token_range, structured, additive), len(token_range)
        ):
            yield token_range.start + first, token_range.start + end, label


def _get_token_shape(token: str) -> str:
    """Return the length for a number, the case for a word, a length bucket for a mix of both, or else the token."""
    if token.isdigit():
        return str(min(len(token), 20))
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "W"
    return "mxX"[(len(token) >= 8) + (len(token) >= 20)] if token.isalnum() else token


def _classify_boundary(adjacent_chars: str) -> str:
    """Classify a segment boundary as gap, punctuation or joined, given its adjacent characters, nearest first."""
    if not adjacent_chars or adjacent_chars[0].isspace():
        return "gap"
    return (
        "joined"
        if any(character.isalnum() for character in adjacent_chars)
        else "punctuation"
    )


def _extract_left_context_features(text: str, start: int) -> list[str]:
    context = text[max(0, start - _CONTEXT_CHARS) : start]
    words = _WORD_PATTERN.findall(context.lower())[-3:]
    is_assignment = context.rstrip(" \"'").endswith(("=", ":"))
    return [
        f"lead={'assignment' if is_assignment else ''}",
        f"before={'assignment' if is_assignment else _classify_boundary(context[:-3:-1])}",
        *(f"near={word}" for word in words),
        *(f"previous={word}" for word in words[-1:]),
    ]


def _extract_span_features(
    span: str, shapes: list[str], left_features: list[str], right_features: list[str]
) -> list[str]:
    lead_feature = left_features[0]
    shape = "".join(shapes).strip()
    coarse_shape = re.sub("[0-9]+", "9", shape)
    n_digits = min(len(extract_digits(span)), 25)
    valid_kinds = [
        kind
        for kind, start, end in find_pattern_spans(span)
        if end - start == len(span)
    ]
    valid_kinds += ["iban"] * is_iban(span) + ["ipv6"] * _is_ipv6(span)
    return [
        "entity",
        *left_features,
        *right_features,
        " ".join([lead_feature, *right_features]),
        f"shape={shape}",
        f"outline={coarse_shape}",
        f"outline={coarse_shape} {lead_feature}",
        f"tokens={len(shapes)}",
        f"digits={n_digits} opening={span[0] if span[0] in '+(0' else ''}",
        f"valid={','.join(valid_kinds)}",
        f"valid={','.join(valid_kinds)} outline={coarse_shape}",
        *(
            f"stem={word[-3:]}"
            for word in _WORD_PATTERN.findall(span.lower())[:1]
            if coarse_shape.startswith("W") and n_digits
        ),
    ]


def _is_ipv6(span: str) -> bool:
    try:
        return span.count(":") >= 2 and bool(ipaddress.IPv6Address(span))
    except ValueError:
        return False
