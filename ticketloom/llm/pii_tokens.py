"""Tokenization, and the features each token contributes at the start, inside or at the end of a segment.

These features are additive, so prefix sums can score all segments of a text in a few vectorized operations.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, product

import numpy as np

from ticketloom.llm.pii_words import (
    GIVEN_NAMES,
    NAME_CUES,
    COMMON_WORDS,
    NAME_PARTICLES,
    PLACE_SUFFIXES,
    SECRET_KEYWORDS,
)
from ticketloom.llm.semi_crf import MAX_ENTITY_TOKENS, TokenFeatures, SemiMarkovCrf

_TOKEN_PATTERN = re.compile(r"\s*+(?:[^\W_]+|\S)")
_LEXICON_CLASS_BY_WORD = {
    **dict.fromkeys(COMMON_WORDS, "Ordinary"),
    **dict.fromkeys(PLACE_SUFFIXES, "Place"),
    **dict.fromkeys(GIVEN_NAMES, "Given"),
    **dict.fromkeys(filter(str.istitle, NAME_CUES), "Cue"),
    **dict.fromkeys(NAME_PARTICLES, "particle"),
    **dict.fromkeys(map(str.title, NAME_PARTICLES), "Particle"),
    **{
        mark: marks[0]
        for marks in (".?", ",;", ":", "=", "-", "'’", '"“”«»', "_", "([{", ")]}", "@")
        for mark in marks
    },
}
_TOKEN_CLASSES = (
    "edge",
    "lower",
    "Title",
    "UPPER",
    "Initial",
    "MiXed",
    "Repeated",
    "caseless",
    "digits",
    "symbol",
)
# A token type is a (leading whitespace, token class) pair.
_TOKEN_TYPES = tuple(
    product(
        ("\n", " ", ""),
        (*_TOKEN_CLASSES, *dict.fromkeys(_LEXICON_CLASS_BY_WORD.values())),
    )
)
_TOKEN_TYPE_IDS = {
    token_type: type_id for type_id, token_type in enumerate(_TOKEN_TYPES)
}
_IS_WORD = np.array([name.isalpha() and name != "symbol" for _, name in _TOKEN_TYPES])
_IS_CAPITALISED = np.array([name[0].isupper() for _, name in _TOKEN_TYPES])
_REPEATED_TYPE_IDS = np.array(
    [_TOKEN_TYPE_IDS[whitespace, "Repeated"] for whitespace, _ in _TOKEN_TYPES]
)
_IS_DIGITS_OR_AT_SIGN = np.array([name in ("digits", "@") for _, name in _TOKEN_TYPES])
_RESUMES_PROSE = np.array(
    [
        whitespace == "\n" or (whitespace == " " and name in ("lower", "particle"))
        for whitespace, name in _TOKEN_TYPES
    ]
)
_TOKEN_TYPE_NAMES = tuple(whitespace + name for whitespace, name in _TOKEN_TYPES)
_COARSE_TYPE_NAMES = tuple(
    re.sub("Given|MiXed", "Title", name).replace("particle", "lower")
    for name in _TOKEN_TYPE_NAMES
)

_PAIR_ROLES = ("leading", "opening", "inside", "closing", "trailing")
_WORD_ROLES = ("word", "word_before", "word_earlier")
_MARGIN = 2
_TOKEN_BATCH_SIZE = 2048
_TOKEN_CACHE_SIZE = 1 << 17


def _get_token_type_id(piece: str) -> int:
    token = piece.lstrip()
    whitespace = "\n" if "\n" in piece else " " * (token != piece)
    return _TOKEN_TYPE_IDS[
        whitespace, _LEXICON_CLASS_BY_WORD.get(token) or _get_token_shape(token)
    ]


def _normalize_token(piece: str) -> str:
    """Lowercase a token. All secret keywords map to one canonical keyword so that they share training examples."""
    word = piece.lstrip().lower()
    return SECRET_KEYWORDS[0] if word in SECRET_KEYWORDS else word


def _get_token_shape(token: str) -> str:
    if not token.isalpha():
        return "digits" if token.isalnum() else "symbol"
    if token.islower():
        return "lower"
    if token.isupper():
        return "UPPER" if len(token) > 1 else "Initial"
    return (
        "Title"
        if token.istitle()
        else "caseless" if token == token.lower() else "MiXed"
    )


def _pair_features(role: str, left: int, right: int) -> list[str]:
    """Return token-type bigram features. A token two positions outside a segment only counts across punctuation."""
    if role == "leading" and _IS_WORD[right] or role == "trailing" and _IS_WORD[left]:
        return []
    left_name = _TOKEN_TYPE_NAMES[left]
    right_name = _TOKEN_TYPE_NAMES[right]
    coarse_feature = f"{role}~{_COARSE_TYPE_NAMES[left]}|{_COARSE_TYPE_NAMES[right]}"
    if role in ("leading", "trailing"):
        return [coarse_feature]
    return [
        coarse_feature,
        f"{role}={left_name}|{right_name}",
        f"{role}={left_name}|",
        f"{role}=|{right_name}",
    ]


class TokenizedText:
    """A text tokenized into alphanumeric runs and single characters of any other non-whitespace kind.

    A *piece* is a token with its leading whitespace. `words` and `sorts` hold word IDs and token type IDs.
    The arrays are padded with `_MARGIN` boundary entries at each end.
    """

    def __init__(
        self, text: str, encode: Callable[[str], int] = _get_token_type_id
    ) -> None:
        self.text = text
        self.pieces = _TOKEN_PATTERN.findall(f"\n{text}".rstrip())
        codes = np.zeros(len(self) + 2 * _MARGIN, np.int64)
        codes[_MARGIN:-_MARGIN] = np.fromiter(
            map(encode, self.pieces), np.int64, len(self)
        )
        self.words, self.sorts = np.divmod(codes, len(_TOKEN_TYPES))
        self.word_before = np.zeros_like(codes)
        self.word_before[1:] = np.maximum.accumulate(
            np.arange(len(codes)) * _IS_WORD[self.sorts]
        )[:-1]
        is_capitalised = _IS_CAPITALISED[self.sorts]
        for pos in np.flatnonzero(
            is_capitalised[:-2] & is_capitalised[1:-1] & is_capitalised[2:]
        ).tolist():
            if self._word(pos) == self._word(pos + 1) == self._word(pos + 2):
                self.sorts[pos : pos + 3] = _REPEATED_TYPE_IDS[
                    self.sorts[pos : pos + 3]
                ]

    def __len__(self) -> int:
        return len(self.pieces)

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and end character offsets of a segment."""
        return (
            self._ends[first + 1] - len(self.pieces[first].lstrip()),
            self._ends[last + 1],
        )

    def figures(self) -> np.ndarray:
        """Return a boolean mask of the tokens that contain a digit or are an `@`."""
        return _IS_DIGITS_OR_AT_SIGN[self.sorts[_MARGIN:-_MARGIN]]

    def resumptions(self) -> np.ndarray:
        """Return a boolean mask of the tokens that start a line or are lowercase words preceded by a space."""
        return _RESUMES_PROSE[self.sorts[_MARGIN:-_MARGIN]]

    def parts(self, index: int) -> TokenFeatures:
        pos = index + _MARGIN
        prev2_type, prev_type, current_type, next_type, next2_type = self.sorts[
            pos - 2 : pos + 3
        ].tolist()
        prev_word_pos = self.word_before[pos]
        word_feature = f"word={self._word(pos)}"
        context = [
            f"word_before={self._word(prev_word_pos)}",
            f"word_earlier={self._word(self.word_before[prev_word_pos])}",
        ]
        context += _pair_features("leading", prev2_type, prev_type)
        return TokenFeatures(
            [
                "prose",
                word_feature,
                *context,
                *_pair_features("opening", prev_type, current_type),
            ],
            [word_feature, *_pair_features("inside", prev_type, current_type)],
            [
                *_pair_features("closing", current_type, next_type),
                *_pair_features("trailing", next_type, next2_type),
            ],
        )

    @cached_property
    def _ends(self) -> list[int]:
        return list(accumulate(map(len, self.pieces), initial=-1))

    def _word(self, pos: int) -> str:
        return _normalize_token(self.pieces[pos - _MARGIN]) if pos >= _MARGIN else ""


class TokenFeatureScorer:
    """Scores the features of `TokenizedText.parts` using lookup tables of model weights by token type and by word."""

    def __init__(self, model: SemiMarkovCrf) -> None:
        self.model = model
        parsed_features = (name.partition("=") for name in model.features)
        # The empty string represents the text boundary, and a space represents all out-of-vocabulary words.
        vocabulary = [
            "",
            " ",
            *sorted(
                {
                    word
                    for role, _, word in parsed_features
                    if role in _WORD_ROLES and word
                }
            ),
        ]
        pairs = list(product(range(len(_TOKEN_TYPES)), repeat=2))
        self._by_word = [
            model.scores([f"{role}={word}"] for word in vocabulary)
            for role in _WORD_ROLES
        ]
        self._by_pair = [
            model.scores(_pair_features(role, *pair) for pair in pairs)
            for role in _PAIR_ROLES
        ]
        self._prose = model.scores([["prose"]])
        self._word_numbers = {word: word_id for word_id, word in enumerate(vocabulary)}

    def tokenizer(self) -> Callable[[str], TokenizedText]:
        """Return a function that tokenizes texts for `contenders`, with an LRU cache of encoded pieces."""

        @lru_cache(_TOKEN_CACHE_SIZE)
        def encode(piece: str) -> int:
            return self._word_numbers.get(_normalize_token(piece), 1) * len(
                _TOKEN_TYPES
            ) + _get_token_type_id(piece)

        return lambda text: TokenizedText(text, encode)

    def contenders(self, tokens: TokenizedText) -> Iterator[tuple[int, int]]:
        """Yield the first and last token index of each segment that scores high enough to be in the best labelling."""
        for batch_start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            start = max(0, batch_start - MAX_ENTITY_TOKENS)
            end = min(batch_start + _TOKEN_BATCH_SIZE, len(tokens))
            for first, last in self.model.contenders(
                *self._part_scores(tokens, start + _MARGIN, end + _MARGIN)
            ):
                if start + last >= batch_start:
                    yield start + first, start + last

    def _part_scores(
        self, tokens: TokenizedText, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        pair_ids = (
            tokens.sorts[start - 2 : end + 1] * len(_TOKEN_TYPES)
            + tokens.sorts[start - 1 : end + 2]
        )
        leading, opening, inside, closing, trailing = (
            table.take(pair_ids[offset : offset + end - start], axis=0)
            for table, offset in zip(self._by_pair, (0, 1, 1, 2, 3), strict=True)
        )
        prev_word_pos = tokens.word_before[start:end]
        positions = (
            slice(start, end),
            prev_word_pos,
            tokens.word_before[prev_word_pos],
        )
        current_word, prev_word, prev2_word = (
            table.take(tokens.words[pos], axis=0)
            for table, pos in zip(self._by_word, positions, strict=True)
        )
        return (
            self._prose + current_word + prev_word + prev2_word + leading + opening,
            current_word + inside,
            closing + trailing,
        )
