"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. An entity segment's score is the sum of its feature weights for
its label, a token outside all entities scores 0, and each label transition has its own weight.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
MAX_ENTITY_TOKENS = 16
_ROUNDING_TOLERANCE = 1e-6

# Candidate entities ending at a given token, as (start token index, features) pairs.
Candidates = Sequence[tuple[int, Sequence[str]]]
# (start token, exclusive end token, label). Entity labels start at 1.
Entity = tuple[int, int, int]


class TokenFeatures(NamedTuple):
    """Features a token contributes to a segment as its first token, as any later token, and as its last token."""

    opening: Sequence[str]
    inside: Sequence[str]
    closing: Sequence[str]


class LabelledSequence(NamedTuple):
    """A training sequence.

    If `parts` is set, segments within the length limit that are missing from `lattice` use their tokens' features.
    """

    lattice: Sequence[Candidates]
    entities: Collection[Entity]
    parts: Sequence[TokenFeatures] = ()


def get_segment_features(tokens: Sequence[TokenFeatures]) -> list[str]:
    """Combine per-token features into the feature list for a segment."""
    return [
        *tokens[0].opening,
        *(name for token in tokens[1:] for name in token.inside),
        *tokens[-1].closing,
    ]


class _EncodedSequence(NamedTuple):
    """Feature indices in CSR format: lattice segments first, then all opening, inside and closing token features."""

    n_tokens: int
    entities: Collection[Entity]
    firsts: np.ndarray
    lasts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def _to_csr_arrays(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([*chain(*rows)], np.int32), np.array(
        [*accumulate(map(len, rows), initial=0)]
    )


def _encode_sequence(
    example: LabelledSequence, feature_ids: defaultdict[str, int]
) -> _EncodedSequence:
    spans = [
        (first, last)
        for last, candidates in enumerate(example.lattice)
        for first, _ in candidates
    ]
    segment_features = (
        names for candidates in example.lattice for _, names in candidates
    )
    rows = [
        [0, *map(feature_ids.__getitem__, names)]
        for names in chain(segment_features, *zip(*example.parts, strict=True))
    ]
    return _EncodedSequence(
        len(example.lattice),
        example.entities,
        *np.array(spans, int).reshape(-1, 2).T,
        *_to_csr_arrays(rows),
    )


def _get_gold_segment_indices(
    scores: np.ndarray, entities: Collection[Entity]
) -> tuple[np.ndarray, ...]:
    """Return the indices of the gold segments in `scores`. Entities that are not candidates count as `OUTSIDE`."""
    entities_by_start = {
        start: (end, label)
        for start, end, label in entities
        if 0 < end - start <= scores.shape[1]
        and np.isfinite(scores[end - 1, end - 1 - start, label])
    }
    start, indices = 0, []
    while start < len(scores):
        end, label = entities_by_start.get(start, (start + 1, OUTSIDE))
        indices.append((end - 1, end - 1 - start, label))
        start = end
    return tuple(np.array(indices).T)


class _LatticeStep(NamedTuple):
    """Segments ending at a given token. The first entry is the token itself, labelled `OUTSIDE`."""

    starts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True, eq=False)
class SemiMarkovCrf:
    """A semi-Markov CRF. `features` maps names to rows of `weights`, which has one column per label and a zero row 0."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Iterable[LabelledSequence | tuple],
        n_labels: int,
        *,
        epochs: int = 4,
        learning_rate: float = 0.5,
        min_examples: int = 3,
        margin: float = 2.0,
    ) -> "SemiMarkovCrf":
        """Maximise the conditional likelihood with AdaGrad, using features seen in at least `min_examples` examples.

        `margin` is subtracted from gold entity scores and added to incorrect ones to encourage clear separation
        (softmax-margin; Gimpel and Smith, 2010). Weights are averaged over the later epochs so that no single
        example dominates the result.
        """
        feature_ids = defaultdict(count(1).__next__)
        encoded = [
            _encode_sequence(LabelledSequence(*example), feature_ids)
            for example in examples
            if example[0]
        ]
        example_counts = Counter(
            feature_id
            for example in encoded
            for feature_id in set(example.rows.tolist())
        )
        vocabulary = sorted(
            name
            for name, feature_id in feature_ids.items()
            if example_counts[feature_id] >= min_examples
        )
        features = {name: row for row, name in enumerate(vocabulary, start=1)}
        model = cls(
            features,
            np.zeros((len(vocabulary) + 1, n_labels)),
            np.zeros((n_labels, n_labels)),
        )
        id_to_row = np.array([0, *(features.get(name, 0) for name in feature_ids)])
        for example in encoded:
            example.rows[:] = id_to_row[example.rows]

        weight_grad_sq = np.full_like(model.weights, 0.01)
        transition_grad_sq = np.full_like(model.transitions, 0.01)
        rng = np.random.default_rng(0)
        param_sums = cls(
            features, np.zeros_like(model.weights), np.zeros_like(model.transitions)
        )
        for epoch in range(epochs):
            for index in rng.permutation(len(encoded)):
                rows, weight_grad, transition_grad = model._gradient(
                    encoded[index], margin
                )
                # Clip gradients so a few long examples don't shrink all later updates for the most common features.
                weight_grad = weight_grad.clip(-1, 1)
                transition_grad = transition_grad.clip(-1, 1)
                weight_grad_sq[rows] += weight_grad**2
                transition_grad_sq += transition_grad**2
                model.weights[rows] += (
                    learning_rate * weight_grad / np.sqrt(weight_grad_sq[rows])
                )
                model.transitions[:] += (
                    learning_rate * transition_grad / np.sqrt(transition_grad_sq)
                )
                if epoch >= epochs // 2:
                    param_sums.weights[:] += model.weights
                    param_sums.transitions[:] += model.transitions
        n_steps = max(1, (epochs - epochs // 2) * len(encoded))
        return cls(
            features, param_sums.weights / n_steps, param_sums.transitions / n_steps
        )

    def decode(self, lattice: Iterable[Candidates], n_tokens: int) -> list[Entity]:
        """Return the entities in the best labelling, using Viterbi decoding to choose boundaries and labels jointly."""
        labels = np.arange(len(self.transitions))
        entry_scores = np.tile(self.transitions[OUTSIDE], (n_tokens + 1, 1))
        best_start, best_prev_label = np.zeros((2, n_tokens + 1, len(labels)), np.int32)
        best_scores = np.zeros(len(labels))
        for position, candidates in enumerate(lattice):
            step = self._step(position, candidates)
            scores = entry_scores[step.starts] + self._scores(step)
            best_indices = scores.argmax(axis=0)
            best_scores, best_start[position + 1] = (
                scores[best_indices, labels],
                step.starts[best_indices],
            )
            next_scores = best_scores[:, None] + self.transitions
            entry_scores[position + 1], best_prev_label[position + 1] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        entities = []
        end = n_tokens
        label = int(best_scores.argmax())
        while end:
            start = int(best_start[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
            label = int(best_prev_label[start, label])
        return entities[::-1]

    def scores(self, feature_lists: Iterable[Sequence[str]]) -> np.ndarray:
        """Return the summed feature weights, with one row per feature list and one column per label."""
        rows, offsets = self._rows(feature_lists)
        return np.add.reduceat(self.weights[rows], offsets[:-1])

    def contenders(
        self, opening: np.ndarray, inside: np.ndarray, closing: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (first, last) token indices of segments that could be in the best labelling, given per-token scores.

        A pruned segment scores lower than labelling its tokens `OUTSIDE`, regardless of its own or adjacent labels.
        """
        transitions = self.transitions
        max_entry_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        max_exit_gain = (transitions - transitions[OUTSIDE]).max(axis=1, initial=0)
        transition_bound = max_entry_gain + max_exit_gain + _ROUNDING_TOLERANCE
        transition_bound[OUTSIDE] = -np.inf
        prefix_sums = (inside - transitions[OUTSIDE, OUTSIDE]).cumsum(axis=0)
        start_scores = opening - prefix_sums
        end_scores = prefix_sums + closing + transition_bound
        best_start_scores, shift = start_scores.copy(), 1
        while shift < MAX_ENTITY_TOKENS:
            best_start_scores[shift:] = np.maximum(
                best_start_scores[shift:], best_start_scores[:-shift]
            )
            shift *= 2
        for last in dict.fromkeys(
            (
                np.flatnonzero(best_start_scores + end_scores >= 0) // len(transitions)
            ).tolist()
        ):
            min_start = max(0, last - MAX_ENTITY_TOKENS + 1)
            gains = (start_scores[min_start : last + 1] + end_scores[last]).max(axis=1)
            yield from (
                (min_start + offset, last)
                for offset in np.flatnonzero(gains >= 0).tolist()
            )

    def _rows(
        self, feature_lists: Iterable[Sequence[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        return _to_csr_arrays(
            [
                [0, *filter(None, map(self.features.get, names))]
                for names in feature_lists
            ]
        )

    def _step(self, position: int, candidates: Candidates) -> _LatticeStep:
        starts = [position, *(start for start, _ in candidates)]
        return _LatticeStep(
            np.array(starts), *self._rows([(), *(names for _, names in candidates)])
        )

    def _scores(self, step: _LatticeStep) -> np.ndarray:
        scores = np.add.reduceat(self.weights[step.rows], step.offsets[:-1])
        scores[0, 1:] = scores[1:, OUTSIDE] = -np.inf
        return scores

    def _gradient(
        self, example: _EncodedSequence, margin: float
    ) -> tuple[np.ndarray, ...]:
        """Return the active feature rows and the weight and transition gradients (observed minus expected counts)."""
        n_tokens = example.n_tokens
        n_labels = len(self.transitions)
        # Segments are indexed by (last token, length - 1).
        lattice_indices = example.lasts, example.lasts - example.firsts
        raw_starts = np.arange(n_tokens)[:, None] - np.arange(
            lattice_indices[1].max(initial=MAX_ENTITY_TOKENS - 1) + 1
        )
        starts = raw_starts.clip(0)
        lattice_scores, token_scores = np.split(
            np.add.reduceat(self.weights[example.rows], example.offsets[:-1]),
            [len(lattice_indices[0])],
        )
        scores = np.full((*raw_starts.shape, n_labels), -np.inf)
        if len(token_scores):
            opening, inside, closing = token_scores.reshape(3, n_tokens, n_labels)
            prefix_sums = inside.cumsum(axis=0)
            scores = (opening - prefix_sums)[starts] + (prefix_sums + closing)[:, None]
        scores[lattice_indices] = lattice_scores
        scores[raw_starts < 0] = scores[:, :, OUTSIDE] = -np.inf
        scores[:, 0, OUTSIDE] = 0.0

        gold_indices = _get_gold_segment_indices(scores, example.entities)
        scores[:, :, 1:] += margin
        scores[gold_indices] -= 2 * margin * (gold_indices[2] != OUTSIDE)
        segment_grad, transition_grad = (
            -counts for counts in self._expected_counts(scores, starts)
        )
        segment_grad[gold_indices] += 1
        np.add.at(
            transition_grad, ([OUTSIDE, *gold_indices[2][:-1]], gold_indices[2]), 1
        )
        segment_grad[:, :, OUTSIDE] = 0.0
        feature_list_grads = [segment_grad[lattice_indices]]
        if len(token_scores):
            segment_grad[lattice_indices] = 0.0
            opening_grad = np.zeros((n_tokens, n_labels))
            closing_grad = segment_grad.sum(axis=1)
            np.add.at(opening_grad, starts, segment_grad)
            grad_delta = opening_grad - closing_grad
            feature_list_grads += [
                opening_grad,
                grad_delta.cumsum(axis=0) - grad_delta,
                closing_grad,
            ]

        sort_order = np.argsort(example.rows, kind="stable")
        rows, group_offsets = np.unique(example.rows[sort_order], return_index=True)
        list_indices = np.arange(len(example.offsets) - 1).repeat(
            np.diff(example.offsets)
        )[sort_order]
        return (
            rows[1:],
            np.add.reduceat(
                np.concatenate(feature_list_grads)[list_indices], group_offsets
            )[1:],
            transition_grad,
        )

    def _expected_counts(
        self, scores: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected (segment, label) and transition counts with the forward-backward algorithm."""
        n_tokens, max_length, n_labels = scores.shape
        # Forward pass: log-sum-exp over labellings that end, or transition into, each label at each boundary.
        alpha_end, alpha_start = np.full((2, n_tokens + 1, n_labels), -np.inf)
        alpha_end[0, OUTSIDE], alpha_start[0] = 0.0, self.transitions[OUTSIDE]
        for end in range(1, n_tokens + 1):
            alpha_end[end] = np.logaddexp.reduce(
                alpha_start[starts[end - 1]] + scores[end - 1]
            )
            alpha_start[end] = np.logaddexp.reduce(
                alpha_end[end][:, None] + self.transitions
            )
        log_z = np.logaddexp.reduce(alpha_end[-1])

        # Backward pass: log-sum-exp over suffixes that follow, or start with, a segment of each label.
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.full_like(alpha_end, -np.inf)
        for position in reversed(range(n_tokens)):
            beta_window = beta_start[position::-1][:max_length]
            np.logaddexp(
                beta_window,
                scores[position, : len(beta_window)] + beta_end[position + 1],
                out=beta_window,
            )
            beta_end[position] = np.logaddexp.reduce(
                self.transitions + beta_start[position], axis=1
            )
        transition_counts = np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :] - log_z
        ).sum(axis=0)
        return (
            np.exp(alpha_start[starts] + scores + beta_end[1:, None] - log_z),
            transition_counts,
        )
