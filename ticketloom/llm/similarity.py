"""Near-duplicate verification: a sequential Bayesian test on signatures, then an exact comparison of shingle sets.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012), on signatures that keep one byte of each MinHash value (Li and König, 2010).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, comb, log

import numpy as np


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    `threshold` is the minimum Jaccard similarity between two texts' sets of `shingle_words`-word shingles.
    `miss_probability` bounds the chance that a pair exactly at the threshold shares no LSH band. A candidate is
    also pruned once its posterior probability of reaching the threshold falls below that value. Increasing
    `band_rows` reduces false positives but lengthens the signatures, which are compared `batch_size` values at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1, and shingles need words."
            )
        if self.signature_size > 1000:
            raise ValueError(
                "This threshold needs fewer band_rows, or signatures would be longer than most texts."
            )

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability) / log(1 - self.threshold**self.band_rows)
        )

    @property
    def signature_size(self) -> int:
        return ceil(self.bands * self.band_rows / self.batch_size) * self.batch_size


class SequentialTest:
    """Decision thresholds precomputed from a `SimilarityConfig` and sent to every task."""

    def __init__(self, config: SimilarityConfig) -> None:
        self.batch_size = config.batch_size
        self.numerator, self.denominator = Fraction(
            str(config.threshold)
        ).as_integer_ratio()
        # Different MinHash values collide on the retained byte with probability 1/256.
        match_rate = config.threshold + (1 - config.threshold) / 256
        self.least_matches = {
            n_compared: _min_required_matches(
                n_compared, match_rate, config.miss_probability
            )
            for n_compared in range(
                self.batch_size, config.signature_size + 1, self.batch_size
            )
        }

    def reaches_threshold(
        self, count: int | np.ndarray, total: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether `count / total` is at least the threshold, using exact integer arithmetic."""
        return count * self.denominator >= total * self.numerator

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of `signatures` row indices that pass every batch. Most false positives fail the first."""
        match_counts = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.least_matches.items():
            if not len(left):
                break
            batch = signatures[:, n_compared - self.batch_size : n_compared]
            match_counts += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right


def _min_required_matches(
    n_compared: int, match_rate: float, miss_probability: float
) -> int:
    """Return the minimum matches among `n_compared` values for a rate of at least `match_rate` to remain plausible.

    Under a uniform prior, m matches give the posterior Beta(m + 1, n_compared - m + 1), whose mass above `match_rate`
    equals the probability of at most m successes in n_compared + 1 trials at that rate.
    """
    trials = n_compared + 1
    cdf = accumulate(
        comb(trials, m) * match_rate**m * (1 - match_rate) ** (trials - m)
        for m in range(n_compared)
    )
    return sum(probability < miss_probability for probability in cdf)
