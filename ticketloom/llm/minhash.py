"""Word shingling and MinHash signatures for UTF-8 text (Broder, 1997)."""

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def build_shingle_set(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words. Shorter input gives one shingle, and empty input gives none."""
    return set(
        zip(*(words[start:] for start in range(min(width, len(words)))), strict=False)
    )


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in text order, including duplicates."""
    width = max(1, min(width, len(words)))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = len(words) - width + 1
    hashes = word_hashes[:n_shingles]
    for start in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[start : start + n_shingles]
    return hashes


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate `count` odd multipliers, each defining a permutation of the odd 32-bit integers."""
    return np.array(
        [
            xxhash.xxh32_intdigest(b"%d:%d" % (seed, index)) | 1
            for index in range(count)
        ],
        np.uint32,
    )


def compute_window_signatures(
    hashes: np.ndarray, multipliers: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute one MinHash signature row per non-overlapping window of `window_size` consecutive shingles."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    window_size = min(window_size, len(values))
    windows = np.append(values, values[-1:].repeat(-len(values) % window_size)).reshape(
        -1, window_size, 1
    )
    batch_size = max(1, _SHINGLE_BATCH_SIZE // window_size)
    return np.concatenate(
        [
            (windows[i : i + batch_size] * multipliers).min(axis=1)
            for i in range(0, len(windows), batch_size)
        ]
    )


def compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature over all shingles. `hashes` must not be empty."""
    n_batches = -(-len(hashes) // _SHINGLE_BATCH_SIZE)
    return compute_window_signatures(
        hashes, multipliers, -(-len(hashes) // n_batches)
    ).min(axis=0)
