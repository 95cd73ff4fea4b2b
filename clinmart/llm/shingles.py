"""Compute sets of word shingles, with each shingle represented as a 64-bit hash."""

import numpy as np
import pyarrow as pa
import xxhash

from clinmart.llm.arrays import owners, split_words


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, with ASCII letters lowercased.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)
    # Zero-pad after each text so that shingles never cross text boundaries.
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + width - 1, np.int64)
    padded[np.arange(len(words.codes)) + (width - 1) * owners(words.bounds)] = hashes[
        words.codes
    ]
    multipliers = mix64(np.arange(1, width + 1)) | 1
    shingles = mix64(
        sum(
            padded[offset : offset + starts[-1]] * multipliers[offset]
            for offset in range(width)
        )
    )
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - (width - 1), lengths > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
