"""Shingle sets and their banded one-permutation MinHash signatures.

Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

import numpy as np

from wardclock.llm.hashing import (
    GOLDEN_RATIO,
    mix64,
    sorted_distinct,
    window_hashes,
    word_hashes,
)

_MAX_BAND_SIZE = 16


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with A-Z lowercased.

    A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
    """
    hashed_texts = word_hashes([text.lower() for text in texts])
    return [
        sorted_distinct(window_hashes(hashes, min(shingle_words, max(len(hashes), 1))))
        for hashes in hashed_texts
    ]


class BandedMinHash:
    """MinHash LSH with `bands` bands.

    Uses the largest band size whose false negative rate at the given `similarity` is at most `max_miss_rate`.
    """

    def __init__(self, similarity: float, bands: int = 32, max_miss_rate: float = 1e-5):
        sizes = range(1, _MAX_BAND_SIZE + 1)
        self.bands = bands
        self.band_size = max(
            (
                size
                for size in sizes
                if (1 - similarity**size) ** bands <= max_miss_rate
            ),
            default=1,
        )
        n_bins = bands * self.band_size
        self._bins = np.arange(n_bins)
        self._bin_starts = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )

        random_keys = (
            mix64(
                np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO
            ).reshape(n_bins, n_bins)
            | 1
        )
        self._multipliers = random_keys.diagonal().copy()
        np.fill_diagonal(random_keys, 0)
        # Each bin probes itself first, then the others in a per-bin random order that is the same for every set.
        self._probes = random_keys.argsort(axis=1)
        self._attempt_that_finds = np.ascontiguousarray(
            self._probes.argsort(axis=1).T, np.uint16
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-bin minimum of the sorted hashes. Empty bins copy the first non-empty bin they probe."""
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_nonempty = min_indices < np.append(min_indices[1:], len(shingles))
        source_bins = self._probes[
            self._bins, self._attempt_that_finds[is_nonempty].min(axis=0)
        ]
        return shingles[min_indices[source_bins]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            (self.signature(shingles) * self._multipliers)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
