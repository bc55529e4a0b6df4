"""A minimal perfect hash over byte strings, based on Belazzougui et al., "Hash, Displace, and Compress" (2009)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from wardclock.llm.hashing import GOLDEN_RATIO, mix64

_KEYS_PER_BUCKET = 2
_TRIES_PER_BATCH = 64


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys also map to one of these slots.

    Keys are hashed into small buckets. Each bucket, largest first, is assigned a displacement that maps all its keys
    to free slots. Only the displacements are stored.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        self.size = len(keys)
        self._displacements = np.zeros(self.size // _KEYS_PER_BUCKET + 1, np.uint64)

        buckets = defaultdict(list)
        is_free = np.ones(self.size, bool)
        for key_index, bucket in enumerate(
            (hashes % len(self._displacements)).tolist()
        ):
            buckets[bucket].append(key_index)
        for bucket, key_indices in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            self._displacements[bucket], slots = self._place(
                hashes[key_indices], is_free
            )
            is_free[slots] = False

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        return self._displaced(
            hashes, self._displacements[hashes % len(self._displacements)]
        )

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (mix64(hashes + displacements * GOLDEN_RATIO) % self.size).astype(
            np.intp
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
        for start in count(0, _TRIES_PER_BATCH):
            slots = self._displaced(
                hashes,
                np.arange(start, start + _TRIES_PER_BATCH, dtype=np.uint64)[:, None],
            )
            for attempt in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[attempt].tolist())) == len(hashes):
                    return start + attempt, slots[attempt]


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
