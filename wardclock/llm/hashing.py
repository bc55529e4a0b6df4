"""Vectorized 64-bit hashing of words and word n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 24


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def byte_ngrams(data: bytes, size: int = 8) -> np.ndarray:
    """Pack the `size` bytes (at most 8) starting at each offset into a uint64, zero-padding past the end."""
    ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    return ngrams if size == 8 else ngrams & _LOW_BYTE_MASKS[size]


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return the hashes of its words."""
    joined = b" ".join([b"", *texts, b""])
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(joined.translate(_IS_WORD_BYTE), bool)))
        + 1
    )
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    ngrams = byte_ngrams(joined)

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO
        ^ ngrams[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
    )
    for offset in range(8, _LONG_WORD, 8):
        longer_words = np.flatnonzero(lengths > offset)
        chunks = (
            ngrams[starts[longer_words] + offset]
            & _LOW_BYTE_MASKS[(lengths[longer_words] - offset).clip(max=8)]
        )
        hashes[longer_words] = mix64(hashes[longer_words] ^ chunks)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, np.searchsorted(starts, text_ends))[:-1]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` words. Return an empty array if there are too few words."""
    n_windows = max(len(words) - size + 1, 0)
    hashes = words[:n_windows]
    for offset in range(1, size):
        hashes = hashes * GOLDEN_RATIO + words[offset : offset + n_windows]
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short arrays."""
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of values that appear more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.zeros(len(values), bool)
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
