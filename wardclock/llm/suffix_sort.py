"""Sort the suffixes in a bucket and use their order to find repeated substrings."""

from collections.abc import Sequence

import numpy as np

from wardclock.llm.hashing import is_duplicated


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Follows Bentley and Sedgewick, "Fast Algorithms for Sorting Strings" (1997). Each range of rows is partitioned
    three ways on one column, and only rows equal to the pivot advance to the next column. A long common prefix is
    therefore read once rather than in every comparison. Each iteration processes all ranges together.
    """
    num_rows, width = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    # Track the positions that are still unsorted, along with the range and current column of each.
    positions = np.arange(num_rows if width else 0)
    range_ids = np.zeros(num_rows, int)
    columns = np.zeros(num_rows, int)
    while len(positions):
        values = keys[order[positions], columns]
        sizes = np.bincount(range_ids)
        pivots = values[
            np.cumsum(sizes) - 1 - (rng.random(len(sizes)) * sizes).astype(int)
        ][range_ids]
        partitions = 3 * range_ids + (values >= pivots) + (values > pivots)
        perm = np.argsort(partitions, kind="stable")
        order[positions], partitions, columns = (
            order[positions][perm],
            partitions[perm],
            (columns + (values == pivots))[perm],
        )

        is_unsorted = (np.bincount(partitions)[partitions] > 1) & (columns < width)
        positions = positions[is_unsorted]
        partitions = partitions[is_unsorted]
        columns = columns[is_unsorted]
        range_ids = np.cumsum(np.diff(partitions, prepend=partitions[:1]) > 0)
    return order


class SortedStrings:
    """The sort ranks and longest common prefix (LCP) array of a sequence of byte strings."""

    def __init__(self, strings: Sequence[bytes]):
        width = max(map(len, strings)) // 8 * 8 + 8
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        order = multikey_quicksort(padded.view(">u8"))
        mismatches = padded[order[1:]] != padded[order[:-1]]
        mismatches[:, -1] = True
        self._common_prefixes = np.append(0, mismatches.argmax(axis=1))
        self._places = np.argsort(order)

    def prefix_classes(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return class IDs for the strings at `indices`, equal if and only if their first `length` bytes match.

        Each selected string must be at least `length` bytes long.
        """
        return np.cumsum(self._common_prefixes < length)[self._places[indices]]


def repeated_ranges(
    pieces: Sequence[bytes], anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the range covered by repeated `length`-byte substrings in each piece, or (0, 0).

    Every such substring covers its piece's anchor, and equal substrings have their anchors at the same offset. Two
    substrings are therefore equal if they match far enough both forwards and backwards from their anchors.
    """
    suffixes = SortedStrings(
        [piece[anchor:] for piece, anchor in zip(pieces, anchors.tolist())]
    )
    reversed_prefixes = SortedStrings(
        [piece[:anchor][::-1] for piece, anchor in zip(pieces, anchors.tolist())]
    )
    min_offsets = anchors + length - np.array(list(map(len, pieces)))
    starts = np.zeros(len(pieces), int)
    ends = np.zeros(len(pieces), int)
    for offset in range(anchors.max() + 1):
        indices = np.flatnonzero((min_offsets <= offset) & (offset <= anchors))
        keys = suffixes.prefix_classes(length - offset, indices) * len(
            pieces
        ) + reversed_prefixes.prefix_classes(offset, indices)
        repeated = indices[is_duplicated(keys)]
        starts[repeated] = anchors[repeated] - offset
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + length)
    return starts, ends
