"""Group runs of adjacent suffixes into pieces of text that are shuffled as a unit.

Only a suffix's window, its first `length` bytes, determines whether it is a duplicate. A window's minimizer, or
lead, is its lowest-hashing substring of a third that length, and the anchor is where it starts (Schleimer et al.,
"Winnowing", 2003). Both depend only on the window's bytes, so equal windows have equal minimizers at the same offset.
Adjacent windows usually share an anchor, so one piece holds roughly a hundred windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardclock.llm.hashing import byte_ngrams, mix64

PIECES_SCHEMA = pa.schema(
    {
        "owner": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int32(),
        "lead_size": pa.int32(),
        "content": pa.binary(),
        "is_copy": pa.bool_(),
    }
)

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)


class Piece(NamedTuple):
    """Bytes `start` to `end` of the document `owner`. All its windows share the minimizer at `anchor` in `content`.

    `is_copy` marks a piece known to be duplicated in full. Its content may be omitted if an identical piece has it.
    """

    owner: bytes
    start: int
    end: int
    anchor: int
    lead_size: int
    content: bytes | None
    is_copy: bool = False

    def split(self, length: int, max_windows: int) -> Iterator["Piece"]:
        """Split into pieces of at most `max_windows` windows with longer leads. Equal windows still get equal leads."""
        last_window = len(self.content) - length
        for anchor in range(
            self.anchor % max_windows, last_window + max_windows, max_windows
        ):
            start = max(anchor - max_windows + 1, 0)
            end = min(anchor, last_window) + length
            location = (self.owner, self.start + start, self.start + end)
            yield Piece(
                *location,
                anchor - start,
                length - max_windows + 1,
                self.content[start:end],
                self.is_copy
            )


class TextChunker:
    """Splits texts into pieces for windows of `length` bytes."""

    def __init__(self, length: int):
        self.length = length
        self.lead_size = (length + 2) // 3

    def lead_hashes(self, text: bytes) -> np.ndarray:
        """Return the hash of each piece's minimizer."""
        return np.concatenate(
            [np.empty(0, np.int64), *(runs[-1] for runs in self._runs(text))]
        )

    def pieces(
        self, owner: bytes, text: bytes, indices: Sequence[int]
    ) -> Iterator[Piece]:
        """Yield the pieces at the given `indices` into `lead_hashes`."""
        sorted_indices = np.sort(np.array(indices, int))
        offset = 0
        for runs in self._runs(text):
            lo, hi = np.searchsorted(sorted_indices, [offset, offset + runs.shape[1]])
            for start, end, anchor, _ in runs.T[
                sorted_indices[lo:hi] - offset
            ].tolist():
                yield Piece(
                    owner, start, end, anchor - start, self.lead_size, text[start:end]
                )
            offset += runs.shape[1]

    def _runs(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the starts, ends, anchors and minimizer hashes of the pieces in each batch of windows."""
        for offset in range(0, len(text) - self.length + 1, _WINDOWS_PER_BATCH):
            hashes = self._rolling_hashes(
                text[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
            )
            anchors = self._anchors(hashes)
            starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
            ends = np.append(starts[1:], len(anchors)) + self.length - 1
            anchors = anchors[starts]
            yield np.array(
                [
                    starts + offset,
                    ends + offset,
                    anchors + offset,
                    hashes[anchors].view(np.int64),
                ]
            )

    def _rolling_hashes(self, text: bytes) -> np.ndarray:
        """Hash each substring of `lead_size` bytes by summing the hashes of its n-grams."""
        ngram_size = min(self.lead_size, 8)
        prefix_sums = np.cumulative_sum(
            mix64(byte_ngrams(text, ngram_size)[: len(text) - ngram_size + 1]),
            include_initial=True,
        )
        return (
            prefix_sums[self.lead_size - ngram_size + 1 :]
            - prefix_sums[: ngram_size - 1 - self.lead_size]
        )

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, taking the leftmost on ties."""
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        hashes_per_window = self.length - self.lead_size + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & _POSITION_MASK).view(np.int64)


def read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from map(Piece, *(batch[name].to_pylist() for name in Piece._fields))


def combined_batch(pieces: Iterable[Piece]) -> pa.RecordBatch:
    """Build a record batch that flags identical pieces as copies and keeps the content only on the first occurrence.

    Adjacent copies without content are merged, so highly repetitive text produces few rows.
    """
    rows, index_by_content = [], {}
    for piece in pieces:
        first_index = index_by_content.setdefault(piece.content, len(rows))
        if first_index < len(rows):
            rows[first_index] = rows[first_index]._replace(is_copy=True)
            piece = piece._replace(content=None, is_copy=True)
            previous = rows[-1]
            if (
                previous.content is None
                and previous.owner == piece.owner
                and previous.start <= piece.start <= previous.end
            ):
                piece = rows.pop()._replace(end=max(previous.end, piece.end))
        rows.append(piece)
    return pa.record_batch(list(map(list, zip(*rows))), schema=PIECES_SCHEMA)
