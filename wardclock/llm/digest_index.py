"""Memory-mapped index for membership tests on a large string set, stored as sorted 64-bit digests.

Spark shards the index by the leading digest bits and writes it to the shared scratch directory. Each executor
fetches the files once, and its Python workers share the mapped pages. Shard layout, in order: shard id and entry
count n; n sorted digests; n + 1 offsets; and the original strings, used to resolve hash collisions.
"""

import mmap
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright, xxhash64

from wardclock.llm.batches import as_bytes
from wardclock.sources.files import HadoopFileSystem
from wardclock.sources.scratch import scratch_path, ship_package

BYTES_PER_ENTRY = 16

_HEADER = 2


def digest(entry: Column) -> Column:
    """Return the 64-bit hash used as a string's index key."""
    return xxhash64(entry)


class _Shard:
    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._bytes = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.number, size = np.frombuffer(self._bytes, "<i8", _HEADER).tolist()
        index_data = np.frombuffer(self._bytes, "<i8", _HEADER + 2 * size + 1)
        self._digests = index_data[_HEADER : _HEADER + size]
        self._offsets = index_data[_HEADER + size :]

    @staticmethod
    def pack(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("digest")
        strings = as_bytes(entries["entry"])
        header = [entries["shard"][0].as_py(), len(entries)]
        offsets = np.cumsum([8 * (_HEADER + 2 * len(strings) + 1), *map(len, strings)])
        index_data = np.concatenate(
            [header, entries["digest"].to_numpy(), offsets]
        ).astype("<i8")
        return pa.table({"content": [b"".join([index_data.tobytes(), *strings])]})

    def contains(self, digests: np.ndarray, strings: pa.Array) -> np.ndarray:
        starts = np.searchsorted(self._digests, digests, "left")
        ends = np.searchsorted(self._digests, digests, "right")
        found = starts < ends
        for probe, string in zip(
            np.flatnonzero(found), as_bytes(strings.filter(found))
        ):
            found[probe] = any(
                self._string(index) == string
                for index in range(starts[probe], ends[probe])
            )
        return found

    def _string(self, index: int) -> bytes:
        return self._bytes[self._offsets[index] : self._offsets[index + 1]]


@dataclass(frozen=True)
class DigestIndex:
    """Shard file names and the bit shift that maps a digest to its shard. Small enough to capture in a closure."""

    file_names: Sequence[str]
    shift: int

    @classmethod
    def build(cls, entries: DataFrame, shard_bits: int) -> "DigestIndex":
        """Write (entry, digest) rows to at most 2 ** `shard_bits` shards and distribute them to the executors."""
        spark = entries.sparkSession
        shift = 64 - shard_bits
        ship_package(spark)
        by_shard = entries.withColumn("shard", shiftright("digest", shift)).groupBy(
            "shard"
        )
        shards = by_shard.applyInArrow(_Shard.pack, "content binary")
        shard_dir = scratch_path(spark, "digests")
        # The text writer preserves the raw bytes and only appends a newline.
        shards.select(col("content").cast("string")).write.options(
            maxRecordsPerFile=1
        ).text(shard_dir, "none")

        fs = HadoopFileSystem(spark.sparkContext, shard_dir)
        file_names = [name for name in fs.names(shard_dir) if name.startswith("part-")]
        for name in file_names:
            spark.sparkContext.addFile(fs.uri(f"{shard_dir}/{name}"))
        return cls(file_names, shift)

    def contains(self, digests: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return a boolean mask of which `strings` are in the index, given their precomputed `digests`."""
        found = np.zeros(len(digests), bool)
        shard_ids = digests >> self.shift
        for shard in self._shards:
            probes = np.flatnonzero(shard_ids == shard.number)
            found[probes] = shard.contains(digests[probes], strings.take(probes))
        return found

    @cached_property
    def _shards(self) -> list[_Shard]:
        # Skip empty files: Spark's first task writes one even if its partition is empty.
        return [
            _Shard(path)
            for path in map(SparkFiles.get, self.file_names)
            if os.path.getsize(path)
        ]
