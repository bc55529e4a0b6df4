"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

Texts are split into pre-tokens by a regex, and each distinct pre-token is encoded once per batch slice.
Most are already in the vocabulary and are found with one vectorized minimal perfect hash lookup. The rest are
merged using a linked list of bytes and a min-heap of adjacent pairs, so even a huge pre-token takes O(n log n) steps.
"""

import base64
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardclock.llm.batches import as_strings, sliced_udf, with_struct_fields
from wardclock.llm.perfect_hash import PerfectHash
from wardclock.llm.pre_tokens import SPLIT_PATTERN, split

MAX_TOKENS = 1 << 21

_REMEMBERED_MERGES = 1 << 20
_REMEMBERED_BYTES = 64
_ENCODED_FIELDS = {"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}


class Tokenizer:
    """BPE tokenizer in which a token's rank is both its id and its merge priority.

    The vocabulary must contain all 256 single bytes. Ranks must be below `MAX_TOKENS`, which bounds the broadcast size.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "The vocabulary lacks some single bytes, so it could not encode every text."
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_TOKENS
        ):
            raise ValueError(f"Ranks must be distinct, and from 0 to {MAX_TOKENS - 1}.")
        self._ranks = ranks
        self._split_pattern = split_pattern
        self._hash = PerfectHash(list(ranks))
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).to_pylist()
        self._merged: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a vocabulary from a file on the submitting machine, with one base64 token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. No string is treated as a special token."""
        pre_tokens = split(texts, self._split_pattern)
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        known_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(known_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def _resolve(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each distinct pre-token."""
        raw_bytes = pre_tokens.to_numpy(zero_copy_only=False)
        ranks = self._rank_in_slot[self._hash.slots(raw_bytes)]
        in_vocab = pc.equal(self._tokens.take(ranks), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        merged = [
            self._merged.get(key) or self._merge_and_remember(key)
            for key in raw_bytes[~in_vocab]
        ]

        token_counts = np.ones(len(ranks), np.int32)
        token_counts[~in_vocab] = (
            np.fromiter(map(len, merged), np.int32, len(merged)) // ranks.itemsize
        )
        ids = np.repeat(ranks, token_counts)
        ids[np.repeat(~in_vocab, token_counts)] = np.frombuffer(
            b"".join(merged), np.int32
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(token_counts)).astype(np.int32), ids
        )

    def _merge_and_remember(self, pre_token: bytes) -> bytes:
        """Return a pre-token's packed ids. Each Python worker keeps a bounded cache of results for short pre-tokens."""
        ids = array("i", self._merge(pre_token)).tobytes()
        if len(self._merged) >= _REMEMBERED_MERGES:
            self._merged.clear()
        if len(pre_token) <= _REMEMBERED_BYTES:
            self._merged[pre_token] = ids
        return ids

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token."""
        get_rank = self._ranks.get
        size = len(pre_token)
        lengths = self._lengths
        # Linked list nodes are indexed by start offset. Removed nodes and the end sentinel have a next pointer of 0.
        next_pos = [*range(1, size + 1), 0]
        prev_pos = list(range(-1, size))
        # Each entry packs a rank and an offset into one integer. It is stale if that pair's length has changed.
        heap = [
            rank * size + i
            for i in range(size - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            start = entry % size
            middle = next_pos[start]
            if (
                not middle
                or (end := next_pos[middle]) - start != lengths[entry // size]
            ):
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pre_token[prev_pos[start] : end])) is not None
            ):
                heappush(heap, rank * size + prev_pos[start])
            if (
                end < size
                and (rank := get_rank(pre_token[start : next_pos[end]])) is not None
            ):
                heappush(heap, rank * size + start)
        return [
            get_rank(pre_token[start:end]) for start, end in enumerate(next_pos) if end
        ]


def encode(
    documents: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids` and `n_tokens`. Null or empty text yields no tokens.

    If `round_trip` is set, also add the `decoded` column (see `decode`) in the same pass.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.struct(
        _ENCODED_FIELDS | ({"decoded": pa.binary()} if round_trip else {})
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(as_strings(texts))
        decoded = [tokenizer_bc.value.decode(ids)] if round_trip else []
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths().cast(pa.int64()), *decoded], fields=list(schema)
        )

    return with_struct_fields(
        documents,
        sliced_udf(documents.sparkSession, encode_batch, schema)(
            col("text").cast("string")
        ),
    )


def decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is null if the ids are null or include an unknown id.

    The column is binary because a token sequence may start or end mid-character. Cast it to string to get text.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    decode_udf = sliced_udf(
        documents.sparkSession, lambda ids: tokenizer_bc.value.decode(ids), pa.binary()
    )
    return documents.withColumn("decoded", decode_udf("token_ids"))
