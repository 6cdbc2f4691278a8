"""Byte-level BPE: encode text to token ids using a published rank table, and decode ids back to bytes.

Both are narrow transformations with no shuffle. The table is read on the driver and broadcast.
"""

import base64
import heapq
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.frames import Columns, valid_utf8_text, with_batch_computed_columns
from tillhouse.llm.pretokenize import iter_piece_offsets
from tillhouse.llm.texts import (
    SLICE_BYTES,
    HashIndex,
    build_binary_array,
    unpack_binary_array,
    byte_sizes,
    concat_segments,
    build_list_array,
    unpack_list_array,
    mix64,
    sizes_to_offsets,
)

CACHED_PIECES = 50_000
# Pieces up to this size use a vectorized merge, one pair per piece per round. Longer ones are faster with a heap.
_LOCKSTEP_BYTES = 48
_NO_MERGE = (1 << 31) - 1


class Vocabulary:
    """A BPE vocabulary ordered by rank, where a token's rank is its id. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_sizes = byte_sizes(self._tokens).astype(np.int32)
        self._byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (self._ranks[token[:split]] << 32 | self._ranks[token[split:]], rank)
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        ]
        pairs, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        order = np.argsort(mix64(pairs))
        self._pairs = HashIndex(mix64(pairs)[order])
        self._merged = merged_ids[order]
        # A piece that is already a token is never merged, so vocabulary tokens are pinned in the cache.
        self._cached_pieces = self._tokens
        self._cached_ids = build_list_array(
            np.arange(len(tokens), dtype=np.int32), np.arange(len(tokens) + 1)
        )
        self._cached_uses = np.zeros(len(tokens), np.int64)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line. Ranks must be contiguous from 0."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(self, texts: pa.Array) -> Columns:
        """Return each text's token count, token ids and token byte offsets. `texts` must not contain nulls."""
        data, text_offsets = unpack_binary_array(texts)
        # Pre-tokenize and merge in chunks so that only the output grows with text length.
        chunks = (
            build_binary_array(data, bounds)
            for bounds in iter_piece_offsets(data, text_offsets, SLICE_BYTES)
        )
        ids = pa.chunked_array(
            [self._piece_ids(pieces).flatten() for pieces in chunks], pa.int32()
        ).to_numpy()
        token_starts = sizes_to_offsets(self._token_sizes[ids])
        offsets = np.searchsorted(token_starts, text_offsets)
        counts = np.diff(offsets)
        byte_offsets = token_starts[:-1].astype(np.int32) - text_offsets[:-1].astype(
            np.int32
        ).repeat(counts)
        return {
            "n_tokens": counts,
            "token_ids": build_list_array(ids, offsets),
            "token_offsets": build_list_array(byte_offsets, offsets),
        }

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = unpack_list_array(token_ids)
        return concat_segments(self._tokens.take(ids), offsets)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, merging only distinct cache misses and caching the most frequent pieces."""
        num_cached = len(self._cached_pieces)
        num_pinned = len(self._tokens)
        dict_encoded = pa.concat_arrays(
            [self._cached_pieces, pieces]
        ).dictionary_encode()
        codes = dict_encoded.indices[num_cached:].to_numpy()
        ids = pa.concat_arrays(
            [self._cached_ids, self._merge(dict_encoded.dictionary[num_cached:])]
        )
        use_counts = np.bincount(codes, minlength=len(ids))
        use_counts[:num_cached] += self._cached_uses
        retained = np.append(
            np.arange(num_pinned),
            num_pinned + np.argsort(-use_counts[num_pinned:])[:CACHED_PIECES],
        )
        self._cached_pieces, self._cached_ids = dict_encoded.dictionary.take(
            retained
        ), ids.take(retained)
        self._cached_uses = use_counts[retained]
        return ids.take(codes)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        is_long = byte_sizes(pieces) > _LOCKSTEP_BYTES
        short_ids = self._merge_in_lockstep(pieces.filter(~is_long))
        long_ids = pa.array(
            [
                self._merge_with_heap(piece)
                for piece in pieces.filter(is_long).to_pylist()
            ],
            short_ids.type,
        )
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_MERGE)
        found, indices = self._pairs.find(mix64(left << 32 | right))
        ranks[found] = self._merged[indices]
        return ranks

    def _merge_in_lockstep(self, pieces: pa.Array) -> pa.Array:
        """Run vectorized BPE, merging the leftmost lowest-rank pair of every unfinished piece in each round."""
        data, offsets = unpack_binary_array(pieces)
        token_ids = self._byte_ids[data]
        active = np.arange(len(data))
        sizes = np.diff(offsets)
        ranks = self._pair_ranks(token_ids, np.roll(token_ids, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        while len(sizes):
            bounds = sizes_to_offsets(sizes)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            left = best_pairs[can_merge] & 0xFFFFFFFF
            token_ids[active[left]], token_ids[active[left + 1]] = ranks[left], -1
            ranks[left] = _NO_MERGE
            with_next = left[left + 2 < bounds[1:][can_merge]]
            with_prev = left[left > bounds[:-1][can_merge]]
            ranks[with_next] = self._pair_ranks(
                token_ids[active[with_next]], token_ids[active[with_next + 2]]
            )
            ranks[with_prev - 1] = self._pair_ranks(
                token_ids[active[with_prev - 1]], token_ids[active[with_prev]]
            )
            keep_mask = can_merge.repeat(sizes)
            keep_mask[left + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[can_merge] - 1
        starts = np.flatnonzero(token_ids >= 0)
        return build_list_array(
            token_ids[starts].astype(np.int32), np.searchsorted(starts, offsets)
        )

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                end_by_start[start], start_by_end[end] = (
                    end_by_start.pop(boundary),
                    start,
                )
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, offsets: bool = True
) -> DataFrame:
    """Tokenize documents, adding `n_tokens`, `token_ids` and, if `offsets` is set, `token_offsets` (start bytes).

    Special-token strings are encoded as ordinary text. Null and empty texts produce no tokens, and invalid
    UTF-8 is replaced with U+FFFD. Texts and pieces have no length limit. Rows are encoded independently,
    including duplicates. Other columns pass through unless they share a name with an output column, and
    empty input produces an empty result.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ddl = "n_tokens bigint, token_ids array<int>" + (
        ", token_offsets array<int>" if offsets else ""
    )
    return with_batch_computed_columns(
        docs, valid_utf8_text(), lambda texts: vocab_bc.value.encode(texts), ddl
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, which is empty for null. An out-of-vocabulary id fails the job.

    The result is binary because a slice of tokens may start or end inside a multi-byte character.
    """
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(token_ids: pa.Array) -> Columns:
        return {"decoded": vocab_bc.value.decode(token_ids)}

    return with_batch_computed_columns(
        encoded_df, col("token_ids"), decode_batch, "decoded binary"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode documents in a single pass, adding `n_tokens`, `packed_ids` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> Columns:
        encoded = vocab_bc.value.encode(texts)
        ids, offsets = unpack_list_array(encoded["token_ids"])
        packed_ids = build_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
        return {
            **encoded,
            "packed_ids": packed_ids,
            "decoded": vocab_bc.value.decode(encoded["token_ids"]),
        }

    return with_batch_computed_columns(
        docs,
        valid_utf8_text(),
        round_trip_batch,
        "n_tokens bigint, packed_ids binary, decoded binary",
    )
