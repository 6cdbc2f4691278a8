"""Vectorised word, line and n-gram operations over a batch of texts stored in one contiguous byte array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20 times the memory of the input slice.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    bounds = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: the start offset of each segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return (values ^ values >> 31).view(np.int64)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def concat_segments(values: pa.Array, offsets: np.ndarray, trim: int = 0) -> pa.Array:
    """Concatenate each segment of `values` into one byte string and drop its last `trim` bytes."""
    data, bounds = unpack_binary_array(values)
    segments = build_binary_array(data, bounds[offsets])
    return (
        pc.binary_replace_slice(segments, -trim, len(data), b"") if trim else segments
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


class Spans(NamedTuple):
    """Ordered byte ranges in a batch. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `size` spans within a text, and per-text window offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


class TextBuffer:
    """A batch of texts stored as UTF-8 in `data`, each followed by a line feed, with their offsets in `bounds`."""

    def __init__(self, texts: pa.Array):
        line_feed, empty = (
            pa.scalar(value, pa.large_binary()) for value in (b"\n", b"")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        data, self.bounds = unpack_binary_array(terminated)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = padded[: len(data)]
        self._eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def in_words(self) -> np.ndarray:
        """Return a mask of word bytes: everything except ASCII whitespace."""
        return (self.data != 32) & (self.data - 9 > 4)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must be false for line feeds."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        return self.runs(self.in_words())

    def terms(self) -> Spans:
        """Tokenise into runs of ASCII letters, digits and non-ASCII characters other than common punctuation."""
        data = self.data
        mask = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data > 127)
        # U+0080 to U+00BF and U+2000 to U+207F include the no-break space, typographic quotes and dashes.
        latin_punct = np.flatnonzero(data[:-1] == 0xC2)
        general_punct = np.flatnonzero(data[:-2] == 0xE2)
        general_punct = general_punct[data[general_punct + 1] - 0x80 < 2]
        mask[
            np.concatenate(
                [
                    latin_punct,
                    latin_punct + 1,
                    general_punct,
                    general_punct + 1,
                    general_punct + 2,
                ]
            )
        ] = False
        return self.runs(mask)

    def lines(self) -> Spans:
        """Split on line feeds, keeping empty lines. Every text has at least one line."""
        ends = np.flatnonzero(self.data == 10)
        return Spans(
            np.append(0, ends + 1)[:-1], ends, np.searchsorted(ends, self.bounds)
        )

    def count(self, mask: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Count the bytes selected by `mask` in each text, or between consecutive `bounds` if given."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(mask), self.bounds if bounds is None else bounds
            )
        )

    def any_of(self, characters: bytes) -> np.ndarray:
        """Return a mask of bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce(
            [self.data == character for character in characters]
        )

    def continuations(self) -> np.ndarray:
        """Return a mask of UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def spaced(self, words: Spans) -> pa.Array:
        """Return each word with a single trailing space."""
        data = self.data.copy()
        keep_mask = self.in_words()
        data[words.ends], keep_mask[words.ends] = 32, True
        return build_binary_array(
            data[keep_mask], sizes_to_offsets(words.ends - words.starts + 1)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each span, stable across batches and processes."""
        starts = spans.starts
        sizes = spans.ends - spans.starts
        hashes = (
            mix64(self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes
        )
        long_spans = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_spans] - 1) >> 3
        block_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        block_sizes = np.minimum(sizes[long_spans].repeat(n_blocks) - block_offsets, 8)
        block_hashes = mix64(
            self._eight_bytes_at[starts[long_spans].repeat(n_blocks) + block_offsets]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        hashes[long_spans] += segment_sums(
            mix64(block_hashes + block_offsets), sizes_to_offsets(n_blocks)
        )
        return mix64(hashes)


class NgramHasher:
    """Hashes any word n-gram in constant time, using prefix sums of a polynomial rolling hash."""

    def __init__(self, word_hashes: np.ndarray):
        powers, self._falling = (
            np.cumprod(np.full(len(word_hashes), base, np.uint64)).view(np.int64)
            for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
        )
        self._sums = sizes_to_offsets(word_hashes * powers)

    def hashes(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hash the n-gram of `size` words at each index in `starts`."""
        return mix64(
            (self._sums[starts + size] - self._sums[starts]) * self._falling[starts]
        )


class HashIndex:
    """Looks up hashes in a sorted array. A prefilter on the low bits rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._seen = np.zeros(16 << len(sorted_hashes).bit_length(), bool)
        self._seen[sorted_hashes & len(self._seen) - 1] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in `queries` and their corresponding positions in the index."""
        candidates = np.flatnonzero(self._seen[queries & len(self._seen) - 1])
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]

    def contains(self, queries: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(queries), bool)
        mask[self.find(queries)[0]] = True
        return mask


def flag_duplicates(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of items duplicated within a document: all occurrences, and all except the first."""
    keys = mix64(hashes + doc_indices)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[~run_start_mask(sorted_keys)]
    duplicate_keys = duplicate_keys[run_start_mask(duplicate_keys)]
    positions, group_ids = HashIndex(duplicate_keys).find(keys)
    first_positions = np.full(len(duplicate_keys), len(keys))
    np.minimum.at(first_positions, group_ids, positions)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[positions] = True
    is_later_occurrence = is_duplicate.copy()
    is_later_occurrence[first_positions] = False
    return is_duplicate, is_later_occurrence
