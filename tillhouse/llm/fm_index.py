"""A word-level FM-index over a set of passages, with backward search vectorized across patterns.

The index stores neither the text nor its suffix array. It stores the Burrows-Wheeler transform in a wavelet tree,
using 1.5 bits per word per level, and the passage id of each row's suffix.
"""

import numpy as np

from tillhouse.llm.texts import sizes_to_offsets, run_start_mask

# Two ranks and a position must fit into one 63-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1


class _BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        cumulative_ones = sizes_to_offsets(np.bitwise_count(self._words))
        self._ones_before = cumulative_ones.astype(np.int32)
        self.zeros = len(bits) - int(cumulative_ones[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )


class WaveletTree:
    """A balanced, pointerless wavelet tree: one bit vector per level, with all left children before all right ones."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_right = symbols >> level & 1 != 0
            self._levels.append(_BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. `positions` may have multiple rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            ones_before = bits.rank(positions)
            zeros_before = positions - ones_before
            positions = zeros_before + (symbols >> level & 1) * (
                ones_before + bits.zeros - zeros_before
            )
        return positions


class FMIndex:
    """An FM-index over zero-terminated passages of positive symbols, for patterns of up to `depth` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
        suffix_array = _build_suffix_array(text, depth)
        counts = np.bincount(text)
        self._transform = WaveletTree(
            text.astype(np.int32)[suffix_array - 1], len(counts)
        )
        self._first_row = sizes_to_offsets(counts)
        self._passage_of_row = np.cumsum(text == 0).astype(
            np.min_scalar_type(counts[0])
        )[np.append(suffix_array, 0)]
        self._depth = depth

    def matching_statistics(
        self, query: np.ndarray, end_positions: np.ndarray, passage_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of the `end_positions` in `query`.

        A match counts only if its passage id is below the corresponding entry in `passage_limits`. `query` holds
        zero-terminated documents in the index's alphabet. Match lengths are capped at the index's depth.
        """
        lengths = np.zeros(len(end_positions), np.int64)
        active = np.arange(len(end_positions))
        for length in range(self._depth):
            symbols = query[end_positions[active] - length]
            if length == 0:
                row_ranges = np.stack(
                    [self._first_row[symbols], self._first_row[symbols + 1]]
                )
            else:
                row_ranges = self._first_row[symbols] + self._transform.rank(
                    symbols, row_ranges
                )
            matched = np.flatnonzero((symbols != 0) & (row_ranges[0] < row_ranges[1]))
            matched = matched[
                self._first_passages(*row_ranges.take(matched, axis=1))
                < passage_limits[active[matched]]
            ]
            active = active[matched]
            row_ranges = row_ranges.take(matched, axis=1)
            lengths[active] += 1
            if not len(active):
                break
        return lengths

    def _first_passages(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum passage id in each row range. Equal-length patterns have identical or disjoint ranges."""
        min_ids = self._passage_of_row[starts]
        multi_row = np.flatnonzero(ends - starts > 1)
        if len(multi_row):
            keys = np.sort(starts[multi_row] << 32 | multi_row)
            multi_row = keys & 0xFFFFFFFF
            is_first = run_start_mask(keys >> 32)
            bounds = np.column_stack(
                [starts[multi_row[is_first]], ends[multi_row[is_first]]]
            ).ravel()
            min_ids[multi_row] = np.minimum.reduceat(self._passage_of_row, bounds)[::2][
                np.cumsum(is_first) - 1
            ]
        return min_ids


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` symbols of each suffix."""
    ranks = text.astype(np.int64)
    positions = np.arange(len(text))
    prefix_length = 1
    while True:
        keys = np.sort(
            (ranks << _POSITION_BITS | np.roll(ranks, -prefix_length)) << _POSITION_BITS
            | positions
        )
        suffix_array = keys & MAX_SYMBOLS
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(keys >> _POSITION_BITS))
