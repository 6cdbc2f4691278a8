"""The in-memory step of the Jaccard join: a bounded batch of sets probes a prefix tree of other sets.

All sets use the same global token order, so sets with a common prefix share a path. The probes traverse the
tree together, each tracking its overlap with the current path, so that overlap is computed once for the whole
subtree. A subtree is pruned as soon as the remaining tokens on either side cannot reach the required overlap,
and is accepted in full as soon as the overlap is sufficient for its largest set.
"""

from itertools import pairwise

import numpy as np

from tillhouse.llm.texts import sizes_to_offsets, run_start_mask


def find_similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_stored: np.ndarray,
    owned_tokens: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return the pairs of sets with Jaccard similarity of at least `percent` percent, as a (2, n) array of indices.

    Sets flagged in `is_stored` are indexed in the tree, and the others probe it. If all are stored, this is a
    self-join. Each pair is reported once, and only if its first common token is in `owned_tokens`.
    """
    encoded_sets = _EncodedSets(tokens, offsets, owned_tokens)
    tree = _PrefixTree(encoded_sets, np.flatnonzero(is_stored))
    probes = tree.sets if is_stored.all() else np.flatnonzero(~is_stored)
    matches = tree.search(probes, percent, among_stored=is_stored.all())
    stored_idx, probe_idx = np.nonzero(matches)
    return np.stack([tree.sets[stored_idx], probes[probe_idx]])


class _EncodedSets:
    """Sets encoded as token rank lists and as bitmaps, omitting tokens that occur in only one set."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, owned_tokens: np.ndarray
    ):
        distinct, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[inverse]
        self.sizes = np.diff(offsets)
        self._offsets = sizes_to_offsets(is_shared)[offsets]
        self.lengths = np.diff(self._offsets)
        self._ranks = sizes_to_offsets(counts > 1)[inverse[is_shared]]
        n_words = np.count_nonzero(counts > 1) // 64 + 1
        rows = np.arange(len(self.sizes)).repeat(self.lengths)
        self.bits = _bitmap(
            64 * n_words * rows + self._ranks, n_words * len(self.sizes)
        ).reshape(-1, n_words)
        self.owned = _bitmap(
            np.flatnonzero(np.isin(distinct[counts > 1], owned_tokens)), n_words
        )
        self._up_to_word = np.cumsum(
            np.bitwise_count(self.bits), axis=1, dtype=np.int32
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self._ranks[self._offsets[index] : self._offsets[index + 1]]

    def remaining(self, sets: np.ndarray, rank: int) -> np.ndarray:
        """Count the tokens after `rank` in each of the given sets."""
        word, bit = divmod(int(rank), 64)
        return (
            self.lengths[sets]
            - self._up_to_word[sets, word]
            + np.bitwise_count(self.bits[sets, word] >> bit >> 1)
        )


class _PrefixTree:
    """A path-compressed trie. Sets are sorted lexicographically, so a node is an index range and a depth."""

    def __init__(self, paths: _EncodedSets, sets: np.ndarray):
        self._paths = paths
        self.sets = np.array(
            sorted(sets, key=lambda index: paths[index].astype(">u4").tobytes()),
            np.int64,
        )
        self._sizes, self._lengths = paths.sizes[self.sets], paths.lengths[self.sets]
        self._fork_depths = np.array(
            [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(self.sets)],
            np.int64,
        )

    def search(
        self, probes: np.ndarray, percent: int, among_stored: bool
    ) -> np.ndarray:
        """Return a boolean matrix of similar pairs, with a row per stored set and a column per probe."""
        matches = np.zeros((len(self.sets), len(probes)), bool)
        stack = (
            [(0, len(self.sets), 0, np.arange(len(probes)), np.zeros_like(probes))]
            if matches.size
            else []
        )
        while stack:
            low, high, depth, probe_idx, overlaps = stack.pop()
            fork_depths = self._fork_depths[low : high - 1]
            end = fork_depths.min(initial=self._lengths[low])
            edge = self._paths[self.sets[low]][depth:end]
            if among_stored:
                probe_idx, overlaps = (
                    probe_idx[probe_idx > low],
                    overlaps[probe_idx > low],
                )
            max_gain = self._lengths[low:high].max() - end
            if len(edge):
                probe_idx, overlaps = self._follow(edge, probes, probe_idx, overlaps)
                max_gain = np.minimum(
                    max_gain, self._paths.remaining(probes[probe_idx], edge[-1])
                )

            sizes = self._paths.sizes[probes[probe_idx]]
            matches_all = overlaps * (100 + percent) >= percent * (
                sizes + self._sizes[low:high].max()
            )
            may_match = (overlaps + max_gain) * (100 + percent) >= percent * (
                sizes + self._sizes[low:high].min()
            )
            matches[low:high, probe_idx[matches_all]] = True
            if (undecided := may_match & ~matches_all).any():
                probe_idx, overlaps = probe_idx[undecided], overlaps[undecided]
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(fork_depths == end)),
                    high,
                ]
                stack += [
                    (start, stop, end, probe_idx, overlaps)
                    for start, stop in pairwise(child_bounds)
                ]
        return np.triu(matches, 1) if among_stored else matches

    def _follow(
        self,
        edge: np.ndarray,
        probes: np.ndarray,
        probe_idx: np.ndarray,
        overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the overlaps with the edge's tokens, and drop probes whose first common token is not owned."""
        starts = np.flatnonzero(run_start_mask(edge >> 6))
        words = edge[starts] >> 6
        common = self._paths.bits[
            probes[probe_idx, None], words
        ] & np.bitwise_or.reduceat(_bit_mask(edge), starts)
        gains = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        newly_overlapping = np.flatnonzero((overlaps == 0) & (gains > 0))
        columns = (common[newly_overlapping] != 0).argmax(axis=1)
        first_word = common[newly_overlapping, columns]
        keep_mask = np.ones(len(probe_idx), bool)
        keep_mask[newly_overlapping] = (
            first_word & -first_word & self._paths.owned[words[columns]] != 0
        )
        return probe_idx[keep_mask], (overlaps + gains)[keep_mask]


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return (1 << (positions & 63)).view(np.uint64)


def _bitmap(positions: np.ndarray, n_words: int) -> np.ndarray:
    words = np.zeros(n_words, np.uint64)
    np.add.at(words, positions >> 6, _bit_mask(positions))
    return words


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
