"""License detection: find candidate notices with winnowed fingerprints and verify them with banded alignment.

The templates' winnowed word-trigram fingerprints form a small broadcast inverted index. Every trigram of a text
is looked up in it, and each hit gives a candidate template and start position. Local alignment in a band around
that diagonal then measures template coverage, allowing for word substitutions, deletions and insertions.
Runs as a single map with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.frames import Columns, text_or_empty, with_batch_computed_columns
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.llm.texts import (
    NgramHasher,
    HashIndex,
    Spans,
    TextBuffer,
    slice_by_size,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
)

GRAM_WORDS = 3
# Winnowing window size in n-grams; the minimum hash of each window is kept. Short templates use a smaller window.
WINNOW_GRAMS = 4
MAX_TEMPLATE_WORDS = 16_000

# An alignment's score, matched keyword count, matched word count and start position are packed into one integer,
# most significant first, so taking a maximum propagates all four and no traceback is needed.
_PACKED_FIELD_SIZE = 1 << 15
_MATCHED = _PACKED_FIELD_SIZE
_KEY_WORD = _PACKED_FIELD_SIZE**2
_POINT = _PACKED_FIELD_SIZE**3

_MATCHES_DDL = (
    "matches array<struct<license string, coverage double, start bigint, end bigint>>"
)


class _Match(NamedTuple):
    """A template match. `fit` is the alignment score minus what the unmatched template words would have scored."""

    fit: int
    coverage: float
    template: int
    first_word: int
    last_word: int


class LicenseIndex:
    """Template word hashes and an inverted index from winnowed fingerprints to (template, position) postings."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._words, self._key_words = zip(
            *(_parse_template(template.wording) for template in templates)
        )
        postings = sorted(
            (fingerprint, template_id, position)
            for template_id, word_hashes in enumerate(self._words)
            for fingerprint, position in _winnow(word_hashes)
        )
        fingerprints, self._posted_template, self._posted_word = np.array(postings).T
        unique_fingerprints, counts = np.unique(fingerprints, return_counts=True)
        self._fingerprints = HashIndex(unique_fingerprints)
        self._postings = sizes_to_offsets(counts)
        self._needed = [
            set(word_hashes[keyword_mask].tolist())
            for word_hashes, keyword_mask in zip(self._words, self._key_words)
        ]
        self._any_needed = HashIndex(
            np.array(sorted(set().union(*self._needed)), np.int64)
        )

    def scan(self, batch: pa.Array) -> Columns:
        texts = TextBuffer(pc.ascii_lower(batch))
        terms = texts.terms()
        word_hashes = texts.hashes(terms)
        candidates = self._candidates(terms, word_hashes)
        batch_keywords = set(
            np.unique(word_hashes[self._any_needed.contains(word_hashes)]).tolist()
        )
        matches = []
        for template_id in np.unique(candidates[:, 0]):
            # Most templates share a prefix and become candidates together. Skip those missing a required keyword.
            if not self._needed[template_id] <= batch_keywords:
                continue
            _, text_indices, diagonals = candidates[candidates[:, 0] == template_id].T
            for chunk in slice_by_size(np.full(len(text_indices), 2 * self._band + 1)):
                text_bounds = (
                    terms.offsets[text_indices[chunk]],
                    terms.offsets[text_indices[chunk] + 1],
                )
                matches += self._align(
                    template_id, word_hashes, diagonals[chunk], *text_bounds
                )
        return {
            "matches": self._located(
                _remove_overlaps(matches, len(word_hashes)), texts, terms
            )
        }

    def _candidates(self, terms: Spans, word_hashes: np.ndarray) -> np.ndarray:
        """Return distinct candidate rows of (template index, text index, start word position in the batch)."""
        ngram_starts, _ = terms.windows(GRAM_WORDS)
        hits, entries = self._fingerprints.find(
            NgramHasher(word_hashes).hashes(ngram_starts, GRAM_WORDS)
        )
        posting_counts = np.diff(self._postings)[entries]
        postings = concat_ranges(self._postings[entries], posting_counts)
        positions = ngram_starts[hits].repeat(posting_counts)
        text_indices = np.searchsorted(terms.offsets, positions, "right") - 1
        candidates = np.column_stack(
            [
                self._posted_template[postings],
                text_indices,
                positions - self._posted_word[postings],
            ]
        )
        return np.unique(candidates, axis=0)

    def _align(
        self,
        template_id: int,
        word_hashes: np.ndarray,
        diagonals: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[_Match]:
        """Run banded Smith-Waterman on all candidates at once, one template word per step (match +2, edit -1)."""
        template_words = self._words[template_id]
        keyword_mask = self._key_words[template_id]
        band_offsets = np.arange(2 * self._band + 1)
        band_starts = diagonals - self._band
        gap_penalties = band_offsets * _POINT
        scores = np.zeros((len(band_starts), len(band_offsets)), np.int64)
        best = np.zeros_like(band_starts)
        best_end = np.zeros_like(band_starts)
        for row, (word_hash, is_keyword) in enumerate(
            zip(template_words, keyword_mask)
        ):
            positions = band_starts[:, None] + row + band_offsets
            is_match = (
                (word_hashes.take(positions, mode="clip") == word_hash)
                & (positions >= text_starts[:, None])
                & (positions < text_ends[:, None])
            )
            deletion_scores = scores[:, 1:] - _POINT
            diagonal_scores = np.where(scores >= _POINT, scores, row + band_offsets)
            scores = np.where(
                is_match,
                diagonal_scores + 2 * _POINT + _MATCHED + is_keyword * _KEY_WORD,
                scores - _POINT,
            )
            scores[:, :-1] = np.maximum(scores[:, :-1], deletion_scores)
            scores = (
                np.maximum.accumulate(np.maximum(scores, 0) + gap_penalties, axis=1)
                - gap_penalties
            )
            best_end = np.where(
                scores.max(axis=1) > best, row + scores.argmax(axis=1), best_end
            )
            best = np.maximum(best, scores.max(axis=1))
        n_matched = best // _MATCHED % _PACKED_FIELD_SIZE
        has_all_keywords = best // _KEY_WORD % _PACKED_FIELD_SIZE == keyword_mask.sum()
        fit = best // _POINT - 2 * (len(template_words) - n_matched)
        coverage = n_matched / len(template_words)
        first_words = band_starts + best % _PACKED_FIELD_SIZE
        last_words = band_starts + best_end
        for i in np.flatnonzero(has_all_keywords & (coverage >= self._min_coverage)):
            yield _Match(
                fit[i], coverage[i], template_id, first_words[i], last_words[i]
            )

    def _located(
        self, matches: list[_Match], texts: TextBuffer, terms: Spans
    ) -> pa.Array:
        """Group matches by text and convert their word positions to code point offsets."""
        template_ids, first_words, last_words = (
            np.array([match[2:] for match in matches], np.int64).reshape(-1, 3).T
        )
        offsets = np.searchsorted(first_words, terms.offsets)
        continuations = np.flatnonzero(texts.continuations())
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                texts.bounds[:-1].repeat(np.diff(offsets)),
                terms.starts[first_words],
                terms.ends[last_words],
            )
        )
        coverage = np.array([match.coverage for match in matches], float)
        fields = [
            self._licenses.take(template_ids),
            coverage,
            starts - text_starts,
            ends - text_starts,
        ]
        return build_list_array(
            pa.StructArray.from_arrays(fields, ["license", "coverage", "start", "end"]),
            offsets,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    band: int = 12,
) -> DataFrame:
    """Add `matches` (each text's license notices, in order) and `licenses` (their sorted, distinct names).

    Each match has a `license`, a `coverage` (the fraction of template words found in order), and `start` and
    `end` offsets in code points, end exclusive. Up to `band` words may be inserted or deleted on either side
    of a fingerprint. Overlapping matches are resolved by best fit, then highest coverage, then template order.

    Null and empty texts have no matches. Texts are never truncated, and each row is scanned independently,
    including duplicates. Input columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    if (
        not templates
        or not 0 < min_coverage <= 1
        or not 0 <= 2 * band <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            "a scan needs templates, a coverage above 0 and up to 1, and a band of a sensible width"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_coverage, band)
    )
    scanned_df = with_batch_computed_columns(
        docs,
        text_or_empty(),
        lambda batch: broadcast_index.value.scan(batch),
        _MATCHES_DDL,
    )
    return scanned_df.withColumn(
        "licenses", expr("array_sort(array_distinct(matches.license))")
    )


def _parse_template(template_text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a template's word hashes and a mask of its required keywords (the words in braces)."""
    segments = TextBuffer(pc.ascii_lower(pa.array(re.split("[{}]", template_text))))
    terms = segments.terms()
    if not GRAM_WORDS <= len(terms.starts) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"a template needs {GRAM_WORDS} to {MAX_TEMPLATE_WORDS} words: {template_text[:60]!r}"
        )
    return segments.hashes(terms), terms.owners % 2 == 1


def _winnow(word_hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return each window's minimum n-gram hash and its position. Any run spanning a full window contains one."""
    ngram_hashes = NgramHasher(word_hashes).hashes(
        np.arange(len(word_hashes) - GRAM_WORDS + 1), GRAM_WORDS
    )
    windows = sliding_window_view(
        ngram_hashes, min(WINNOW_GRAMS, 1 + len(ngram_hashes) // 8)
    )
    positions = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return zip(ngram_hashes[positions].tolist(), positions.tolist())


def _remove_overlaps(matches: list[_Match], n_words: int) -> list[_Match]:
    covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        set(matches), key=lambda match: (-match.fit, -match.coverage, *match[2:])
    ):
        span = covered[match.first_word : match.last_word + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
