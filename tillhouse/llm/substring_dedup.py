"""Substring deduplication: remove passages that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so passages are sharded by content:

1. The *anchor* of a word window is its minimizer: the minimum hash of its shorter n-grams. Consecutive windows
   that share an anchor form a *passage*. Identical windows have the same anchor regardless of position.
2. Anchors are counted across the corpus. A passage with a unique anchor cannot be a duplicate and is skipped.
3. The remaining passages are partitioned by anchor and sorted into corpus order. To limit skew, windows with a
   hot anchor are partitioned individually by their own hashes, and every task deduplicates its passages before
   the shuffle, keeping the first occurrence.
4. Each task splits its passages into shards of bounded size, indexes a shard's distinct passages, and runs
   backward search on all of them. Matches with earlier passages are reported if they span at least one window.

Hashes are used only for partitioning. The index compares the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    struct,
    xxhash64,
)

from tillhouse.functions import exprs
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.frames import (
    Columns,
    sample_frequent_hashes,
    columns_except,
    pack_columns,
    text_or_empty,
    with_batch_computed_columns,
)
from tillhouse.llm.texts import (
    NgramHasher,
    HashIndex,
    Spans,
    TextBuffer,
    slice_by_size,
    byte_sizes,
    interval_mask,
    concat_segments,
    build_list_array,
    unpack_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tillhouse.session import shuffle_partitions

RESULT_COLUMNS = ("n_words", "n_removed", "kept_text", "removed_spans")

# Anchors above this count are treated as hot keys, which bounds the distinct passages per partition key.
MAX_ANCHOR_COUNT = 512
# A word plus its trailing space takes at least two bytes, so a shard of this size always fits in an index.
SHARD_BYTES = 2 << 20
SAMPLE_SHARE = 0.02

_PASSAGE_SCHEMA = (
    "route bigint, doc_id bigint, key bigint, start int, n_words int, passage binary"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string, removed_spans array<struct<start int, end int>>"


class _Passages(NamedTuple):
    """Parallel arrays of each passage's anchor, batch-relative document and start word indices, and window count."""

    anchors: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also starts earlier in the corpus.

    Corpus order is ascending `doc_id`, nulls last, then position within the document. Windows are matched against
    the input, not the deduplicated text. Returns one row per document, with `text` replaced by `n_words`,
    `n_removed`, `kept_text` (the remaining words, space-separated) and `removed_spans` (word offsets, end exclusive).

    Nothing is removed from texts that are null, empty or shorter than a window, and long texts are not truncated.
    Rows with the same id and text are treated as one document and get the same result; different texts with the
    same id are ordered by hash. Other columns pass through unless they collide with an output column name. Empty
    input gives an empty result.
    """
    if not 1 <= window_words <= 500:
        raise ValueError("a window has 1 to 500 words")
    passthrough_columns = columns_except(docs, ["doc_id", "text", *RESULT_COLUMNS])
    keyed_df = docs.select(
        pack_columns(passthrough_columns),
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
    )
    keyed_df = keyed_df.withColumn("key", xxhash64("doc_id", "text"))

    processor = _PassageProcessor(
        window_words, anchor_words=max(1, round(0.35 * window_words))
    )
    min_sample_count = max(2, round(SAMPLE_SHARE * MAX_ANCHOR_COUNT))
    hot_anchors, _ = sample_frequent_hashes(
        keyed_df, processor.anchors, SAMPLE_SHARE, min_sample_count
    )
    router = _Router(processor, docs.sparkSession.sparkContext.broadcast(hot_anchors))

    # Both joins shuffle the documents by `key`, so Spark reuses the first shuffle for the second.
    texts = keyed_df.drop("row")
    anchored_df = texts.join(_find_shared_anchors(texts, router), "key", "left")
    # Sort for determinism, so a task retried after an executor loss emits exactly the same passages.
    passages = anchored_df.sortWithinPartitions("key").mapInArrow(
        router.passages, _PASSAGE_SCHEMA
    )
    sorted_passages = passages.repartition(
        shuffle_partitions(docs.sparkSession), "route"
    ).sortWithinPartitions("route", asc_nulls_last("doc_id"), "key", "start")
    intervals = sorted_passages.mapInArrow(
        processor.search_shards, "key bigint, interval bigint"
    )
    removals = intervals.groupBy("key").agg(collect_set("interval").alias("intervals"))
    docs_with_intervals = keyed_df.join(removals, "key", "left")
    deduplicated_df = with_batch_computed_columns(
        docs_with_intervals,
        struct("text", "intervals"),
        _remove_intervals,
        _RESULT_SCHEMA,
    )
    return deduplicated_df.select("doc_id", "row.*", *RESULT_COLUMNS)


def _find_shared_anchors(texts: DataFrame, router: "_Router") -> DataFrame:
    """Collect the non-unique anchors (`shared`) and hot anchors (`crowded`) for each document `key`."""
    anchors = texts.select("key", "text").mapInArrow(
        router.countable_anchors, "anchor bigint, key bigint"
    )
    shared_anchors = anchors.withColumn(
        "n", count("*").over(Window.partitionBy("anchor"))
    ).filter("n > 1")
    return shared_anchors.groupBy("key").agg(
        *exprs(
            "collect_set(anchor) AS shared",
            f"collect_set(if(n > {MAX_ANCHOR_COUNT}, anchor, NULL)) AS crowded",
        )
    )


@dataclass(frozen=True)
class _PassageProcessor:
    """Splits texts into passages and searches the shuffled passages for duplicates."""

    window_words: int
    anchor_words: int

    def cut(self, words: Spans, hasher: NgramHasher) -> _Passages:
        window_starts, offsets = words.windows(self.window_words)
        positions = np.arange(max(len(words.starts) - self.anchor_words + 1, 0))
        hashes = hasher.hashes(positions, self.anchor_words)
        # Pack the position into the low bits so the minimum also gives the argmin, with ties broken leftmost first.
        window_minima = _sliding_minimum(
            hashes >> 32 << 32 | positions, self.window_words - self.anchor_words + 1
        )
        anchor_positions = window_minima[window_starts] & 0xFFFFFFFF
        run_starts = np.flatnonzero(run_start_mask(anchor_positions))
        doc_indices = np.searchsorted(offsets, run_starts, "right") - 1
        return _Passages(
            hashes[anchor_positions[run_starts]],
            doc_indices,
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
        )

    def cut_texts(self, batch: pa.Array) -> _Passages:
        texts = TextBuffer(batch)
        words = texts.words()
        return self.cut(words, NgramHasher(texts.hashes(words)))

    def anchors(self, batch: pa.Array) -> np.ndarray:
        return self.cut_texts(batch).anchors

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate intervals. If a partition key spans shards, its distinct passages carry over to the next."""
        carryover = []
        for batch in batches:
            known_duplicates = batch.filter(batch["passage"].is_null())
            candidates = batch.filter(batch["passage"].is_valid())
            yield _pack_intervals(
                known_duplicates["key"],
                known_duplicates["start"].to_numpy(),
                known_duplicates["n_words"].to_numpy(),
            )
            for chunk in slice_by_size(byte_sizes(candidates["passage"]), SHARD_BYTES):
                shard = pa.concat_batches([*carryover, candidates[chunk]])
                groups = _Copies(shard)
                rows, match_starts, lengths = self._long_matches(groups)
                matches = _pack_intervals(
                    shard["key"].take(rows),
                    shard["start"].to_numpy()[rows] + match_starts,
                    lengths,
                )
                yield matches.filter(rows >= sum(map(len, carryover)))
                partition_keys = shard["route"].to_numpy()
                carryover = [
                    shard.take(
                        groups.first_rows[
                            partition_keys[groups.first_rows] == partition_keys[-1]
                        ]
                    )
                ]

    def _long_matches(
        self, groups: "_Copies"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start word and length of matches with earlier passages, covering all duplicate windows."""
        texts = TextBuffer(groups.distinct)
        words = texts.words()
        word_ids = np.insert(
            texts.spaced(words).dictionary_encode().indices.to_numpy() + 1,
            words.offsets[1:],
            0,
        )
        index = FMIndex(word_ids, depth=int(words.counts.max()))
        starts = (words.offsets[:-1] + np.arange(len(texts)))[groups.numbers]
        sizes = words.counts[groups.numbers]
        passage_limits = groups.numbers + groups.is_later

        # The match ending at a passage's last word often covers the whole passage, so no further queries are needed.
        suffix_lengths = index.matching_statistics(
            word_ids, starts + sizes - 1, passage_limits
        )
        n_unresolved = sizes - np.maximum(suffix_lengths, self.window_words)
        rows = np.arange(len(sizes)).repeat(n_unresolved)
        ends = concat_ranges(np.full(len(sizes), self.window_words), n_unresolved)
        lengths = index.matching_statistics(
            word_ids, starts[rows] + ends - 1, passage_limits[rows]
        )

        rows = np.append(rows, np.arange(len(sizes)))
        ends = np.append(ends, sizes)
        lengths = np.append(lengths, suffix_lengths)
        covers_window = lengths >= self.window_words
        return (
            rows[covers_window],
            (ends - lengths)[covers_window],
            lengths[covers_window],
        )


@dataclass(frozen=True)
class _Router:
    """Assigns partition keys to passages. Anchors in `hot` were found by sampling and skip the exact count."""

    cutter: _PassageProcessor
    hot: Broadcast

    def countable_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hot_anchors = HashIndex(self.hot.value)
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"])):
                anchors, doc_indices, _, _ = self.cutter.cut_texts(batch["text"][chunk])
                rows = pa.record_batch(
                    {"anchor": anchors, "key": batch["key"][chunk].take(doc_indices)}
                )
                yield rows.filter(~hot_anchors.contains(anchors))

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_anchors = HashIndex(self.hot.value)
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"])):
                yield from self._passages_of(
                    batch[chunk].sort_by(
                        [("doc_id", "ascending"), ("key", "ascending")]
                    ),
                    hot_anchors,
                )

    def _passages_of(
        self, docs: pa.RecordBatch, hot_anchors: HashIndex
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate passages to search, then the spans of their local duplicates with a null `passage`."""
        texts = TextBuffer(docs["text"])
        words = texts.words()
        spaced_words = texts.spaced(words)
        doc_indices = words.owners
        doc_keys = docs["key"].to_numpy()

        def build_batch(
            partition_keys: np.ndarray,
            passage_starts: np.ndarray,
            sizes: np.ndarray,
            passages: pa.Array,
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "route": partition_keys,
                    "doc_id": docs["doc_id"].take(doc_indices[passage_starts]),
                    "key": doc_keys[doc_indices[passage_starts]],
                    "start": (
                        passage_starts - words.offsets[doc_indices[passage_starts]]
                    ).astype(np.int32),
                    "n_words": sizes.astype(np.int32),
                    "passage": passages.cast(pa.binary()),
                }
            )

        partition_keys, passage_starts, sizes = self._routed(
            docs, words, NgramHasher(texts.hashes(words)), hot_anchors
        )
        is_duplicate = np.zeros(len(partition_keys), bool)
        for chunk in slice_by_size(sizes):
            passages = concat_segments(
                spaced_words.take(concat_ranges(passage_starts[chunk], sizes[chunk])),
                sizes_to_offsets(sizes[chunk]),
            )
            rows = build_batch(
                partition_keys[chunk], passage_starts[chunk], sizes[chunk], passages
            )
            groups = _Copies(rows)
            is_duplicate[chunk] = groups.is_later
            yield rows.take(groups.first_rows)
        starts, ends = _merged(
            passage_starts[is_duplicate],
            (passage_starts + sizes)[is_duplicate],
            doc_indices,
        )
        yield build_batch(
            doc_keys[doc_indices[starts]] + starts,
            starts,
            ends - starts,
            pa.nulls(len(starts)),
        )

    def _routed(
        self,
        docs: pa.RecordBatch,
        words: Spans,
        hasher: NgramHasher,
        hot_anchors: HashIndex,
    ) -> tuple[np.ndarray, ...]:
        """Return the partition key, start word and size of each shared-anchor passage and each hot-anchor window."""
        window_words = self.cutter.window_words
        anchors, _, passage_starts, window_counts = self.cutter.cut(words, hasher)

        def is_anchor_in(column: str) -> np.ndarray:
            return HashIndex(np.sort(unpack_list_array(docs[column])[0])).contains(
                anchors
            )

        is_hot = is_anchor_in("crowded") | hot_anchors.contains(anchors)
        use_anchor_key = is_anchor_in("shared") & ~is_hot
        hot_window_starts = concat_ranges(passage_starts[is_hot], window_counts[is_hot])
        return (
            np.append(
                anchors[use_anchor_key], hasher.hashes(hot_window_starts, window_words)
            ),
            np.append(passage_starts[use_anchor_key], hot_window_starts),
            np.append(
                window_counts[use_anchor_key] + window_words - 1,
                np.full(len(hot_window_starts), window_words),
            ),
        )


class _Copies:
    """Groups identical passages in corpus-ordered rows. `is_later` excludes rows with the first's key and start."""

    def __init__(self, rows: pa.RecordBatch):
        encoded = rows["passage"].dictionary_encode()
        doc_keys = rows["key"].to_numpy()
        starts = rows["start"].to_numpy()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.first_rows = np.flatnonzero(
            run_start_mask(np.maximum.accumulate(self.numbers))
        )
        first_occurrences = self.first_rows[self.numbers]
        self.is_later = (doc_keys != doc_keys[first_occurrences]) | (
            starts != starts[first_occurrences]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merged(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word intervals within each document."""
    is_covered = interval_mask(starts, ends, len(doc_indices))
    bounds = np.append(
        np.flatnonzero(run_start_mask(is_covered, doc_indices)), len(doc_indices)
    )
    return bounds[:-1][is_covered[bounds[:-1]]], bounds[1:][is_covered[bounds[:-1]]]


def _pack_intervals(
    doc_keys: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Pack each interval into an int64, with its start word in the high 32 bits and its length in the low 32."""
    return pa.record_batch(
        {"key": doc_keys, "interval": starts.astype(np.int64) << 32 | lengths}
    )


def _remove_intervals(batch: pa.StructArray) -> Columns:
    texts = TextBuffer(batch.field("text"))
    words = texts.words()
    doc_indices = words.owners
    intervals, offsets = unpack_list_array(batch.field("intervals"))
    starts = (intervals >> 32) + words.offsets[:-1].repeat(np.diff(offsets))
    starts, ends = _merged(starts, starts + (intervals & 0xFFFFFFFF), doc_indices)
    keep_mask = ~interval_mask(starts, ends, len(doc_indices))
    kept_offsets = sizes_to_offsets(keep_mask)[words.offsets]
    doc_starts = words.offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "kept_text": concat_segments(
            texts.spaced(words).filter(keep_mask), kept_offsets, trim=1
        ).view(pa.large_string()),
        "removed_spans": build_list_array(
            spans, np.searchsorted(starts, words.offsets)
        ),
    }
