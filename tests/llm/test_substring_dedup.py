"""Test the FM-index and substring deduplication against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    split_words,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.fm_index import FMIndex, WaveletTree
from tillhouse.llm.substring_dedup import remove_repeated_passages

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=6
)


def reference_kept_words(texts, window):
    seen, kept_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


def test_wavelet_rank_counts_occurrences_before_position():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 37, 640)
    query_symbols = rng.integers(0, 37, 641)
    positions = np.arange(641)
    expected = [
        np.count_nonzero(symbols[:position] == symbol)
        for symbol, position in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 37).rank(query_symbols, positions).tolist() == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(indexed=PASSAGES, streamed=PASSAGES, before=st.integers(0, 7))
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    indexed, streamed, before
):
    indexed = [*indexed, [3]]
    text, stream = (
        np.array([symbol for part in parts for symbol in (*part, 0)])
        for parts in (indexed, streamed)
    )

    def longest_match_length(end):
        patterns = (
            bytes(stream[end + 1 - length : end + 1].tolist())
            for length in range(min(end + 1, 8) + 1)
        )
        return max(
            (
                len(part)
                for part in patterns
                for passage in indexed[:before]
                if part in bytes(passage)
            ),
            default=0,
        )

    ends = np.arange(len(stream))
    actual = FMIndex(text, depth=8).matching_statistics(
        stream, ends, np.full(len(ends), before)
    )
    assert actual.tolist() == [longest_match_length(end) for end in ends]


@pytest.mark.parametrize(
    "window, crowded_above", [(20, 512), (20, 3), (5, 512), (1, 512)]
)
def test_removed_words_match_brute_force(spark, monkeypatch, window, crowded_above):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_COUNT", crowded_above)
    gen = TextGenerator(window)
    passage = gen.words(60)
    base_words = gen.words(300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join([*gen.words(gen.randrange(30)), *passage[offset:], *gen.words(9)])
            for offset in range(60)
        ),
        *("\n ".join(gen.edited(base_words, n_edits)) for n_edits in range(12)),
        *(" ".join(gen.words(400, vocabulary=2)) for _ in range(12)),
        *[" ".join(base_words[:45])] * 200,
        *(gen.prose() for _ in range(20)),
    ]
    texts = dict(zip(gen.sample(range(-500, 500), len(texts)), texts))
    result = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window)
    )
    expected = reference_kept_words(texts, window)
    assert {doc_id: row.kept_text for doc_id, row in result.items()} == {
        n: " ".join(words) for n, words in expected.items()
    }
    for doc_id, row in result.items():
        assert (
            row.n_words
            == len(split_words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed


def test_route_spanning_multiple_shards_matches_earlier_passages():
    passages = [b"a b c ", b"x y z ", b"q a b c ", b"a b c ", b"c b a "]
    batches = [
        pa.record_batch(
            {
                "route": [7],
                "doc_id": [key],
                "key": [key],
                "start": [10],
                "n_words": [0],
                "passage": [text],
            }
        )
        for key, text in enumerate(passages)
    ]
    actual = pa.Table.from_batches(
        substring_dedup._PassageProcessor(3, 1).search_shards(iter(batches))
    )
    assert actual.to_pydict() == {
        "key": [2, 3],
        "interval": [11 << 32 | 3, 10 << 32 | 3],
    }


def test_duplicate_rows_do_not_self_match_and_null_ids_sort_last(spark):
    text = " ".join(TextGenerator(0).words(30))
    df = create_df(
        spark,
        "doc_id bigint, text string",
        [(None, text), (5, text), (5, text), (6, text)],
    ).repartition(4)
    removed_counts = collect_rows(
        remove_repeated_passages(df).select("doc_id", "n_removed").orderBy("doc_id")
    )
    assert removed_counts == [(None, 30), (5, 0), (5, 0), (6, 30)]
