"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    split_words,
)
from tillhouse.llm import near_dedup
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.prefix_tree import find_similar_pairs
from tillhouse.llm.queries import near_duplicate_report
from tillhouse.llm.texts import sizes_to_offsets


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(texts, width=5, percent=80):
    """Return the id, shingle count, group id and link count of each document."""
    words_by_id = {
        doc_id: [word.encode().lower() for word in split_words(text)]
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
        for doc_id, words in words_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    links = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if is_similar(shingles[left], shingles[right], percent):
            links[left], links[right], merged = (
                links[left] + 1,
                links[right] + 1,
                groups[left] | groups[right],
            )
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), links[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters, a transitive chain, pairs around the threshold, and exact duplicates."""
    gen = TextGenerator(4)
    base_words = gen.words(150)
    chain_words = gen.words(300)
    footer = gen.words(40)
    boundary_words = gen.words(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(gen.edited(base_words, gen.randrange(9))) for _ in range(200)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join([*gen.words(gen.randrange(12)), *footer]) for _ in range(80)),
        *(" ".join(boundary_words[:length]) for length in (14, 12, 9)),
        *["Short and sweet"] * 60,
        "SHORT  AND\nSWEET",
        "é",
        "É",
        *(gen.prose() for _ in range(30)),
    ]
    return dict(zip(gen.sample(range(-1000, 1000), len(texts)), texts))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    sets=st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    n_stored=st.integers(0, 14),
    foreign=st.sets(st.integers(0, 9), max_size=3),
    percent=st.sampled_from([30, 50, 80, 100]),
)
def test_prefix_tree_finds_similar_pairs_whose_first_shared_token_is_owned(
    sets, n_stored, foreign, percent
):
    # Expand each element to 20 tokens so that the bitsets span multiple machine words.
    expanded = [
        sorted(20 * member + offset for member in members for offset in range(20))
        for members in sets
    ]
    owned = np.array([token for token in range(200) if token // 20 not in foreign])
    is_stored = np.arange(len(sets)) < n_stored
    pairs = find_similar_pairs(
        np.concatenate(expanded),
        sizes_to_offsets([len(tokens) for tokens in expanded]),
        is_stored,
        owned,
        percent,
    )
    assert sorted(map(sorted, pairs.T.tolist())) == [
        [left, right]
        for left, right in combinations(range(len(sets)), 2)
        if (is_stored.all() or is_stored[left] != is_stored[right])
        and is_similar(sets[left], sets[right], percent)
        and min(sets[left] & sets[right]) not in foreign
    ]


@pytest.mark.parametrize(
    "part_weight", [near_dedup.PART_WEIGHT, 6 * near_dedup.TEXT_WEIGHT]
)
def test_groups_match_brute_force_regardless_of_block_partitioning(
    spark, texts, monkeypatch, part_weight
):
    monkeypatch.setattr(near_dedup, "PART_WEIGHT", part_weight)
    assert sorted(
        collect_rows(near_duplicate_groups(create_documents_df(spark, texts)))
    ) == [row[:3] for row in brute_force_groups(texts)]


@pytest.mark.parametrize("width, percent, share", [(5, 80, 0.0), (2, 60, 0.5)])
def test_counts_each_link_once_regardless_of_shingle_order(
    spark, texts, monkeypatch, width, percent, share
):
    monkeypatch.setattr(near_dedup, "PART_WEIGHT", 30 * near_dedup.TEXT_WEIGHT)
    monkeypatch.setattr(near_dedup, "SAMPLE_SHARE", share)
    result = near_duplicate_groups(
        create_documents_df(spark, texts),
        shingle_words=width,
        percent=percent,
        count_links=True,
    )
    assert sorted(collect_rows(result)) == brute_force_groups(texts, width, percent)


def test_report_counts_links_within_each_group(spark, texts, tmp_path):
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        collect_rows(near_duplicate_report(spark, str(tmp_path)))
    ) == brute_force_groups(texts)


def test_keeps_lowest_id_per_group(spark, texts, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.frames.MAX_BROADCAST_BYTES", -1)
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, group_id, _ in brute_force_groups(texts)
        if doc_id == group_id
    ]
    assert (
        sorted(collect_rows(drop_near_duplicates(create_documents_df(spark, texts))))
        == expected
    )
