"""Test source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
from collections import Counter, defaultdict

import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, split_words
from tillhouse.llm.mixing import MAX_SLOPE, mix_sources, mixed_documents

DDL = "doc_id bigint, text string, source string"
# Document count and maximum words per document for each source, in code point order with null last.
SOURCE_SIZES = {
    "": (20, 30),
    "B": (900, 200),
    "a": (400, 40),
    "é": (700, 120),
    "🌿": (300, 400),
    None: (200, 90),
}


@pytest.fixture(scope="module")
def rows():
    gen = TextGenerator(6)
    texts = [
        ("w " * gen.randint(1, max_len), source)
        for source, (count, max_len) in SOURCE_SIZES.items()
        for _ in range(count)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*texts, *((text, "B") for text in EDGE_CASE_TEXTS)]
        )
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    by_source = defaultdict(list)
    for row in mix_sources(create_df(spark, DDL, rows)).collect():
        by_source[row.source].append(row)
    return by_source


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(rows, mix):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights, capped = dict(zip(SOURCE_SIZES, [5, 2, 1] * 2)), {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        over_cap = {
            name: 3 * n
            for name, n in sizes.items()
            if name not in capped and scale * weights[name] > 3 * n
        }
        if not over_cap:
            break
        capped |= over_cap
    assert capped
    for source, source_rows in mix.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(
            capped.get(source, scale * weights[source])
        )
        assert all(
            row.size == len(split_words(rows[row.doc_id][1])) for row in source_rows
        )


def test_rates_meet_targets_with_shared_exponential_tilt(mix):
    slopes = []
    for source_rows in mix.values():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        uncapped = sorted(
            {
                (row.size.bit_length(), row.rate)
                for row in source_rows
                if row.size and row.rate < 3
            }
        )
        slopes += [
            math.log(rate / uncapped[0][1]) / (length - uncapped[0][0])
            for length, rate in uncapped[1:]
        ]
    assert slopes == pytest.approx([slopes[0]] * len(slopes), abs=1e-6)
    assert 0 < slopes[0] <= MAX_SLOPE + 1e-9


def test_tilt_preserves_mean_length_better_than_flat_rates(spark):
    texts = [
        ("w " * size, source)
        for source, max_len in (("short", 180), ("long", 240))
        for size in range(max_len)
    ]
    docs = create_df(spark, DDL, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    mixed_rows = mix_sources(docs, {"short": 2, "long": 1}).collect()

    def mean_length(rate_fn):
        weights = [
            (row.size * rate_fn(row), row.size.bit_length()) for row in mixed_rows
        ]
        return sum(weight * length for weight, length in weights) / sum(
            weight for weight, _ in weights
        )

    corpus_mean = mean_length(lambda row: 1)
    flat_mean = mean_length(lambda row: row.target / row.source_size)
    assert (
        abs(mean_length(lambda row: row.rate) - corpus_mean)
        < abs(flat_mean - corpus_mean) / 100
    )


def test_copy_counts_round_rates_and_meet_targets_within_tolerance(mix):
    for source_rows in mix.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )
        for row in source_rows:
            assert row.taken == row.copies * row.size
            assert row.copies in (
                {math.floor(row.rate), math.ceil(row.rate)} if row.size else {0}
            )
            assert row.copies <= 3


def test_output_matches_copy_counts_regardless_of_order_and_partitioning(
    spark, rows, mix, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.frames.MAX_BROADCAST_BYTES", -1)
    expected = Counter(
        {
            rows[row.doc_id]: row.copies
            for source_rows in mix.values()
            for row in source_rows
        }
    )
    assert (
        row_multiset(mixed_documents(create_df(spark, DDL, rows[::-1]).repartition(5)))
        == +expected
    )


def test_excludes_unweighted_sources_and_caps_targets_when_budget_exceeds_capacity(
    spark,
):
    docs = create_df(
        spark,
        DDL,
        [(1, "a b", "web"), (2, "a b c", None), (3, "a", "spam"), (4, "", "empty")],
    )
    mixed = mix_sources(docs, {"web": 1, None: 9, "empty": 5}, budget=10, max_copies=2)
    assert sorted((row.doc_id, row.target, row.copies) for row in mixed.collect()) == [
        (1, 4, 2),
        (2, 6, 2),
        (3, 0, 0),
        (4, 0, 0),
    ]
