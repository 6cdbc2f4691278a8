"""Test running aggregates and as-of joins against brute-force results, with and without key skew."""

import operator
import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.helpers import parse_ts, row_multiset, create_df, physical_plan, collect_rows
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.ordered import (
    Last,
    Max,
    Min,
    Sum,
    with_running_aggregates,
    with_row_number,
)
from tillhouse.operators.ranking import latest_per_key, top_per_group
from tillhouse.operators.slices import find_skewed_groups, range_slice_id

DDL = "key bigint, time timestamp_ntz, id bigint, value int"


def events(count, hot_share, instants=50, seed=0):
    """Generate events where key 0 and the null key each hold about `hot_share` of the rows. Most values are null."""
    rng = random.Random(seed)
    return [
        (
            (
                rng.choice([0, None])
                if rng.random() < 2 * hot_share
                else rng.randrange(1, 200)
            ),
            parse_ts("2022-01-01 00:00:00.000123")
            + timedelta(microseconds=rng.randrange(instants)),
            event_id,
            (
                rng.randrange(-50, 50)
                if rng.random() < 0.02 + 0.3 * (not hot_share)
                else None
            ),
        )
        for event_id in range(count)
    ]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("hot_share", [0, 1 / 3])
def test_running_aggregates_match_sequential_scan_per_group(
    spark, hot_share, descending
):
    rows = events(3000, hot_share)
    aggregates = {
        "total": Sum("value"),
        "most": Max("value"),
        "least": Min("value"),
        "last": Last("value"),
    }
    result_df = with_running_aggregates(
        create_df(spark, DDL, rows),
        ["key"],
        ["time", "id"],
        descending=descending,
        **aggregates
    )

    values_by_key, expected = {}, []
    for row in sorted(rows, key=lambda row: row[1:3], reverse=descending):
        values = values_by_key.setdefault(row[0], [])
        last = values[-1] if values else None
        expected.append(
            (
                *row,
                sum(values),
                max(values, default=None),
                min(values, default=None),
                last,
            )
        )
        if row[3] is not None:
            values.append(row[3])
    assert row_multiset(result_df) == Counter(expected)
    assert ("_slice" in physical_plan(result_df)) == bool(hot_share)


@pytest.mark.parametrize("instants", [1, 50])
def test_skewed_group_is_split_even_with_identical_timestamps(spark, instants):
    df = create_df(spark, DDL, events(9000, 1 / 3, instants))
    skewed_groups = find_skewed_groups(df, ["key"], ["time", "id"])
    max_slice_size = (
        df.groupBy("key", skewed_groups.slice)
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_slice_size < 9000 / 12


def test_range_slice_ids_follow_sort_order(spark):
    df = spark.range(5000).selectExpr("id", "id % 7 AS major")
    slice_ids = [
        row[0]
        for row in df.orderBy("major", "id")
        .select(range_slice_id(df, ["major", "id"], 10))
        .collect()
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 1000


def test_row_numbers_are_consecutive_and_computed_per_slice(spark):
    numbered_df = with_row_number(spark.range(5000), ["-id"], "number", start=2**40)
    assert sorted(collect_rows(numbered_df)) == [
        (row_id, 2**40 + 4999 - row_id) for row_id in range(5000)
    ]
    assert "Window [sum(1) windowspecdefinition(_slice" in physical_plan(numbered_df)


@pytest.mark.parametrize(
    ("comparison", "holds"),
    [("<", operator.lt), ("<=", operator.le), (">", operator.gt), (">=", operator.ge)],
)
def test_as_of_join_matches_range_join(spark, comparison, holds):
    probe_rows = [
        row[:2] for row in events(900, 1 / 3, instants=6, seed=1) if row[0] is not None
    ]
    event_rows = [
        (*row[:3], row[2] % 9)
        for row in events(900, 1 / 3, instants=6)
        if row[0] is not None
    ]
    result_df = join_as_of(
        create_df(spark, "key bigint, asked timestamp_ntz", probe_rows),
        create_df(spark, DDL, event_rows),
        "key",
        ("time", comparison, "asked"),
        total=Sum("value"),
        newest=Max("id"),
    )

    def compute_expected_row(key, as_of):
        matches = [row for row in event_rows if row[0] == key and holds(row[1], as_of)]
        return (
            key,
            as_of,
            sum(row[3] for row in matches),
            max((row[2] for row in matches), default=None),
        )

    assert row_multiset(result_df) == Counter(
        compute_expected_row(*probe) for probe in probe_rows
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_df(
        spark,
        "seq int, key int, value string",
        [(1, 1, "old"), (2, 1, None), (2, 1, None), (1, 2, "only")],
    )
    assert row_multiset(latest_per_key(df, ["key"], "seq")) == Counter(
        [(2, 1, None), (1, 2, "only")]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        "id DESC",
        2,
        "place",
    )
    assert sorted(collect_rows(top_df)) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in physical_plan(top_df).splitlines()
    )
