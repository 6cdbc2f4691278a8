"""Test data skew handling: hot keys must be split across multiple tasks."""

import pytest

from tests.helpers import create_df, physical_plan, collect_rows
from tillhouse.operators.balance import key_range_predicates, lookup_by_key, skew_join
from tillhouse.sources.scratch import materialize

# Simulate tables too large to broadcast with a few thousand rows, without forcing skew join optimization.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(large):
    facts_df = large.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    counts_df = facts_df.groupBy("key").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("key").max("value", "count")
        for joined_df in (
            facts_df.join(counts_df, "key"),
            skew_join(facts_df, counts_df, "key"),
        )
    )
    assert sorted(collect_rows(skew_join_df)) == sorted(collect_rows(baseline_df))
    assert (
        "skew=true" in physical_plan(baseline_df),
        "skew=true" in physical_plan(skew_join_df),
    ) == (False, True)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_handles_null_keys_like_standard_join(spark, how):
    left = create_df(spark, "key int, a int", [(None, 1), (0, 2), (1, 3), (2, 4)])
    right = create_df(spark, "key int, b int", [(None, 5), (1, 6), (1, 7)])
    assert set(collect_rows(skew_join(left, right, "key", how))) == set(
        collect_rows(left.join(right, "key", how))
    )


def test_lookup_pushes_down_key_range_predicates(spark):
    increment_df = create_df(spark, "id bigint", [(5,), (9,), (None,), (2**40,)])
    matched_df = lookup_by_key(materialize(spark.range(100)), increment_df, "id")
    assert sorted(collect_rows(matched_df)) == [(5,), (9,)]
    assert "GreaterThanOrEqual(id,5),LessThanOrEqual(id,9)" in physical_plan(matched_df)


def test_sparse_keys_are_covered_by_bounded_number_of_ranges(spark):
    increment_df = spark.range(1000).selectExpr(
        "xxhash64(id) AS id", "bigint(NULL) AS other"
    )
    predicates = key_range_predicates(increment_df, "id", "other")
    assert (predicates["id"].count("BETWEEN"), predicates["other"]) == (32, "false")
    assert increment_df.filter(predicates["id"]).count() == 1000
