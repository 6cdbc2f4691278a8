"""Join and partitioning optimisations for cases that adaptive query execution (AQE) misses."""

from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from tillhouse.session import shuffle_partitions

MAX_KEY_RANGES = 32
_KEY_BUCKET_BITS = 16
_MAX_KEY_BUCKETS = 20_000


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `key` where the left side may be skewed.

    AQE splits a skewed join only if no other operator shares its shuffles. It leaves the hot key in one
    task when either side is already grouped by the key, or when the next operator groups by it.
    Joining on null-safe equality gives the join a partitioning that no other operator can reuse. Null keys
    still match nothing.
    """
    non_null_right = right.filter(f"{key} IS NOT NULL").withColumnRenamed(
        key, "_right_key"
    )
    return left.join(non_null_right, expr(f"{key} <=> _right_key"), how).drop(
        "_right_key"
    )


def filter_by_keys(table: DataFrame, increment: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of a large table whose keys appear in a small increment.

    A left or anti join cannot broadcast its left side, so joining the increment directly shuffles the whole
    table. This semi join broadcasts the increment if Spark finds it small enough, so the table is only scanned.
    """
    return table.join(increment.select(*keys).distinct(), list(keys), "semi").select(
        *table.columns
    )


def key_range_predicates(increment: DataFrame, *keys: str) -> dict[str, str]:
    """For each bigint key, build a SQL predicate of a few ranges that covers all its values in the increment.

    Predicate pushdown skips the files and row groups between the ranges. Values are bucketed first, and only a
    bounded number of buckets is collected; if that limit is reached, all keys are left unfiltered.
    """
    stack_args = ", ".join(f"'{key}', {key}" for key in keys)
    values = increment.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (name, value)"
    ).filter("value IS NOT NULL")
    buckets = values.groupBy("name", shiftright("value", _KEY_BUCKET_BITS)).agg(
        F.min("value"), F.max("value")
    )
    bucket_rows = buckets.take(_MAX_KEY_BUCKETS)
    if len(bucket_rows) == _MAX_KEY_BUCKETS:
        return dict.fromkeys(keys, "true")
    ranges = defaultdict(list)
    for name, _, low, high in sorted(bucket_rows):
        ranges[name].append((low, high))
    return {
        key: _build_range_predicate(key, ranges[key]) if ranges[key] else "false"
        for key in keys
    }


def _build_range_predicate(key: str, ranges: list[tuple[int, int]]) -> str:
    """Build a predicate from sorted ranges, merging them across all but the widest gaps."""
    by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(by_gap[: MAX_KEY_RANGES - 1]), len(ranges)]
    return " OR ".join(
        f"{key} BETWEEN {ranges[i][0]}L AND {ranges[j - 1][1]}L"
        for i, j in pairwise(splits)
    )


def lookup_by_key(table: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Like `filter_by_keys`, but read only the relevant ranges of a table sorted by the bigint `key`."""
    return filter_by_keys(
        table.filter(key_range_predicates(increment, key)[key]), increment, key
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed number of partitions ahead of a fan-out.

    Spark sizes tasks by input bytes, so a small input would otherwise be exploded in a single task.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
