"""Range-partition ordered rows into roughly equal slices, using boundaries from a bounded sample.

The boundaries are embedded in the plan as literals, so a row's slice depends only on its values and is
stable across query branches and retries. Sampling affects only load balance, never results.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
)

from tillhouse.session import shuffle_partitions

MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20
# A group is skewed if it would fill an entire shuffle partition, which holds this many slices.
SLICES_PER_PARTITION = 4

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SkewedGroups(NamedTuple):
    """`member` flags rows in skewed groups. `slice` is non-decreasing in sort order within them, and 0 elsewhere."""

    member: Column
    slice: Column


def range_slice_id(df: DataFrame, order_by: Sequence[str], num_slices: int) -> Column:
    """Return a slice ID, non-decreasing in `order_by`, that splits the rows into about `num_slices` equal ranges."""
    sort_key = _sort_key("0", order_by)
    boundaries = _sample_boundaries(df, sort_key, num_slices) if num_slices > 1 else []
    return _count_boundaries_below(df, sort_key, boundaries)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewedGroups | None:
    """Find and slice groups with more than one task's share of the rows. Return None if there are none."""
    group_expr = f"xxhash64({', '.join(keys)})" if keys else "0"
    sort_key = _sort_key(group_expr, order_by)
    boundaries = _sample_boundaries(
        df, sort_key, SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    slice_counts = Counter(boundary.group for boundary in boundaries)
    skewed = {
        group_hash
        for group_hash, count in slice_counts.items()
        if count >= SLICES_PER_PARTITION
    }
    if not skewed:
        return None
    is_skewed = expr(f"{group_expr} IN ({', '.join(map(str, sorted(skewed)))})")
    slice_id = _count_boundaries_below(
        df, sort_key, [boundary for boundary in boundaries if boundary.group in skewed]
    )
    return SkewedGroups(is_skewed, when(is_skewed, slice_id).otherwise(0))


def _sort_key(group_expr: str, order_by: Sequence[str]) -> Column:
    fields = [
        f"{group_expr} AS group",
        *(f"{column} AS order_{i}" for i, column in enumerate(order_by)),
    ]
    return expr(f"struct({', '.join(fields)})")


def _sample_boundaries(df: DataFrame, sort_key: Column, num_slices: int) -> list[Row]:
    """Sample about `num_slices` evenly spaced boundaries in ascending order, each as its group and JSON text."""
    fraction = SAMPLES_PER_SLICE * min(num_slices, MAX_SLICES) / max(df.count(), 1)
    # Sample first: the sort key may be expensive to compute, and Spark does not move projections past a sample.
    sample = df.sample(fraction=min(fraction, 1.0), seed=0).select(
        sort_key.alias("point")
    )
    boundaries_expr = f"filter(sort_array(collect_list(point)), (cut, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    boundaries = sample.selectExpr(f"{boundaries_expr} AS cuts").selectExpr(
        "explode(cuts) AS cut"
    )
    return boundaries.select(
        "cut.group", to_json("cut", _JSON_TIMESTAMP_OPTIONS).alias("text")
    ).collect()


def _count_boundaries_below(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Row]
) -> Column:
    """Count the boundaries below each row's sort key using binary search."""
    bounds_json = f"[{','.join(boundary.text for boundary in boundaries)}]"
    bounds = from_json(
        lit(bounds_json),
        df.select(array(sort_key)).schema[0].dataType,
        _JSON_TIMESTAMP_OPTIONS,
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(len(boundaries).bit_length(), 1)))
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            expr(f"array({strides})"),
            lit(0),
            lambda acc, stride: acc
            + when(get(bounds, acc + stride - 1) < target, stride).otherwise(0),
        )

    # Pass the sort key as a lambda argument so it is evaluated once per row rather than once per search step.
    return transform(array(sort_key), binary_search)[0]
