"""Running aggregates, lags and row numbers that stay parallel under data skew.

A standard window sends an entire group to one task. Here, skewed groups are split into ordered slices. The
window runs within each slice, and one aggregate row per slice propagates the result to later slices.
If no group is skewed, the plan is a standard window.

The input is counted and sampled eagerly when the operator is called, then read again when the result is used.
Pass a scan, or materialize inputs that are expensive to compute.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions import exprs
from tillhouse.operators.slices import SkewedGroups, find_skewed_groups


@dataclass(frozen=True)
class MergeableAggregate(ABC):
    """An aggregate of a SQL expression that can be computed by merging ordered partial aggregates."""

    value: str

    @abstractmethod
    def over(self, value: str, window: str) -> str:
        """Return SQL for the aggregate over a window frame."""

    @abstractmethod
    def of_slice(self, sort_key: str, descending: bool) -> str:
        """Return SQL that aggregates an entire slice, whose rows may arrive in any order."""

    @abstractmethod
    def combined(self, earlier: str, later: str) -> str:
        """Return SQL that merges two adjacent partial aggregates; `earlier` is null if nothing precedes `later`."""


class Sum(MergeableAggregate):
    """The sum of the values, or 0 if there are none."""

    def over(self, value: str, window: str) -> str:
        return f"coalesce(sum({value}) OVER {window}, 0)"

    def of_slice(self, sort_key: str, descending: bool) -> str:
        return f"sum({self.value})"

    def combined(self, earlier: str, later: str) -> str:
        return f"coalesce({earlier}, 0) + {later}"


class Max(MergeableAggregate):
    """The maximum value, or null if there is none."""

    def over(self, value: str, window: str) -> str:
        return f"max({value}) OVER {window}"

    def of_slice(self, sort_key: str, descending: bool) -> str:
        return f"max({self.value})"

    def combined(self, earlier: str, later: str) -> str:
        return f"greatest({earlier}, {later})"


class Min(MergeableAggregate):
    """The minimum value, or null if there is none."""

    def over(self, value: str, window: str) -> str:
        return f"min({value}) OVER {window}"

    def of_slice(self, sort_key: str, descending: bool) -> str:
        return f"min({self.value})"

    def combined(self, earlier: str, later: str) -> str:
        return f"least({earlier}, {later})"


class Last(MergeableAggregate):
    """The last non-null value, or null if there is none."""

    def over(self, value: str, window: str) -> str:
        return f"last({value}, true) OVER {window}"

    def of_slice(self, sort_key: str, descending: bool) -> str:
        agg_func = "min_by" if descending else "max_by"
        return f"{agg_func}({self.value}, if(({self.value}) IS NULL, NULL, {sort_key}))"

    def combined(self, earlier: str, later: str) -> str:
        return f"coalesce({later}, {earlier})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows in the group, excluding the current row.

    `order_by` lists SQL expressions that should order each group without ties. If `keys` is empty, the
    whole table is one group.
    """
    skewed = find_skewed_groups(df, keys, order_by)
    if skewed is None:
        return _with_window_aggregates(df, keys, order_by, descending, aggregates)

    sliced = df.withColumn("_slice", skewed.slice)
    local_aggs = _with_window_aggregates(
        sliced, [*keys, "_slice"], order_by, descending, aggregates
    )
    prefix_aggs = _slice_prefix_aggregates(
        sliced, skewed, keys, order_by, descending, aggregates
    )
    join_condition = " AND ".join(
        f"{column} <=> _carried_{column}" for column in [*keys, "_slice"]
    )
    # Safe to broadcast: there is one row per slice, and the slice count is bounded by the sample size.
    return local_aggs.join(
        broadcast(prefix_aggs), expr(join_condition), "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{agg.combined(f'_carried_{name}', name)} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a bigint column that numbers all rows consecutively from `start` in the given order."""
    counted = with_running_aggregates(df, [], order_by, **{output_col: Sum("1")})
    return counted.withColumn(output_col, expr(f"{output_col} + {start:d}L"))


def _preceding_window_sql(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> str:
    partitioning = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ordering = ", ".join(
        f"{column} {'DESC' if descending else 'ASC'}" for column in order_by
    )
    return f"({partitioning} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    window = _preceding_window_sql(keys, order_by, descending)
    return df.selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, window)} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def _slice_prefix_aggregates(
    sliced: DataFrame,
    skewed: SkewedGroups,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    """Compute the aggregates over all preceding slices for each slice of a skewed group."""
    sort_key = f"struct({', '.join(order_by)})"
    slice_aggs = [
        f"{agg.of_slice(sort_key, descending)} AS {name}"
        for name, agg in aggregates.items()
    ]
    window = _preceding_window_sql(keys, ["_slice"], descending)
    return (
        sliced.filter(skewed.member)
        .groupBy(*keys, "_slice")
        .agg(*exprs(*slice_aggs))
        .selectExpr(
            *(f"{column} AS _carried_{column}" for column in [*keys, "_slice"]),
            *(
                f"{agg.over(name, window)} AS _carried_{name}"
                for name, agg in aggregates.items()
            ),
        )
    )
