"""Mix sources to target weights using entropy balancing. Runs entirely in the JVM.

A document's sampling rate is its expected number of copies in the mix. The rates minimize relative entropy
(KL divergence) to the original corpus, subject to meeting each source's target word count and preserving the
balance of long and short documents. The solution is an exponential tilt,

    rate = min(max_copies, exp(source tilt + slope * document length class)),

whose parameters minimize the convex dual and are found with Newton's method. The tilts stay in a DataFrame with
one row per source. The Hessian is diagonal except for the slope, so each step collects only a few sums.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    get,
    lit,
    replace,
    shiftrightunsigned,
    size,
    split,
    when,
    xxhash64,
)

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    WHITESPACE,
    broadcast_if_small,
    columns_except,
    pack_columns,
    text_or_empty,
)
from tillhouse.operators.ordered import Sum, with_running_aggregates, with_row_number
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

Weights = Sequence[float] | Mapping[str | None, float]

RESULT_COLUMNS = ("size", "source_size", "target", "taken", "rate", "copies")
DEFAULT_WEIGHTS = (5, 2, 1)

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 60
# Source targets take priority over length balance, which is enforced only up to this slope. At the limit,
# a document twice as long is 1.3 times as likely to be sampled.
MAX_SLOPE = 0.25
_SLOPE_RIDGE = 0.001
# The dual has zero curvature for capped rates. Assigning them a small curvature keeps each Newton step finite.
_CAPPED_CURVATURE = 0.01


@dataclass(frozen=True)
class MixPlan:
    """Sampling parameters: one row per source with its target, tilt and rounding cutoff, plus a shared slope."""

    sources: DataFrame
    slope: float
    max_copies: int

    def rates(self, stats_df: DataFrame) -> DataFrame:
        """Add each row's source parameters, sampling `rate` and `priority` (lowest is rounded up first)."""
        plan_df = self.sources.withColumnRenamed("source", "planned_source")
        rate_sql = (
            f"least({self.max_copies}D, exp(tilt + {self.slope!r}D * length_class))"
        )
        return (
            stats_df.join(plan_df, expr("source <=> planned_source"))
            .withColumn("rate", expr(f"round(coalesce(fixed_rate, {rate_sql}), 12)"))
            .withColumn(
                "priority",
                expr("try_divide(draw * (1 - rate % 1), (1 - draw) * (rate % 1))"),
            )
        )

    def copies(self, stats_df: DataFrame) -> DataFrame:
        """Add each row's integer number of `copies` and their total word count, `taken`."""
        round_up_sql = (
            "coalesce(priority <= cutoff, false) OR coalesce(priority = filler, false)"
        )
        copies = expr(f"if(size = 0, 0, int(floor(rate)) + int({round_up_sql}))")
        return (
            self.rates(stats_df)
            .withColumn("copies", copies)
            .withColumn("taken", expr("copies * size"))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document, without `text`, with its number of copies in the mix.

    A total of `budget` times the corpus word count is allocated to the sources by weight. `weights` is either a
    mapping from `source` to weight (0 if missing) or a sequence cycled over the sources in code point order,
    nulls last. Targets are capped at `max_copies` times the source size, and the excess is redistributed.

    Adds `size` (in words), `source_size`, the source's `target`, `rate`, `copies` and `taken` (total words across
    copies). Each source ends up within half a document of its target, and results are deterministic. Null is
    treated as a regular source. Documents with no words are never sampled. Duplicate rows each count, but are
    rounded together as one document. Other input columns are preserved unless an output column has the same
    name. Empty input returns an empty DataFrame.
    """
    stats_df = materialize(
        _with_sampling_stats(
            docs, columns_except(docs, ["text", *RESULT_COLUMNS]), seed
        )
    )
    return (
        _build_mix_plan(stats_df, weights, budget, max_copies)
        .copies(stats_df)
        .select("row.*", *RESULT_COLUMNS)
    )


def mixed_documents(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the resampled corpus: each row unchanged, once per copy assigned by `mix_sources`."""
    stats_df = _with_sampling_stats(docs, docs.columns, seed)
    plan = _build_mix_plan(
        materialize(stats_df.drop("row")), weights, budget, max_copies
    )
    return (
        plan.copies(stats_df)
        .select("row", expr("explode(array_repeat(0, copies))"))
        .select("row.*")
    )


def word_count() -> Column:
    """Count the whitespace-separated words in the `text` column."""
    normalized_text = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        WHITESPACE[1:],
        text_or_empty(),
    )
    return size(array_remove(split(normalized_text, " "), "")).cast("bigint")


def _with_sampling_stats(
    docs: DataFrame, passthrough_cols: Sequence[str], seed: int
) -> DataFrame:
    """Compute each row's size, length class and a uniform `draw` in (0, 1) that depends only on the row and seed."""
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    stats_df = docs.select(
        pack_columns(passthrough_cols),
        "source",
        word_count().alias("size"),
        draw.alias("draw"),
    )
    return stats_df.selectExpr("*", "length(bin(size)) AS length_class")


def _build_mix_plan(
    stats_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> MixPlan:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "a mix needs weights and a budget of at least 0, and max_copies of at least 1"
        )
    histogram_df = stats_df.groupBy("source", "length_class").agg(
        F.sum("size").alias("words")
    )
    # The collected list stays small: each source has at most one cell per power-of-two document size bucket.
    source_aggs = exprs(
        "sum(words) AS source_size",
        "sort_array(collect_list(struct(length_class, words))) AS cells",
    )
    sources_df = _with_weights(
        materialize(histogram_df.groupBy("source").agg(*source_aggs)), weights
    )
    tilts_df, slope = _solve_dual(
        _with_targets(sources_df, budget, max_copies), max_copies
    )
    tilts_df = tilts_df.select("source", "source_size", "target", "fixed_rate", "tilt")

    def make_plan(df: DataFrame) -> MixPlan:
        return MixPlan(
            broadcast_if_small(df, "100 + coalesce(octet_length(source), 0)"),
            slope,
            max_copies,
        )

    cutoffs_df = _rounding_cutoffs(make_plan(tilts_df).rates(stats_df))
    plan_df = tilts_df.join(cutoffs_df, expr("source <=> rounded_source"), "left").drop(
        "rounded_source"
    )
    return make_plan(materialize(plan_df))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_df = with_row_number(
        sources_df, ["source IS NULL", "source"], "rank", start=0
    )
    weight_array = lit([float(weight) for weight in weights])
    return materialize(
        ranked_df.withColumn(
            "weight", get(weight_array, (col("rank") % len(weights)).cast("int"))
        )
    )


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Assign targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    capacity_sql = f"{max_copies}D * source_size"
    level = 0.0
    while True:
        is_capped_sql = f"{capacity_sql} <= {level!r}D * weight"
        remaining_budget_sql = f"{float(budget)!r}D * sum(source_size) - sum(if({is_capped_sql}, {capacity_sql}, 0))"
        (next_level,) = sources_df.selectExpr(
            f"try_divide({remaining_budget_sql}, sum(if({is_capped_sql}, 0, weight)))"
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    targets_df = sources_df.selectExpr(
        "*", f"least({capacity_sql}, {level!r}D * weight) AS target"
    )
    fixed_rate_sql = f"CASE WHEN target = 0 THEN 0D WHEN target = {capacity_sql} THEN {max_copies}D END"
    return targets_df.selectExpr("*", f"{fixed_rate_sql} AS fixed_rate")


def _sum_over_cells_sql(term_sql: str) -> str:
    return f"aggregate(cells, 0D, (total, cell) -> total + cell.words * {term_sql})"


def _solve_dual(sources_df: DataFrame, max_copies: int) -> tuple[DataFrame, float]:
    """Solve for each source's `tilt` and the shared slope. Capped or excluded sources keep their `fixed_rate`."""
    mean_length_class, total_target = sources_df.selectExpr(
        f"coalesce(try_divide(sum({_sum_over_cells_sql('cell.length_class')}), sum(source_size)), 0D)",
        "coalesce(round(sum(target)), 0D)",
    ).first()
    ridge_penalty = _SLOPE_RIDGE * max(total_target, 1.0)
    state_df = sources_df.selectExpr(
        "*", "if(fixed_rate IS NULL, ln(target / source_size), 0D) AS tilt"
    )
    slope, solution_df = 0.0, None
    for step in range(MAX_NEWTON_STEPS):
        solution_df = materialize(
            _with_derivatives(state_df, slope, mean_length_class, max_copies),
            replacing=solution_df,
        )
        # Decimal sums are independent of row order, which keeps the steps deterministic across runs.
        gradient, curvature, max_relative_error = solution_df.selectExpr(
            "coalesce(double(sum(CAST(imbalance - gap * lean AS decimal(38,9)))), 0D)",
            "coalesce(double(sum(CAST(moment_2 - moment_1 * lean AS decimal(38,9)))), 0D)",
            "coalesce(max(abs(try_divide(gap, target))), 0D)",
        ).first()
        # A shrinking trust region prevents oscillation around the non-smooth points that the cap adds to the dual.
        trust_radius = 0.9**step
        newton_delta = -(gradient + ridge_penalty * slope) / (curvature + ridge_penalty)
        slope_delta = (
            _clamp(slope + _clamp(newton_delta, trust_radius / 4), MAX_SLOPE) - slope
        )
        if max(max_relative_error, abs(slope_delta)) <= TOLERANCE:
            break
        tilt_delta_sql = (
            f"coalesce(-try_divide(gap, moment_0), 0D) - lean * {slope_delta!r}D"
        )
        state_df = solution_df.withColumn(
            "tilt",
            expr(
                f"tilt + least({trust_radius!r}D, greatest(-{trust_radius!r}D, {tilt_delta_sql}))"
            ),
        )
        slope += slope_delta
    else:
        log.warning(
            "rates miss a target by %.2f%%, which rounding has to make up",
            100 * max_relative_error,
        )
    return (
        solution_df.withColumn("tilt", col("tilt") - slope * mean_length_class),
        slope,
    )


def _clamp(value: float, bound: float) -> float:
    return min(bound, max(-bound, value))


def _with_derivatives(
    state_df: DataFrame, slope: float, mean_length_class: float, max_copies: int
) -> DataFrame:
    """Add each source's contribution to the dual's gradient (`gap`, `imbalance`) and Hessian (the moments)."""
    centered_length_sql = f"(cell.length_class - {mean_length_class!r}D)"
    uncapped_rate_sql = f"exp(tilt + {slope!r}D * {centered_length_sql})"
    rate_sql = f"coalesce(fixed_rate, least({max_copies}D, {uncapped_rate_sql}))"
    curvature_sql = f"if(fixed_rate IS NULL, if({uncapped_rate_sql} < {max_copies}, {uncapped_rate_sql}, {_CAPPED_CURVATURE}D), 0D)"
    return state_df.selectExpr(
        "source",
        "source_size",
        "cells",
        "target",
        "fixed_rate",
        "tilt",
        f"{_sum_over_cells_sql(rate_sql)} - target AS gap",
        f"{_sum_over_cells_sql(f'{rate_sql} * {centered_length_sql}')} AS imbalance",
        *(
            f"{_sum_over_cells_sql(f'{curvature_sql} * pow({centered_length_sql}, {power})')} AS moment_{power}"
            for power in range(3)
        ),
    ).selectExpr("*", "coalesce(try_divide(moment_1, moment_0), 0D) AS lean")


def _rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute Pareto order sampling cutoffs: round rates up in priority order while within the source's target.

    `cutoff` is the last priority that fits. `filler` is the priority of the remaining document that best fills
    the shortfall, if including it brings the source closer to its target.
    """
    group_keys = ["source", "target"]
    size_aggs = exprs("sum(size) AS size", "sum(floor(rate) * size) AS certain")
    sampling_units_df = materialize(
        rates_df.filter("size > 0").groupBy(*group_keys, "priority").agg(*size_aggs)
    )
    remaining_budget_df = (
        sampling_units_df.groupBy(*group_keys)
        .agg(expr("target - sum(certain) AS room"))
        .selectExpr("source AS own", "room")
    )
    candidates_df = with_running_aggregates(
        sampling_units_df.filter("priority IS NOT NULL"),
        ["source"],
        ["priority"],
        ahead=Sum("size"),
    )
    candidates_df = materialize(
        candidates_df.join(remaining_budget_df, expr("source <=> own")).selectExpr(
            "*", "ahead + size <= room AS fits"
        )
    )
    cutoffs_df = candidates_df.groupBy(col("source").alias("rounded_source")).agg(
        *exprs(
            "max(if(fits, priority, NULL)) AS cutoff",
            "max(room) - sum(if(fits, size, 0)) AS gap",
        )
    )
    filler_sql = "min(if(NOT fits AND size < 2 * gap, struct(abs(size - gap), priority), NULL)).priority AS filler"
    joined_df = candidates_df.join(cutoffs_df, expr("source <=> rounded_source"))
    return joined_df.groupBy("rounded_source", "cutoff").agg(expr(filler_sql))
