"""Approximate reports using mergeable, bounded-size sketches, for tables too large to aggregate exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions import exprs
from tillhouse.functions.times import month_start
from tillhouse.reports.lines import order_values, enrich_order_lines
from tillhouse.sources.scratch import materialize

# 2^14 registers: at most 8 KB per sketch, and a standard error below 1%.
BUYER_SKETCH_LG_K = 14

# The count error is at most 3.5 / MAX_TRACKED_PRODUCTS of all lines (0.035%). A 0.45% threshold
# therefore includes every product with at least 0.5% of the lines and none with less than 0.4%.
MAX_TRACKED_PRODUCTS = 10_000
MIN_REPORTED_SHARE = 0.0045
# Merge the per-task sketches in two stages so that no single task has to read them all.
_MERGE_TASKS = 256

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of the month's order count.
QUANTILE_ACCURACY = 2_000


def build_buyer_sketches(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the exact line count and a HyperLogLog sketch of buyers per category and month."""
    return (
        enrich_order_lines(orders, order_details, products)
        .groupBy("category_id", month_start("order_date"))
        .agg(
            *exprs(
                "count(*) AS line_count",
                f"hll_sketch_agg(customer_id, {BUYER_SKETCH_LG_K}) AS buyers",
            )
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time (null month) distinct buyers per category from `build_buyer_sketches` output."""
    all_time_sketches = sketches.groupBy("category_id").agg(
        *exprs("sum(line_count) AS line_count", "hll_union_agg(buyers) AS buyers")
    )
    return sketches.unionByName(all_time_sketches, allowMissingColumns=True).selectExpr(
        "category_id",
        "month_start",
        "line_count",
        "hll_sketch_estimate(buyers) AS buyer_estimate",
    )


def approx_best_sellers(order_details: DataFrame) -> DataFrame:
    """Find products that account for roughly 0.5% or more of all order lines, using a frequent-items sketch."""
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {int(2 / MIN_REPORTED_SHARE)}) AS leaders"
    return (
        order_details.selectExpr(
            "product_id", f"spark_partition_id() % {_MERGE_TASKS} AS merger"
        )
        .groupBy("merger")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS}) AS sketch",
                "count(*) AS lines",
            )
        )
        # Group by a constant: a global aggregate also runs on empty input, and Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(*exprs(top_k_expr, "sum(lines) AS total_lines"))
        .selectExpr("inline(leaders) AS (product_id, line_estimate)", "total_lines")
        .filter(f"line_estimate >= total_lines * {MIN_REPORTED_SHARE}")
    )


def approx_order_value_quantiles(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month.

    The sketch stores floating-point numbers, so each estimate is mapped back to an exact order value.
    """
    values = materialize(
        order_values(orders, order_details, products).select(
            month_start("order_date"), "value"
        )
    )
    percentile_expr = f"percentile_approx(double(value), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS estimates"
    estimates = materialize(values.groupBy("month_start").agg(expr(percentile_expr)))
    exact_value_exprs = (
        f"min(value) FILTER (WHERE double(value) = estimates[{index}]) AS {name}"
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        values.join(estimates, "month_start")
        .groupBy("month_start")
        .agg(*exprs("count(*) AS order_count", *exact_value_exprs))
    )
