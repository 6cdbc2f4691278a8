"""Forecast daily demand per top-level category as its recent level times the shop-wide weekly seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.defaults import TRAINING_END
from tillhouse.functions import exprs
from tillhouse.functions.times import TimeLike, date_sql
from tillhouse.reports.catalog import category_roots
from tillhouse.reports.lines import enrich_order_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

BASELINE_DAYS = 28

# The level is an exponentially weighted mean over whole weeks, with this decay factor per week.
WEEKLY_DECAY = 0.8


def aggregate_daily_units(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Sum the units ordered per top-level category and day, excluding lines with a non-positive quantity."""
    return (
        enrich_order_lines(orders, order_details.filter("quantity > 0"), products)
        .groupBy("category_id", expr("to_date(order_date) AS day"))
        .agg(expr("sum(quantity) AS units"))
        .join(category_roots(categories), "category_id")
        .groupBy("root_id", "day")
        .agg(expr("sum(units) AS units"))
    )


def forecast_demand(
    daily_units: DataFrame, first_day: TimeLike, days: int = 28
) -> DataFrame:
    """Forecast `days` days from `first_day`, training only on earlier rows of the `aggregate_daily_units` output.

    `baseline_units` is the unweighted mean of the last four weeks, and `actual_units` is the quantity ordered.
    """
    start = date_sql(first_day)
    history = daily_units.filter(f"day < {start}").selectExpr(
        "*", f"(datediff({start}, day) - 1) DIV 7 AS weeks_ago"
    )
    total_weight = (
        f"7 * (1 - pow({WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    levels = history.groupBy("root_id").agg(
        *exprs(
            f"sum(if(day >= date_sub({start}, {BASELINE_DAYS}), units, 0)) / {BASELINE_DAYS} AS baseline_units",
            f"sum(units * pow({WEEKLY_DECAY}, weeks_ago)) / ({total_weight}) AS level",
        )
    )
    # Add-one smoothing keeps a short history from giving any weekday a zero share.
    weekday_shares = (
        f"(sum(if(weekday(day) = {weekday}, units, 0)) + 1) / (sum(units) + 7)"
        for weekday in range(7)
    )
    return (
        levels.withColumn(
            "rhythm", history.selectExpr(f"array({', '.join(weekday_shares)})").scalar()
        )
        .selectExpr(
            "*", f"explode(sequence({start}, date_add({start}, {days - 1:d}))) AS day"
        )
        .join(daily_units, ["root_id", "day"], "left")
        .selectExpr(
            "root_id",
            "day AS forecast_day",
            "coalesce(units, 0) AS actual_units",
            "baseline_units",
            "level * 7 * rhythm[weekday(day)] AS forecast_units",
        )
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: DataDir,
    first_day: TimeLike = TRAINING_END,
    days: int = 28,
) -> DataFrame:
    """Forecast each top-level category's daily units, four weeks ahead by default, alongside the actuals."""
    shop = Shop(spark, data_dir)
    daily_units = materialize(
        aggregate_daily_units(
            shop.orders, shop.order_details, shop.products, shop.categories
        )
    )
    return forecast_demand(daily_units, first_day, days)
