"""Price history reports and point-in-time price lookups.

A price history row holds the *old* prices and the time they were superseded. A product's prices at time t
therefore come from its first history row after t, ordered by `price_date` and `seq`, or else its current prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.times import (
    TimeLike,
    date_sql,
    days_before,
    microseconds_between_sql,
    time_sql,
)
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.ordered import Last, Min, Sum, with_running_aggregates
from tillhouse.reports.lines import join_lines_to_orders

_HISTORY_ORDER = ["price_date", "seq"]
_PRICE_HISTORY_STRUCT = "struct(price_date, seq, shipping_price, selling_price)"


def price_trend(
    price_history: DataFrame,
    as_of: TimeLike,
    days: int = 30,
    product_id: int | None = None,
) -> DataFrame:
    """Return price history from `days` before `as_of` onward, with the previous selling price on each row.

    A product's first row has a null previous price, even if older history exists. If `product_id` is given,
    return only that product's rows, in chronological order.
    """
    recent_history = price_history.filter(
        f"price_date >= {time_sql(days_before(as_of, days))}"
    )
    if product_id is not None:
        recent_history = recent_history.filter(f"product_id = {product_id:d}")
    trend = with_running_aggregates(
        recent_history,
        ["product_id"],
        _HISTORY_ORDER,
        previous_selling_price=Last("selling_price"),
    )
    return trend if product_id is None else trend.orderBy(*_HISTORY_ORDER)


def price_periods(products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return each product's prices with `valid_from` (inclusive) and `valid_to` (exclusive); null means unbounded."""
    current_prices = products.select("product_id", "shipping_price", "selling_price")
    versions = price_history.unionByName(current_prices, allowMissingColumns=True)
    sort_keys = ["isnull(price_date)", *_HISTORY_ORDER]
    return (
        with_running_aggregates(
            versions,
            ["product_id"],
            sort_keys,
            earlier=Sum("1"),
            valid_from=Last("price_date"),
        )
        .join(products, "product_id", "semi")
        .selectExpr(
            "product_id",
            "earlier + 1 AS price_version",
            "valid_from",
            "price_date AS valid_to",
            "shipping_price",
            "selling_price",
        )
    )


def with_prices_at(
    df: DataFrame, time_column: str, products: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Join each row to its product and add `shipping_price_then` and `selling_price_then` as of `time_column`."""
    joined = join_as_of(
        df,
        price_history,
        "product_id",
        ("price_date", ">", time_column),
        logged=Min(_PRICE_HISTORY_STRUCT),
    )
    return joined.join(products, "product_id").selectExpr(
        "* EXCEPT (logged)",
        "coalesce(logged.shipping_price, shipping_price) AS shipping_price_then",
        "coalesce(logged.selling_price, selling_price) AS selling_price_then",
    )


def monthly_price_lists(
    products: DataFrame,
    price_history: DataFrame,
    first_month: TimeLike,
    last_month: TimeLike,
) -> DataFrame:
    """Return every product's prices at midnight on the first day of each month in a range.

    Only the first change after each month start is needed. Pre-aggregating the history to those changes
    leaves at most one entry per product and month, regardless of how often the price changed.
    """
    first_sql, last_sql = (
        f"trunc({date_sql(month)}, 'month')" for month in (first_month, last_month)
    )
    month_bucket_sql = f"least(trunc(to_date(price_date - INTERVAL 1 MICROSECOND), 'month'), {last_sql})"
    changes = (
        price_history.filter(f"price_date > {first_sql}")
        .groupBy("product_id", expr(month_bucket_sql))
        .agg(expr(f"min({_PRICE_HISTORY_STRUCT}) AS change"))
        .groupBy("product_id")
        .agg(expr("sort_array(collect_list(change)) AS changes"))
    )
    return (
        products.join(changes, "product_id", "left")
        .selectExpr(
            "*",
            f"explode(sequence({first_sql}, {last_sql}, INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr(
            "*",
            "get(filter(changes, change -> change.price_date > month_start), 0) AS logged",
        )
        .selectExpr(
            "product_id",
            "month_start",
            "coalesce(logged.shipping_price, shipping_price) AS shipping_price",
            "coalesce(logged.selling_price, selling_price) AS selling_price",
        )
    )


def price_range(
    products: DataFrame, price_history: DataFrame, as_of: TimeLike, days: int = 30
) -> DataFrame:
    """Return each product's minimum, maximum and time-weighted mean selling price in the `days` before `as_of`."""
    start_sql = time_sql(days_before(as_of, days))
    end_sql = time_sql(as_of)
    overlap_sql = microseconds_between_sql(
        f"greatest(valid_from, {start_sql})", f"least(valid_to, {end_sql})"
    )
    return (
        price_periods(products, price_history.filter(f"price_date >= {start_sql}"))
        .withColumn("held", expr(f"greatest({overlap_sql}, 0)"))
        .groupBy("product_id")
        .agg(
            *exprs(
                "min(if(held > 0, selling_price, NULL)) AS lowest_price",
                "max(if(held > 0, selling_price, NULL)) AS highest_price",
                "try_divide(double(sum(selling_price * held)), sum(held)) AS mean_price",
                f"count_if(valid_to < {end_sql}) AS change_count",
            )
        )
    )


def with_units_between(
    df: DataFrame, lines: DataFrame, **intervals: tuple[str, str]
) -> DataFrame:
    """Add the units of each row's product ordered in each interval (start inclusive, end exclusive).

    Rows in `df` must be distinct, and the bounds are SQL expressions. Units are the difference between the
    product's running totals at the two bounds, so overlapping intervals cost no more than disjoint ones.
    """
    bounds = list(
        dict.fromkeys(bound for interval in intervals.values() for bound in interval)
    )
    boundary_rows = df.selectExpr(
        "*", f"posexplode(array({', '.join(bounds)})) AS (bound, bound_time)"
    )
    running_totals = join_as_of(
        boundary_rows,
        lines,
        "product_id",
        ("order_date", "<", "bound_time"),
        so_far=Sum("quantity"),
    )
    difference_exprs = [
        f"sum(CASE bound WHEN {bounds.index(end)} THEN so_far WHEN {bounds.index(start)} THEN -so_far END)"
        for start, end in intervals.values()
    ]
    return (
        running_totals.groupBy(*df.columns)
        .agg(*exprs(*difference_exprs))
        .toDF(*df.columns, *intervals)
    )


def price_change_effect(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    price_history: DataFrame,
    days: int = 7,
) -> DataFrame:
    """Return each selling price change, with the units ordered in the `days` before and after it."""
    changes = (
        with_running_aggregates(
            price_history,
            ["product_id"],
            _HISTORY_ORDER,
            descending=True,
            next=Last("selling_price"),
        )
        .join(
            products.selectExpr("product_id", "selling_price AS current_price"),
            "product_id",
        )
        .selectExpr(
            "seq",
            "product_id",
            "price_date",
            "selling_price AS old_price",
            "coalesce(next, current_price) AS new_price",
        )
        .filter("old_price != new_price")
    )
    return with_units_between(
        changes,
        join_lines_to_orders(orders, order_details),
        units_before=(f"price_date - INTERVAL {days:d} DAYS", "price_date"),
        units_after=("price_date", f"price_date + INTERVAL {days:d} DAYS"),
    )
