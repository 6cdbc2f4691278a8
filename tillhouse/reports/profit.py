"""Profit reports for paid orders, where profit is (selling price - unit cost) * quantity.

Order lines do not store prices, so profit uses current prices and a price change affects historical
profit. Only `profit_at_order_prices` looks up the prices in effect at order time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    PROFIT,
    REVENUE,
    amount_or_zero,
    total,
)
from tillhouse.functions.text import normalize_user_text
from tillhouse.functions.times import TimeLike, month_start, time_sql
from tillhouse.operators.ordered import Sum, with_running_aggregates
from tillhouse.reports.catalog import category_closure
from tillhouse.reports.lines import (
    PAID_STATUSES,
    join_lines_to_orders,
    filter_paid_orders,
    enrich_order_lines,
    units_by_product,
)
from tillhouse.reports.prices import with_prices_at
from tillhouse.sources.scratch import materialize

# A product gets class A (or else B) if the cumulative profit share of higher-ranked products is below the threshold.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def period_profit(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    start: TimeLike,
    end: TimeLike,
    statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Return one row with the profit on paid orders from `start` to `end` inclusive, or null if none match.

    A date is interpreted as midnight, so orders placed later on the `end` date are excluded.
    """
    period_orders = filter_paid_orders(orders, statuses).filter(
        f"order_date BETWEEN {time_sql(start)} AND {time_sql(end)}"
    )
    return units_by_product(
        join_lines_to_orders(period_orders, order_details), products
    ).agg(total(PROFIT, "profit"))


def profit_at_order_prices(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    price_history: DataFrame,
) -> DataFrame:
    """Compute monthly profit at both order-time prices and current prices."""
    line_totals = (
        join_lines_to_orders(filter_paid_orders(orders), order_details)
        .groupBy("product_id", "order_date")
        .agg(*exprs("count(*) AS lines", "sum(quantity) AS quantity"))
    )
    return (
        with_prices_at(line_totals, "order_date", products, price_history)
        .groupBy(month_start("order_date"))
        .agg(
            expr("sum(lines) AS line_count"),
            total(
                "quantity * (selling_price_then - shipping_price_then)", "profit_then"
            ),
            total(PROFIT, "profit_now"),
            expr(
                "sum(if(selling_price_then < shipping_price_then, lines, 0)) AS below_cost_lines"
            ),
        )
    )


def profit_by_month_and_category(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate paid orders, units, revenue and profit by month and category, with subtotals and a grand total.

    An order can span categories but not months. Distinct orders are therefore counted within each month (per
    category and overall) and summed across months, which needs half the rows of a cube with distinct counts.
    """
    measures = (
        expr("sum(units) AS units"),
        total("revenue", "revenue"),
        total("profit", "profit"),
    )
    monthly_totals = (
        enrich_order_lines(filter_paid_orders(orders), order_details, products)
        .select("*", month_start("order_date"))
        .selectExpr(
            "*", "quantity AS units", f"{REVENUE} AS revenue", f"{PROFIT} AS profit"
        )
        .groupingSets(
            [["month_start", "category_id"], ["month_start"]],
            "month_start",
            "category_id",
        )
        .agg(expr("count(DISTINCT order_id) AS order_count"), *measures)
    )
    grain_expr = """CASE WHEN month_start IS NULL THEN if(category_id IS NULL, 'total', 'category')
                    ELSE if(category_id IS NULL, 'month', 'month_category') END AS grain"""
    return (
        monthly_totals.groupingSets(
            [["month_start", "category_id"], ["category_id"]],
            "month_start",
            "category_id",
        )
        .agg(expr("sum(order_count) AS order_count"), *measures)
        .selectExpr(grain_expr, "*")
    )


def category_profit_rollup(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Roll up paid orders, units and profit per category subtree. `own_profit` excludes descendant categories."""
    subtree_totals = (
        enrich_order_lines(filter_paid_orders(orders), order_details, products)
        .groupBy("order_id", "category_id")
        .agg(expr("sum(quantity) AS quantity"), total(PROFIT, "earned"))
        .join(category_closure(categories), "category_id")
        .groupBy("ancestor_id")
        .agg(
            *exprs("count(DISTINCT order_id) AS order_count", "sum(quantity) AS units"),
            total("earned", "profit"),
            total("if(depth = 0, earned, NULL)", "own_profit"),
        )
    )
    return categories.join(
        subtree_totals, expr("category_id = ancestor_id"), "left"
    ).select(
        *exprs(
            "category_id",
            "coalesce(order_count, 0) AS order_count",
            "coalesce(units, 0) AS units",
        ),
        amount_or_zero("profit"),
        amount_or_zero("own_profit"),
    )


def profit_by_characteristic(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    product_characteristics: DataFrame,
    characteristics: DataFrame,
) -> DataFrame:
    """Sum paid units and profit by characteristic. A line counts in full toward each characteristic of its product."""
    totals = (
        units_by_product(
            join_lines_to_orders(filter_paid_orders(orders), order_details), products
        )
        .join(
            product_characteristics.select(
                "product_id", "characteristic_id"
            ).distinct(),
            "product_id",
        )
        .groupBy("characteristic_id")
        .agg(
            *exprs("count(*) AS product_count", "sum(quantity) AS units"),
            total(PROFIT, "profit"),
        )
    )
    return characteristics.join(totals, "characteristic_id")


def profit_by_city(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Aggregate buyers, paid orders and profit by the country and city of each buyer's primary address.

    Buyers without a primary address are grouped under a null country and city.
    """
    primary_addresses = addresses.filter("is_primary").select(
        "customer_id", normalize_user_text("country"), normalize_user_text("city")
    )
    return (
        enrich_order_lines(filter_paid_orders(orders), order_details, products)
        .groupBy("customer_id")
        .agg(expr("count(DISTINCT order_id) AS orders"), total(PROFIT, "profit"))
        .join(
            primary_addresses.toDF("customer_id", "country", "city"),
            "customer_id",
            "left",
        )
        .groupBy("country", "city")
        .agg(
            *exprs("count(*) AS customer_count", "sum(orders) AS order_count"),
            total("profit", "profit"),
        )
    )


def product_abc_classes(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank profitable products by profit on paid orders and assign ABC classes by cumulative share."""
    profitable_products = materialize(
        units_by_product(
            join_lines_to_orders(filter_paid_orders(orders), order_details), products
        )
        .selectExpr("product_id", f"CAST({PROFIT} AS {AMOUNT_TYPE}) AS profit")
        .filter("profit > 0")
    )
    ranked = with_running_aggregates(
        profitable_products,
        [],
        ["-profit", "product_id"],
        ahead=Sum("1"),
        earned=Sum("profit"),
    )
    return ranked.withColumn(
        "overall", profitable_products.select(F.sum("profit")).scalar()
    ).selectExpr(
        "product_id",
        "profit",
        "ahead + 1 AS profit_rank",
        f"CAST(earned + profit AS {AMOUNT_TYPE}) AS cumulative_profit",
        f"""CASE WHEN earned * 100 < overall * {CLASS_A_PERCENT} THEN 'A'
                 WHEN earned * 100 < overall * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
