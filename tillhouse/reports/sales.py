"""Sales reports: best sellers, orders by category, order totals and unsold products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillhouse.functions import exprs
from tillhouse.functions.money import PROFIT, REVENUE, amount_or_zero, total
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import TimeLike, month_start, time_sql
from tillhouse.operators.balance import skew_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.reports.catalog import category_closure
from tillhouse.reports.lines import join_lines_to_orders, units_by_product
from tillhouse.schema import ORDER_STATUSES
from tillhouse.sources.scratch import materialize


def best_sellers(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Return units ordered per product name, in descending order. Products with the same name are combined."""
    return (
        units_by_product(order_details, products)
        .groupBy("product_name")
        .agg(expr("sum(quantity) AS total_quantity"))
        .orderBy(desc("total_quantity"), "product_name")
    )


def product_line_counts(
    products: DataFrame, order_details: DataFrame, product_id: int | None = None
) -> DataFrame:
    """Count order lines (not units) per product, or for `product_id` only. Each row pairs a product with itself."""
    if product_id is not None:
        order_details = order_details.filter(f"product_id = {product_id:d}")
    return (
        order_details.groupBy("product_id")
        .count()
        .join(products, "product_id")
        .selectExpr(
            "product_id",
            "product_name",
            "product_name AS other_product_name",
            "count AS line_count",
        )
    )


def ordered_products(
    products: DataFrame, order_details: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join order lines to products and then to orders, so that product filters apply early."""
    return skew_join(order_details.join(products, "product_id"), orders, "order_id")


def product_orders_by_category(
    products: DataFrame,
    order_details: DataFrame,
    orders: DataFrame,
    category_id: int,
    since: TimeLike,
) -> DataFrame:
    """Return lines ordered at or after `since` for products in this category, excluding subcategories."""
    # Materialize for accurate size statistics. An estimate based on the full catalog would shuffle all order lines.
    category_products = materialize(
        products.filter(f"category_id = {category_id:d}").select(
            "product_id", "product_name"
        )
    )
    return (
        ordered_products(category_products, order_details, orders)
        .filter(f"order_date >= {time_sql(since)}")
        .select("product_id", "product_name", "order_date", "order_id")
    )


def category_subtree_orders(
    products: DataFrame,
    order_details: DataFrame,
    orders: DataFrame,
    categories: DataFrame,
    category_id: int,
    since: TimeLike,
) -> DataFrame:
    """Like `product_orders_by_category`, but include descendant categories and each category's `depth`."""
    subtree = category_closure(categories).filter(f"ancestor_id = {category_id:d}")
    return (
        ordered_products(products.join(subtree, "category_id"), order_details, orders)
        .filter(f"order_date >= {time_sql(since)}")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "depth",
            "order_date",
            "order_id",
        )
    )


def unsold_products(
    products: DataFrame, order_details: DataFrame, orders: DataFrame, since: TimeLike
) -> DataFrame:
    """Return products with no orders at or after `since`, with their historical line count and last order date."""
    order_stats = (
        join_lines_to_orders(orders, order_details)
        .groupBy("product_id")
        .agg(*exprs("count(*) AS lines", "max(order_date) AS last_order_date"))
    )
    return (
        products.join(order_stats, "product_id", "left")
        .filter(f"last_order_date IS NULL OR last_order_date < {time_sql(since)}")
        .selectExpr(
            "product_id",
            "product_name",
            "category_id",
            "coalesce(lines, 0) AS line_count",
            "last_order_date",
        )
    )


def order_totals(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the size, revenue and profit of each order at current prices. Orders without lines get zeros."""
    totals = (
        order_details.groupBy("order_id", "product_id")
        .agg(*exprs("count(*) AS lines", "sum(quantity) AS quantity"))
        .join(products, "product_id")
        .groupBy("order_id")
        .agg(
            *exprs(
                "sum(lines) AS line_count",
                "count(*) AS product_count",
                "sum(quantity) AS units",
            ),
            total(REVENUE, "revenue"),
            total(PROFIT, "profit"),
        )
    )
    count_exprs = exprs(
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("line_count", "product_count", "units")
        )
    )
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        *count_exprs,
        amount_or_zero("revenue"),
        amount_or_zero("profit"),
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Count orders per month, pivoted into the five known statuses plus `other_status`."""
    statuses = [status.lower() for status in ORDER_STATUSES]
    columns = [status.replace(" ", "_") for status in statuses]
    pivot_exprs = (
        f"sum(if(status = '{status}', count, 0)) AS {name}"
        for status, name in zip(statuses, columns)
    )
    return (
        orders.groupBy(month_start("order_date"), "order_status")
        .count()
        .withColumn("status", normalize_text("order_status"))
        .groupBy("month_start")
        .agg(*exprs("sum(count) AS order_count", *pivot_exprs))
        .selectExpr("*", f"order_count - ({' + '.join(columns)}) AS other_status")
    )


def best_sellers_by_category(
    products: DataFrame,
    order_details: DataFrame,
    categories: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the best-selling products in each category, including its descendants.

    A subtree's top products are also top products in their own category, so only those are joined to ancestors.
    """
    order_by = "quantity DESC, product_id"
    top_products = top_per_group(
        units_by_product(order_details, products),
        ["category_id"],
        order_by,
        limit,
        "own_rank",
    )
    candidates = top_products.join(category_closure(categories), "category_id")
    return top_per_group(
        candidates, ["ancestor_id"], order_by, limit, "sales_rank"
    ).selectExpr(
        "ancestor_id AS category_id",
        "sales_rank",
        "product_id",
        "product_name",
        "quantity AS units",
    )


def monthly_best_sellers(
    orders: DataFrame, order_details: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each month's top products with their rank and units in the previous month. Ties share a rank.

    Ranks are computed over each month's distinct unit totals. Their cardinality grows only with the square
    root of units sold, so no task has to sort all of a month's products.
    """
    monthly_sales = materialize(
        join_lines_to_orders(orders, order_details)
        .groupBy(month_start("order_date"), "product_id")
        .agg(expr("sum(quantity) AS units"))
        .join(products, "product_id", "semi")
    )
    preceding_count_expr = (
        "sum(count) OVER (PARTITION BY month_start ORDER BY units DESC) - count"
    )
    ranks = materialize(
        monthly_sales.groupBy("month_start", "units")
        .count()
        .selectExpr("* EXCEPT (count)", f"{preceding_count_expr} + 1 AS sales_rank")
    )
    ranked = monthly_sales.join(ranks, ["month_start", "units"])
    previous_month = ranked.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "product_id",
        "sales_rank AS previous_rank",
        "units AS previous_units",
    )
    return ranked.filter(f"sales_rank <= {limit:d}").join(
        previous_month, ["month_start", "product_id"], "left"
    )
