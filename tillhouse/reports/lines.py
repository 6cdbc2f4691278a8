"""Order line joins and aggregations shared by the reports.

Duplicate lines and non-positive quantities are included. Lines with no matching order or product are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.money import REVENUE, total
from tillhouse.functions.text import has_status
from tillhouse.operators.shards import ShardPlan
from tillhouse.schema import PAYMENT_APPROVED

# The shop counts an order as paid only while it has this status; shipped orders are excluded.
PAID_STATUSES = (PAYMENT_APPROVED,)


def filter_paid_orders(
    orders: DataFrame, statuses: Sequence[str] = PAID_STATUSES
) -> DataFrame:
    """Return the orders whose status counts toward profit."""
    return orders.filter(has_status(*statuses))


def join_lines_to_orders(
    orders: DataFrame, order_details: DataFrame, shard_plan: ShardPlan | None = None
) -> DataFrame:
    """Join each line to its order, using a sharded join on `order_id` if `shard_plan` is given."""
    if shard_plan is None:
        return order_details.join(orders, "order_id")
    return shard_plan.join(order_details, orders, "order_id")


def enrich_order_lines(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    shard_plan: ShardPlan | None = None,
) -> DataFrame:
    """Join each line to its order and its product at current prices.

    If `shard_plan` is given, orders are joined last, so the result stays sharded by `order_id`.
    """
    if shard_plan is None:
        return join_lines_to_orders(orders, order_details).join(products, "product_id")
    return join_lines_to_orders(
        orders, order_details.join(products, "product_id"), shard_plan
    )


def units_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product that has order lines, with its total `quantity`.

    Aggregating first reduces a best seller's lines to one row per task before the shuffle and the product join.
    """
    return (
        lines.groupBy("product_id")
        .agg(expr("sum(quantity) AS quantity"))
        .join(products, "product_id")
    )


def order_values(
    orders: DataFrame, order_details: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order that has lines, with its total `value` at current prices."""
    order_totals = (
        order_details.join(products, "product_id")
        .groupBy("order_id")
        .agg(total(REVENUE, "value"))
    )
    return order_totals.join(orders, "order_id")
