"""Reports exposed to Spark SQL as session-scoped temporary views and table functions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import TimeLike, to_datetime
from tillhouse.reports.customers import active_customer_orders
from tillhouse.reports.sales import ordered_products

ACTIVE_CUSTOMERS_VIEW = "active_customer_orders"
PRODUCT_ORDERS_FUNCTION = "product_orders_by_category"

_PRODUCT_ORDERS_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {PRODUCT_ORDERS_FUNCTION}(category BIGINT, since TIMESTAMP_NTZ)
    RETURNS TABLE (product_id BIGINT, product_name STRING, order_date TIMESTAMP_NTZ, order_id STRING)
    RETURN SELECT product_id, product_name, order_date, order_id
           FROM ordered_products
           WHERE category_id = category AND order_date >= since
"""


def register_active_customers(customers: DataFrame, orders: DataFrame) -> None:
    """Register the `active_customer_orders` view, which lists active customers with one row per order."""
    active_customer_orders(customers, orders).createOrReplaceTempView(
        ACTIVE_CUSTOMERS_VIEW
    )


def register_product_orders(
    products: DataFrame, order_details: DataFrame, orders: DataFrame
) -> None:
    """Register the table function `product_orders_by_category(category, since)`.

    Spark inlines it, so both arguments are pushed down as scan filters. It also works in `LATERAL` joins.
    """
    ordered_products(products, order_details, orders).createOrReplaceTempView(
        "ordered_products"
    )
    products.sparkSession.sql(_PRODUCT_ORDERS_DDL)


def orders_per_active_customer(spark: SparkSession) -> DataFrame:
    """Count orders per active customer using the registered view."""
    return spark.sql(
        f"SELECT *, count(*) AS order_count FROM {ACTIVE_CUSTOMERS_VIEW} GROUP BY ALL"
    )


def category_order_activity(categories: DataFrame, since: TimeLike) -> DataFrame:
    """Return each category's line count, order count and last order date using the registered table function.

    Spark decorrelates the lateral calls into a single join on the category.
    """
    query = f"""
        SELECT c.category_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
               max(order_date) AS last_order_date
        FROM {{categories}} AS c
        JOIN LATERAL {PRODUCT_ORDERS_FUNCTION}(c.category_id, CAST(:since AS timestamp_ntz))
        GROUP BY c.category_id
    """
    return categories.sparkSession.sql(
        query, {"since": str(to_datetime(since))}, categories=categories
    )
