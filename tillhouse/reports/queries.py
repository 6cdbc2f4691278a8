"""Entry points that run each report against a data directory with default parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import snapshot
from tillhouse.defaults import CATEGORY_ID, PERIOD_END, PERIOD_START, SNAPSHOT_TIME
from tillhouse.functions.times import TimeLike, days_before
from tillhouse.reports import (
    addresses,
    baskets,
    catalog,
    customers,
    prices,
    profit,
    sales,
    sketches,
    views,
)
from tillhouse.reports.lines import PAID_STATUSES
from tillhouse.schema import ADDRESSES
from tillhouse.sources.tables import DataDir, Shop


def best_sellers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return units ordered per product name, in descending order."""
    shop = Shop(spark, data_dir)
    return sales.best_sellers(shop.products, shop.order_details)


def product_line_counts(
    spark: SparkSession, data_dir: DataDir, product_id: int | None = None
) -> DataFrame:
    """Count order lines per product."""
    shop = Shop(spark, data_dir)
    return sales.product_line_counts(shop.products, shop.order_details, product_id)


def product_orders_by_category(
    spark: SparkSession,
    data_dir: DataDir,
    category_id: int = CATEGORY_ID,
    since: TimeLike = PERIOD_START,
) -> DataFrame:
    """Return a category's products ordered at or after `since`, with their orders.

    Also registers the SQL table function of the same name.
    """
    shop = Shop(spark, data_dir)
    views.register_product_orders(shop.products, shop.order_details, shop.orders)
    return sales.product_orders_by_category(
        shop.products, shop.order_details, shop.orders, category_id, since
    )


def category_order_activity(
    spark: SparkSession, data_dir: DataDir, since: TimeLike = PERIOD_START
) -> DataFrame:
    """Query the SQL table function for each category's line count, order count and last order date from `since`."""
    shop = Shop(spark, data_dir)
    views.register_product_orders(shop.products, shop.order_details, shop.orders)
    return views.category_order_activity(shop.categories, since)


def category_subtree_orders(
    spark: SparkSession,
    data_dir: DataDir,
    category_id: int = CATEGORY_ID,
    since: TimeLike = PERIOD_START,
) -> DataFrame:
    """Return the products in a category subtree ordered at or after `since`, with their orders."""
    shop = Shop(spark, data_dir)
    return sales.category_subtree_orders(
        shop.products,
        shop.order_details,
        shop.orders,
        shop.categories,
        category_id,
        since,
    )


def unsold_products(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: TimeLike = SNAPSHOT_TIME,
    days: int = 90,
) -> DataFrame:
    """Return products that were never ordered, or last ordered more than `days` days before `as_of`."""
    shop = Shop(spark, data_dir)
    return sales.unsold_products(
        shop.products, shop.order_details, shop.orders, days_before(as_of, days)
    )


def order_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the size, revenue and profit of each order at current prices."""
    shop = Shop(spark, data_dir)
    return sales.order_totals(shop.orders, shop.order_details, shop.products)


def order_status_by_month(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count orders per month, pivoted by status."""
    return sales.order_status_by_month(Shop(spark, data_dir).orders)


def best_sellers_by_category(
    spark: SparkSession, data_dir: DataDir, limit: int = 10
) -> DataFrame:
    """Return the best-selling products in each category subtree."""
    shop = Shop(spark, data_dir)
    return sales.best_sellers_by_category(
        shop.products, shop.order_details, shop.categories, limit
    )


def monthly_best_sellers(
    spark: SparkSession, data_dir: DataDir, limit: int = 20
) -> DataFrame:
    """Return each month's top products with their rank in the previous month."""
    shop = Shop(spark, data_dir)
    return sales.monthly_best_sellers(
        shop.orders, shop.order_details, shop.products, limit
    )


def period_profit(
    spark: SparkSession,
    data_dir: DataDir,
    start: TimeLike = PERIOD_START,
    end: TimeLike = PERIOD_END,
    statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Compute profit on paid orders in a period, at current prices."""
    shop = Shop(spark, data_dir)
    return profit.period_profit(
        shop.orders, shop.order_details, shop.products, start, end, statuses
    )


def profit_at_order_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly profit at both order-time prices and current prices."""
    shop = Shop(spark, data_dir)
    return profit.profit_at_order_prices(
        shop.orders, shop.order_details, shop.products, shop.price_history
    )


def profit_by_month_and_category(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate profit on paid orders by month and category, with subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return profit.profit_by_month_and_category(
        shop.orders, shop.order_details, shop.products
    )


def category_profit_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up paid orders, units and profit through the category tree."""
    shop = Shop(spark, data_dir)
    return profit.category_profit_rollup(
        shop.orders, shop.order_details, shop.products, shop.categories
    )


def profit_by_characteristic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum paid units and profit by characteristic, such as manufacturer or color."""
    shop = Shop(spark, data_dir)
    return profit.profit_by_characteristic(
        shop.orders,
        shop.order_details,
        shop.products,
        shop.product_characteristics,
        shop.characteristic_values,
    )


def profit_by_city(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate buyers, paid orders and profit by the city of each buyer's primary address."""
    shop = Shop(spark, data_dir)
    return profit.profit_by_city(
        shop.orders,
        shop.order_details,
        shop.products,
        snapshot.current(shop, ADDRESSES),
    )


def product_abc_classes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank products by profit on paid orders and assign ABC classes."""
    shop = Shop(spark, data_dir)
    return profit.product_abc_classes(shop.orders, shop.order_details, shop.products)


def price_trend(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: TimeLike = SNAPSHOT_TIME,
    days: int = 30,
    product_id: int | None = None,
) -> DataFrame:
    """Return recent price history records, each with the previous selling price."""
    return prices.price_trend(
        Shop(spark, data_dir).price_history, as_of, days, product_id
    )


def monthly_price_lists(
    spark: SparkSession,
    data_dir: DataDir,
    first_month: TimeLike = "2021-01-01",
    last_month: TimeLike = PERIOD_END,
) -> DataFrame:
    """Return all product prices as of the start of each month."""
    shop = Shop(spark, data_dir)
    return prices.monthly_price_lists(
        shop.products, shop.price_history, first_month, last_month
    )


def price_range_30_days(
    spark: SparkSession, data_dir: DataDir, as_of: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each product's minimum, maximum and time-weighted mean selling price over 30 days."""
    shop = Shop(spark, data_dir)
    return prices.price_range(shop.products, shop.price_history, as_of, days=30)


def price_change_effect(
    spark: SparkSession, data_dir: DataDir, days: int = 7
) -> DataFrame:
    """Compare units ordered before and after each selling price change."""
    shop = Shop(spark, data_dir)
    return prices.price_change_effect(
        shop.orders, shop.order_details, shop.products, shop.price_history, days
    )


def active_customer_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return active customers, with one row per order.

    Also registers the SQL view of the same name.
    """
    shop = Shop(spark, data_dir)
    views.register_active_customers(shop.customers, shop.orders)
    return customers.active_customer_orders(shop.customers, shop.orders)


def orders_per_active_customer(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count orders per active customer using the SQL view."""
    shop = Shop(spark, data_dir)
    views.register_active_customers(shop.customers, shop.orders)
    return views.orders_per_active_customer(spark)


def active_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return distinct customers who are not blocked and have at least one order."""
    shop = Shop(spark, data_dir)
    return customers.active_customers(shop.customers, shop.orders)


def customers_without_primary_address(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Return active customers who have no primary shipping address."""
    shop = Shop(spark, data_dir)
    return customers.customers_without_primary_address(
        shop.customers, shop.orders, snapshot.current(shop, ADDRESSES)
    )


def blocked_customer_open_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return blocked customers' unshipped orders and their value."""
    shop = Shop(spark, data_dir)
    return customers.blocked_customer_open_orders(
        shop.customers, shop.orders, shop.order_details, shop.products
    )


def customer_order_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize order recency, frequency and profit per customer."""
    shop = Shop(spark, data_dir)
    return customers.customer_order_summary(
        shop.customers, shop.orders, shop.order_details, shop.products
    )


def customer_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-order month."""
    return customers.customer_cohort_retention(Shop(spark, data_dir).orders)


def rolling_active_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exact daily counts of active customers over rolling 1-, 7- and 30-day windows."""
    shop = Shop(spark, data_dir)
    return customers.rolling_active_customers(shop.customers, shop.orders)


def linked_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group accounts that share an address, to detect blocked customers who re-registered."""
    shop = Shop(spark, data_dir)
    return customers.linked_accounts(shop.customers, snapshot.current(shop, ADDRESSES))


def primary_address_periods(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each customer's primary address history as validity intervals."""
    return addresses.primary_address_periods(Shop(spark, data_dir).address_changes)


def order_primary_address(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each order with its customer's primary address as of order time."""
    shop = Shop(spark, data_dir)
    return addresses.order_primary_address(shop.orders, shop.address_changes)


def category_closure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all ancestor-descendant pairs in the category tree."""
    return catalog.category_closure(Shop(spark, data_dir).categories)


def category_paths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each category's breadcrumb, root and depth, flagging cycles and orphaned branches."""
    return catalog.category_paths(Shop(spark, data_dir).categories)


def inherited_category_characteristics(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Return each category's direct and inherited characteristics."""
    shop = Shop(spark, data_dir)
    return catalog.inherited_category_characteristics(
        shop.categories, shop.characteristic_values
    )


def product_characteristic_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find products missing a characteristic listed by their category or one of its ancestors."""
    shop = Shop(spark, data_dir)
    return catalog.product_characteristic_gaps(
        shop.products, shop.product_characteristics, shop.categories
    )


def category_facet_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the product count and price range per characteristic in each category subtree."""
    shop = Shop(spark, data_dir)
    return catalog.category_facet_counts(
        shop.categories,
        shop.products,
        shop.product_characteristics,
        shop.characteristic_values,
    )


def co_purchased_products(
    spark: SparkSession, data_dir: DataDir, product_id: int | None = None
) -> DataFrame:
    """Return each product's co-purchased products, by number of shared orders."""
    shop = Shop(spark, data_dir)
    return baskets.co_purchased_products(shop.products, shop.order_details, product_id)


def top_companions(spark: SparkSession, data_dir: DataDir, limit: int = 5) -> DataFrame:
    """Return each product's top co-purchased products, with confidence and lift."""
    return baskets.top_companions(Shop(spark, data_dir).order_details, limit)


def frequent_bundles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return baskets.frequent_bundles(Shop(spark, data_dir).order_details)


def co_purchase_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group products into connected components based on strong co-purchase links."""
    return baskets.co_purchase_groups(Shop(spark, data_dir).order_details)


def approx_best_sellers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the most frequent products in order lines using bounded memory."""
    return sketches.approx_best_sellers(Shop(spark, data_dir).order_details)


def approx_order_value_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    shop = Shop(spark, data_dir)
    return sketches.approx_order_value_quantiles(
        shop.orders, shop.order_details, shop.products
    )
