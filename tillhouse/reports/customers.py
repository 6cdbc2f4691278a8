"""Reports on customer activity, order frequency and retention.

A customer is *active* if they have an order and their `is_blocked` flag is false. Customers with a null
flag can place orders but do not count as active.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tillhouse.functions import exprs
from tillhouse.functions.money import PROFIT, REVENUE, amount_or_zero, total
from tillhouse.functions.text import has_status, normalize_user_text
from tillhouse.functions.times import month_start
from tillhouse.operators.balance import skew_join
from tillhouse.operators.components import (
    connected_components,
    links_by_shared_key,
    with_group_totals,
)
from tillhouse.reports.lines import filter_paid_orders, enrich_order_lines
from tillhouse.schema import SHIPPED, SHOP_ORDERS
from tillhouse.sources.scratch import materialize

CONTACT_COLUMNS = ("customer_id", "first_name", "last_name", "email")


def unblocked_customers(customers: DataFrame) -> DataFrame:
    """Return contact details for customers whose `is_blocked` flag is false, excluding nulls."""
    return customers.filter("NOT is_blocked").select(*CONTACT_COLUMNS)


def active_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active customers, with one row per order."""
    return skew_join(
        orders.select("customer_id"), unblocked_customers(customers), "customer_id"
    )


def active_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per active customer."""
    return unblocked_customers(customers).join(
        orders.select("customer_id").distinct(), "customer_id"
    )


def customers_without_primary_address(
    customers: DataFrame, orders: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return active customers who have no primary address to ship to."""
    order_stats = orders.groupBy("customer_id").agg(
        *exprs("count(*) AS order_count", "max(order_date) AS last_order_date")
    )
    address_stats = addresses.groupBy("customer_id").agg(
        *exprs("count(*) AS held", "bool_or(is_primary) AS has_primary")
    )
    return (
        unblocked_customers(customers)
        .join(order_stats, "customer_id")
        .join(address_stats, "customer_id", "left")
        .filter("has_primary IS NOT TRUE")
        .selectExpr(
            "customer_id",
            "email",
            "order_count",
            "last_order_date",
            "coalesce(held, 0) AS address_count",
        )
    )


def blocked_customer_open_orders(
    customers: DataFrame,
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return blocked customers' unshipped orders, with their value at current prices."""
    unshipped = orders.filter(~has_status(SHIPPED)).join(
        customers.filter("is_blocked"), "customer_id", "semi"
    )
    order_totals = (
        enrich_order_lines(unshipped, order_details, products)
        .groupBy("order_id")
        .agg(total(REVENUE, "order_value"))
    )
    return unshipped.join(order_totals, "order_id", "left").select(
        *SHOP_ORDERS.columns, amount_or_zero("order_value")
    )


def customer_order_summary(
    customers: DataFrame,
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return each customer's order count, first and last order dates, median days between orders and paid profit.

    The median only requires collecting distinct order dates, so the array size is bounded by the date range.
    Each additional order on the same date contributes a gap of zero.
    """

    def gap_at_sql(index_sql: str) -> str:
        return f"coalesce(get(gaps, int(greatest({index_sql} - same_day_gaps, -1))), 0)"

    gaps_sql = (
        "transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))"
    )
    median_sql = f"({gap_at_sql('(order_count - 2) DIV 2')} + {gap_at_sql('(order_count - 1) DIV 2')}) / 2"
    order_stats = (
        orders.groupBy("customer_id")
        .agg(
            *exprs(
                "count(*) AS order_count",
                "min(order_date) AS first_order_date",
                "max(order_date) AS last_order_date",
                "sort_array(collect_set(to_date(order_date))) AS days",
            )
        )
        .selectExpr(
            "*",
            f"sort_array({gaps_sql}) AS gaps",
            "order_count - size(days) AS same_day_gaps",
        )
    )
    customer_profit = (
        enrich_order_lines(filter_paid_orders(orders), order_details, products)
        .groupBy("customer_id")
        .agg(total(PROFIT, "profit"))
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(customer_profit, "customer_id", "left")
        .select(
            *exprs(
                "customer_id",
                "coalesce(order_count, 0) AS order_count",
                "first_order_date",
            ),
            *exprs(
                "last_order_date",
                f"if(order_count > 1, {median_sql}, NULL) AS median_gap_days",
            ),
            amount_or_zero("profit"),
        )
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Each customer is aggregated to a set of months and each cohort to one row per month, so both the
    collected sets and the window partitions are bounded by the number of months.
    """
    return (
        orders.select("customer_id", month_start("order_date"))
        .groupBy("customer_id")
        .agg(expr("collect_set(month_start) AS months"))
        .selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS month_start"
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month_start, cohort_month)) AS months_since"),
        )
        .agg(expr("count(*) AS customer_count"))
        .selectExpr(
            "*", "max(customer_count) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "customer_count / cohort_size AS retention")
    )


def rolling_active_customers(
    customers: DataFrame, orders: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each calendar day, return the exact count of active customers who ordered in each trailing window of days.

    Each order date starts an interval that lasts until the window expires or the customer's next order date.
    A customer's intervals never overlap, so sums can replace distinct counts.
    """
    max_window_size = max(window_sizes)
    interval_length_sql = (
        f"least(datediff(get(days, place + 1), day), {max_window_size:d})"
    )
    intervals = (
        orders.groupBy("customer_id")
        .agg(expr("sort_array(collect_set(to_date(order_date))) AS days"))
        .join(unblocked_customers(customers).select("customer_id"), "customer_id")
        .selectExpr("days", "posexplode(days) AS (place, day)")
        .groupBy("day", expr(f"{interval_length_sql} AS length"))
        .count()
    )
    daily_counts = (
        intervals.selectExpr("*", "explode(sequence(0, length - 1)) AS age")
        .groupBy(expr("date_add(day, age) AS activity_day"))
        .agg(
            *exprs(
                *(
                    f"sum(if(age < {size:d}, count, 0)) AS active_{size}d"
                    for size in window_sizes
                )
            )
        )
    )
    date_spine = intervals.selectExpr(
        "sequence(min(day), max(day)) AS days"
    ).selectExpr("explode(days) AS activity_day")
    return date_spine.join(daily_counts, "activity_day", "left").fillna(0)


def normalized_address() -> Column:
    """Return the normalized address fields as a struct column `home`, for use as a match key."""
    fields = ("address_line1", "city", "country", "zipcode")
    return struct(*(normalize_user_text(field).alias(field) for field in fields)).alias(
        "home"
    )


def linked_accounts(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared addresses, directly or transitively."""
    customer_addresses = materialize(
        addresses.select("customer_id", normalized_address()).join(
            customers, "customer_id", "semi"
        )
    )
    edges = links_by_shared_key(customer_addresses, ["home"], "customer_id")
    components = customers.join(
        connected_components(edges, "customer_id", "hub"), "customer_id", "left"
    ).selectExpr(
        "customer_id", "is_blocked", "coalesce(group_id, customer_id) AS group_id"
    )
    return with_group_totals(
        components, "count(*) AS group_size", "count_if(is_blocked) AS blocked_count"
    ).select("customer_id", "group_id", "group_size", "blocked_count")
