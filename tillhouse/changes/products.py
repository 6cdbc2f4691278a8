"""Product updates and price history capture: whenever a price changes, both old prices are logged.

Updates are partial: a null value leaves that column unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.times import TimeLike, time_sql
from tillhouse.operators.ordered import Last, Max, with_running_aggregates
from tillhouse.operators.writes import assign_identity, change_images
from tillhouse.schema import PRICE_HISTORY
from tillhouse.sources.scratch import materialize

PRICES = ("shipping_price", "selling_price")
UPDATABLE = ("product_name", *PRICES)


def latest_assignments(updates: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return each product's latest non-null value per updatable column, as `new_<column>`. Supports streaming."""
    latest_values = (
        f"max_by({name}, if({name} IS NULL, NULL, seq)) AS new_{name}"
        for name in UPDATABLE
    )
    return updates.groupBy("product_id").agg(*exprs(*latest_values, *extra_aggregates))


def apply_assignments(
    products: DataFrame, assignments: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply the output of `latest_assignments` to products. With `how="inner"`, return only matched products."""
    extra_columns = [
        name
        for name in assignments.columns
        if name != "product_id" and not name.startswith("new_")
    ]
    return products.join(assignments, "product_id", how).selectExpr(
        "product_id",
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in UPDATABLE),
        "category_id",
        *extra_columns,
    )


def apply_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply an update log to the product table and add `update_count`. Unknown products are ignored."""
    assignments = latest_assignments(updates, "count(DISTINCT seq) AS update_count")
    return apply_assignments(products, assignments).fillna(0, "update_count")


def superseded_prices(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Derive price history rows from an update log, including intermediate prices.

    Each product's stored row sorts before its updates, so one ordered scan finds the prices before every update.
    """
    price_updates = updates.filter(
        "shipping_price IS NOT NULL OR selling_price IS NOT NULL"
    )
    distinct_updates = materialize(
        price_updates.select("seq", "changed_at", "product_id", *PRICES).distinct()
    )
    timeline = distinct_updates.unionByName(
        products.selectExpr("product_id", *PRICES, "true AS stored"),
        allowMissingColumns=True,
    )
    with_previous = with_running_aggregates(
        timeline,
        ["product_id"],
        ["seq"],
        known=Max("stored"),
        old_shipping=Last("shipping_price"),
        old_selling=Last("selling_price"),
    )
    return with_previous.filter(
        "known AND (shipping_price != old_shipping OR selling_price != old_selling)"
    ).selectExpr(
        "seq",
        "product_id",
        "changed_at AS price_date",
        "old_shipping AS shipping_price",
        "old_selling AS selling_price",
    )


def price_changed(old_prefix: str, new_prefix: str) -> Column:
    """Return a boolean column that is true if either price differs between the old and new prefixed columns."""
    return expr(
        " OR ".join(f"{old_prefix}{name} != {new_prefix}{name}" for name in PRICES)
    ).alias("price_changed")


def product_change_images(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each changed product's old and new name and prices, plus `price_changed`."""
    images = change_images(
        before.select("product_id", *UPDATABLE), after, ["product_id"]
    )
    return images.select("*", price_changed("old_", "new_"))


def capture_price_changes(
    images: DataFrame, changed_at: TimeLike, history: DataFrame
) -> DataFrame:
    """Build history rows for the `product_change_images` with a price change, continuing `seq` from `history`."""
    old_prices = images.filter("price_changed").selectExpr(
        "product_id",
        f"{time_sql(changed_at)} AS price_date",
        *(f"old_{name} AS {name}" for name in PRICES),
    )
    return assign_identity(old_prices, "seq", ["product_id"], history).select(
        *PRICE_HISTORY.columns
    )
