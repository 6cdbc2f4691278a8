"""Jobs that update the product table and log the superseded prices."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import snapshot
from tillhouse.changes import products
from tillhouse.changes.updates import Statement, apply_statement
from tillhouse.defaults import CATEGORY_ID, SNAPSHOT_TIME
from tillhouse.functions.times import TimeLike, to_datetime
from tillhouse.operators.writes import insert
from tillhouse.plans import change_log
from tillhouse.plans.updates import QUARANTINE
from tillhouse.schema import (
    PRICE_HISTORY,
    PRODUCT_UPDATES,
    PRODUCTS,
    Field,
    Kind,
    Table,
)
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

# High-water mark of the updates applied to each product, published alongside an updated product table.
PRODUCT_VERSIONS = Table(
    "product_versions",
    (Field("product_id", Kind.ID), Field("last_seq", Kind.ID)),
    key=("product_id",),
)

TEN_PERCENT_OFF = MappingProxyType({"selling_price": "selling_price * 0.90"})


def _join_applied_versions(shop: Shop, how: str) -> DataFrame:
    applied_versions = shop.read_optional(PRODUCT_VERSIONS).toDF(
        "applied_id", "last_seq"
    )
    return shop.product_updates.join(
        applied_versions, expr("product_id = applied_id AND seq <= last_seq"), how
    )


def pending_updates(shop: Shop) -> DataFrame:
    """Return the updates not yet applied to the product table. Without `product_versions`, all are pending."""
    return _join_applied_versions(shop, "anti")


def build_update_tracking_tables(shop: Shop) -> dict[str, DataFrame]:
    """Build the tracking tables to publish with a product table once the pending updates are applied.

    These are `product_versions` and, if there was a previous run, `late_updates`: the updates skipped
    because their `seq` is at or below the product's high-water mark.
    """
    seen_versions = shop.product_updates.select("product_id", "seq").union(
        shop.read_optional(PRODUCT_VERSIONS)
    )
    latest_versions = seen_versions.groupBy("product_id").agg(
        expr("max(seq) AS last_seq")
    )
    tracking_tables = {
        PRODUCT_VERSIONS.name: latest_versions.join(shop.products, "product_id", "semi")
    }
    if shop.locate(PRODUCT_VERSIONS):
        tracking_tables["late_updates"] = _join_applied_versions(shop, "semi")
    return tracking_tables


def replay_product_state(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Replay a log of partial updates, then write and return the product table with each product's `update_count`."""
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "replay_product_state", shop, [PRODUCTS, PRODUCT_UPDATES], out_dir
    )
    updated_products = products.apply_updates(shop.products, pending_updates(shop))
    return output.publish_all(
        {PRODUCTS.name: updated_products, **build_update_tracking_tables(shop)}
    )[PRODUCTS.name]


def replay_price_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append the prices superseded by each product update to a copy of the price history, and return the new rows.

    The updated products are also written, so the next day's run starts from this run's final prices.
    """
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "replay_price_history",
        shop,
        [PRODUCTS, PRODUCT_UPDATES, PRICE_HISTORY],
        out_dir,
    )
    logged_prices = output.publish(
        "logged_prices",
        products.superseded_prices(shop.products, pending_updates(shop)),
    )
    new_history_rows = logged_prices.join(
        shop.price_history, ["seq", "product_id", "price_date"], "anti"
    )
    history = insert(shop.price_history, new_history_rows, PRICE_HISTORY)
    tables = {
        PRICE_HISTORY.name: history,
        PRODUCTS.name: _build_new_snapshot(shop, None),
    }
    output.publish_all(tables | build_update_tracking_tables(shop))
    return logged_prices


def _build_new_snapshot(shop: Shop, new_data_dir: str | None) -> DataFrame:
    if new_data_dir is not None:
        return Shop(shop.spark, new_data_dir).products
    return products.apply_assignments(
        shop.products, products.latest_assignments(pending_updates(shop))
    )


def product_change_images(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    new_data_dir: str | None = None,
    changed_at: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Return before and after images of the products that differ between two snapshots, and log the old prices.

    The new snapshot is the product table in `new_data_dir` if given, otherwise the result of applying the update feed.
    """
    shop = Shop(spark, data_dir)
    inputs = [PRODUCTS, PRICE_HISTORY, *([] if new_data_dir else [PRODUCT_UPDATES])]
    parameters = {"new_data_dir": new_data_dir, "changed_at": to_datetime(changed_at)}
    output = Output.for_job(
        "product_change_images", shop, inputs, out_dir, **parameters
    )
    return _log_price_changes(
        shop, _build_new_snapshot(shop, new_data_dir), parameters, output
    )


def capture_price_changes(
    spark: SparkSession,
    data_dir: DataDir,
    new_data_dir: str | None = None,
    changed_at: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the history rows that `product_change_images` would log, without writing any output."""
    shop = Shop(spark, data_dir)
    change_images = materialize(
        products.product_change_images(
            shop.products, _build_new_snapshot(shop, new_data_dir)
        )
    )
    return products.capture_price_changes(change_images, changed_at, shop.price_history)


def bulk_reprice(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    condition: str = f"category_id = {CATEGORY_ID}",
    assignments: Mapping[str, str] = TEN_PERCENT_OFF,
    changed_at: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Update the products that match a SQL condition, and log the superseded prices.

    Returns the new product table, with `logged_selling_price` where the selling price changed. A product whose new
    values would violate a constraint is left unchanged and listed in `refused_updates`.
    """
    shop = Shop(spark, data_dir)
    parameters = {
        "condition": condition,
        "assignments": dict(assignments),
        "changed_at": to_datetime(changed_at),
    }
    statement = Statement(
        PRODUCTS.name,
        "false" if change_log.is_change_logged(shop, parameters) else condition,
        assignments,
    )
    inputs = (
        snapshot.get_source_table(shop, table) for table in statement.needed_tables
    )
    output = Output.for_job("bulk_reprice", shop, inputs, out_dir, **parameters)
    tables, outcomes = apply_statement(
        statement, snapshot.make_table_reader(shop), changed_at
    )
    audit_tables = {
        QUARANTINE: outcomes.filter("reason IS NOT NULL"),
        **change_log.append_change(shop, parameters),
    }
    updated_products = output.publish_all(
        {table.name: df for table, df in tables.items()} | audit_tables
    )[PRODUCTS.name]
    old_prices = shop.products.selectExpr("product_id", "selling_price AS old_price")
    return updated_products.join(old_prices, "product_id", "left").selectExpr(
        *updated_products.columns,
        "nullif(old_price, selling_price) AS logged_selling_price",
    )


def _log_price_changes(
    shop: Shop,
    new_snapshot: DataFrame,
    parameters: Mapping[str, object],
    output: Output,
) -> DataFrame:
    """Publish the changes between the stored products and `new_snapshot`, and the history with the old prices added."""
    change_images = output.publish(
        "product_changes", products.product_change_images(shop.products, new_snapshot)
    )
    history = shop.price_history
    if not change_log.is_change_logged(shop, parameters):
        old_prices = products.capture_price_changes(
            change_images, parameters["changed_at"], history
        )
        history = insert(history, old_prices, PRICE_HISTORY)
    output.publish_all(
        {PRICE_HISTORY.name: history, **change_log.append_change(shop, parameters)}
    )
    return change_images
