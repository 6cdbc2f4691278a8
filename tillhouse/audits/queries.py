"""Entry points for running audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import snapshot
from tillhouse.audits import constraints, delivery
from tillhouse.imports import parsing
from tillhouse.schema import FEEDS, TABLES
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop


def null_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return omitted or null import values that violate the target table's NOT NULL constraints."""
    return parsing.missing_values(Shop(spark, data_dir).import_rows)


def type_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return import values that are too long, out of range or malformed, and payloads that are not JSON objects."""
    return parsing.invalid_values(Shop(spark, data_dir).import_rows)


def applied_defaults(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the defaulted columns of each import row, with the values applied."""
    return parsing.applied_defaults(Shop(spark, data_dir).import_rows)


def primary_key_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return duplicate primary keys across the stored tables and import rows."""
    shop = Shop(spark, data_dir)
    return constraints.primary_key_violations(
        shop.import_rows, snapshot.make_table_reader(shop)
    )


def unique_email_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return duplicate emails across stored and incoming customers."""
    shop = Shop(spark, data_dir)
    return constraints.unique_email_violations(shop.import_rows, shop.customers)


def order_status_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return stored and incoming orders with an invalid status."""
    shop = Shop(spark, data_dir)
    return constraints.order_status_violations(shop.import_rows, shop.orders)


def foreign_key_violations(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return foreign key values that have no match in the parent table.

    The orphan rows are also written to `orphans/<table>`.
    """
    shop = Shop(spark, data_dir)
    inputs = [snapshot.get_source_table(shop, table) for table in TABLES.values()]
    output = Output.for_job("foreign_key_violations", shop, inputs, out_dir)
    read_table = snapshot.make_table_reader(shop)
    orphans_by_table = {
        table.name: constraints.orphan_rows(table, read_table)
        for table in TABLES.values()
        if table.foreign_keys
    }
    return constraints.missing_keys(
        output.subfolder("orphans").publish_all(orphans_by_table)
    )


def constraint_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count violations for each table and constraint type."""
    return constraints.constraint_scorecard(
        snapshot.make_table_reader(Shop(spark, data_dir))
    )


def feed_delivery_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily redelivery and lateness metrics for each feed."""
    shop = Shop(spark, data_dir)
    return delivery.feed_delivery_audit({feed: shop.read(feed) for feed in FEEDS})


def duplicate_orders(
    spark: SparkSession, data_dir: DataDir, minutes: int = 10
) -> DataFrame:
    """Return duplicate orders: same customer and order lines, placed at most `minutes` apart."""
    shop = Shop(spark, data_dir)
    return delivery.duplicate_orders(shop.orders, shop.order_details, minutes)
