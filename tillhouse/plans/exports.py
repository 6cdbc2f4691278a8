"""Jobs that publish derived tables for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import schema
from tillhouse.concurrency import map_concurrently
from tillhouse.functions import exprs
from tillhouse.functions.money import REVENUE, total
from tillhouse.functions.times import TimeLike, to_datetime, month_start
from tillhouse.operators.shards import ShardPlan
from tillhouse.reports import catalog, prices, sketches
from tillhouse.reports.lines import enrich_order_lines
from tillhouse.sources.bucketed import write_bucketed
from tillhouse.sources.monthly import MonthlyTable
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop, get_table_path

CATALOG_RECORD_SCHEMA = """product_id bigint, product_name string, selling_price decimal(10,2), category_id bigint,
    breadcrumb string, characteristics
    array<struct<characteristic_id: bigint, characteristic_type: string, characteristic_name: string>>"""

_SALES_INPUTS = (schema.SHOP_ORDERS, schema.ORDER_DETAILS, schema.PRODUCTS)


def price_periods(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write and return each product's price validity periods, ending with the current price."""
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "price_periods", shop, (schema.PRODUCTS, schema.PRICE_HISTORY), out_dir
    )
    return output.publish(
        "price_periods", prices.price_periods(shop.products, shop.price_history)
    )


def approx_category_buyers(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per category and month, and return monthly and all-time distinct buyer estimates."""
    shop = Shop(spark, data_dir)
    output = Output.for_job("approx_category_buyers", shop, _SALES_INPUTS, out_dir)
    monthly_sketches = sketches.build_buyer_sketches(
        shop.orders, shop.order_details, shop.products
    )
    return sketches.estimate_distinct_buyers(
        output.publish("buyer_sketches", monthly_sketches)
    )


def export_product_catalog(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON record per product for a storefront or search index, then read back and flatten them."""
    shop = Shop(spark, data_dir)
    inputs = (
        schema.PRODUCTS,
        schema.CATEGORIES,
        schema.PRODUCT_CHARACTERISTICS,
        schema.CHARACTERISTIC_VALUES,
    )
    output = Output.for_job("export_product_catalog", shop, inputs, out_dir)
    records = catalog.catalog_records(*map(shop.read, inputs))
    path = output.write_once(
        f"{output.folder}/product_catalog.json", records.write.json
    )
    labels_sql = "transform(characteristics, entry -> entry.characteristic_type || '=' || entry.characteristic_name)"
    return spark.read.json(path, CATALOG_RECORD_SCHEMA, mode="FAILFAST").selectExpr(
        "product_id",
        "product_name",
        "selling_price",
        "breadcrumb",
        "bigint(size(characteristics)) AS characteristic_count",
        f"array_join({labels_sql}, '; ') AS characteristic_text",
    )


def bucket_orders(
    spark: SparkSession, data_dir: DataDir, out_dir: str, buckets: int
) -> DataFrame:
    """Rewrite orders and lines bucketed by order id, and return the number of lines in each bucket.

    With `out_dir` as the first data directory, reports join the two largest tables without a shuffle.
    A bucket cannot be split, so use the unbucketed layout if the lines are heavily skewed by order id.
    """
    shop = Shop(spark, data_dir)
    tables = (schema.SHOP_ORDERS, schema.ORDER_DETAILS)
    output = Output.for_job("bucket_orders", shop, tables, out_dir, buckets=buckets)
    for table in tables:
        write = partial(
            write_bucketed, shop.read(table), key="order_id", buckets=buckets
        )
        output.write_once(get_table_path(output.folder, table.name), write)
    bucket = expr(f"pmod(hash(order_id), {buckets:d}) AS bucket")
    return (
        output.read(schema.ORDER_DETAILS.name)
        .groupBy(bucket)
        .agg(expr("count(*) AS line_count"))
    )


class OrderLineFacts:
    """Order line facts partitioned by order month, plus a quarantine table for lines missing an order or product."""

    def __init__(self, output: Output):
        facts_ddl = f"{schema.SHOP_ORDERS.ddl}, {schema.PRODUCTS.ddl}, quantity int"
        self.facts = MonthlyTable(output, "order_line_facts", facts_ddl)
        self.quarantine = MonthlyTable(
            output, "quarantined_lines", f"{schema.ORDER_DETAILS.ddl}, reason string"
        )

    def contents(self, shop: Shop) -> list[tuple[MonthlyTable, DataFrame]]:
        """Return the fact and quarantine tables, each paired with the rows to write to it."""
        reason_sql = """CASE WHEN order_date IS NULL THEN 'unknown_order'
                         WHEN category_id IS NULL THEN 'unknown_product' END AS reason"""
        shard_plan = ShardPlan.of(shop.order_details, "order_id")
        facts = enrich_order_lines(
            shop.orders, shop.order_details, shop.products, shard_plan
        )
        orphan_lines = (
            _find_incomplete_lines(shop, shard_plan)
            .join(shop.products, "product_id", "left")
            .selectExpr("*", reason_sql)
            .filter("reason IS NOT NULL")
        )
        return [
            (self.facts, facts.select("*", month_start("order_date"))),
            (
                self.quarantine,
                orphan_lines.select("*", month_start("order_date")).hint(
                    "rebalance", "month_start"
                ),
            ),
        ]


def _find_incomplete_lines(shop: Shop, shard_plan: ShardPlan) -> DataFrame:
    """Return the lines that lack a dated order or a categorized product, with `order_date` added.

    Products are checked by distinct id to avoid shuffling the valid lines for the product join.
    """
    ordered_products = (
        shop.order_details.select("product_id")
        .distinct()
        .join(shop.products, "product_id", "left")
    )
    invalid_ids = materialize(
        ordered_products.filter("category_id IS NULL")
        .selectExpr("product_id", "true AS doubtful")
        .distinct()
    )
    flagged_lines = shop.order_details.join(invalid_ids, "product_id", "left")
    dated_lines = shard_plan.join(
        flagged_lines, shop.orders.select("order_id", "order_date"), "order_id", "left"
    )
    return dated_lines.filter(
        "order_date IS NULL OR product_id IS NULL OR doubtful"
    ).drop("doubtful")


def publish_order_line_facts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the order line fact table partitioned by month, and return monthly totals of the written data."""
    shop = Shop(spark, data_dir)
    tables = OrderLineFacts(
        Output.for_job("publish_order_line_facts", shop, _SALES_INPUTS, out_dir)
    )
    map_concurrently(
        spark,
        lambda table_and_df: MonthlyTable.publish(*table_and_df),
        tables.contents(shop),
    )
    return _monthly_totals(tables.facts.read())


def republish_order_line_month(
    spark: SparkSession, data_dir: DataDir, out_dir: str, month: TimeLike
) -> DataFrame:
    """Overwrite one month's partition of a published fact table with newer data, and return totals for all months."""
    tables = OrderLineFacts(Output(spark, out_dir))
    target_date = to_datetime(month).date()
    contents = tables.contents(Shop(spark, data_dir))
    map_concurrently(
        spark,
        lambda table_and_df: MonthlyTable.replace_month(*table_and_df, target_date),
        contents,
    )
    return _monthly_totals(tables.facts.read())


def _monthly_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("month_start").agg(
        *exprs(
            "count(*) AS line_count",
            "count(DISTINCT order_id) AS order_count",
            "sum(quantity) AS units",
        ),
        total(REVENUE, "revenue"),
    )
