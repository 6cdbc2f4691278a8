"""Streaming jobs over the product updates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes.products import (
    UPDATABLE,
    apply_assignments,
    latest_assignments,
    superseded_prices,
)
from tillhouse.functions import exprs
from tillhouse.operators.balance import lookup_by_key, skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.schema import PRICE_HISTORY, PRODUCT_UPDATES, PRODUCTS
from tillhouse.sources.batches import BatchTable, append_all
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES, StreamJob

_LAST_SEQ_EXPR = "max(seq) AS last_seq"
_ASSIGNMENTS_DDL = ", ".join(
    f"{field.name} struct<seq: bigint, value: {field.spark_type}>"
    for field in PRODUCTS.fields
    if field.name in UPDATABLE
)


def _get_latest_assignments(assignments: DataFrame) -> DataFrame:
    max_exprs = (
        f"max({col_name}) AS {col_name}" for col_name in ("last_seq", *UPDATABLE)
    )
    return assignments.groupBy("product_id").agg(*exprs(*max_exprs))


def _get_latest_products(upserts: DataFrame) -> DataFrame:
    return latest_per_key(upserts, ["product_id"], "struct(last_seq)")


class ProductUpserts(StreamJob):
    """Maintains the product table from partial updates that may arrive out of order.

    The state table stores the assignment with the highest `seq` per product and column, so a late update
    only applies to columns that no newer update has set.
    """

    feeds = (PRODUCT_UPDATES,)
    tables = (PRODUCTS,)

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        ddl = f"product_id bigint, last_seq bigint, {_ASSIGNMENTS_DDL}"
        self.assignments = BatchTable(
            output, "product_assignments", ddl, "product_id", _get_latest_assignments
        )
        self.starting_products = output.publish("starting_products", shop.products)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        versioned_exprs = (
            f"if({col_name} IS NULL, NULL, struct(seq, {col_name} AS value)) AS {col_name}"
            for col_name in UPDATABLE
        )
        assignments = batch.selectExpr(
            "product_id", "seq AS last_seq", *versioned_exprs
        )
        self.assignments.append(_get_latest_assignments(assignments), batch_id)

    def result(self) -> DataFrame:
        value_exprs = (f"{col_name}.value AS new_{col_name}" for col_name in UPDATABLE)
        return apply_assignments(
            self.starting_products,
            self.assignments.read().selectExpr("product_id", "last_seq", *value_exprs),
        )


class PriceHistoryCapture(StreamJob):
    """Logs the prices that each update replaces. Updates must arrive in `seq` order.

    An update at or below its product's last applied `seq` is written to `late_updates` and is not applied.
    """

    feeds = (PRODUCT_UPDATES,)
    tables = (PRODUCTS,)
    needs_seq_order = True

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        self.history = BatchTable(output, PRICE_HISTORY.name, PRICE_HISTORY.ddl, "seq")
        self.late = BatchTable(output, "late_updates", PRODUCT_UPDATES.ddl, "seq")
        upsert_ddl = f"{PRODUCTS.ddl}, last_seq bigint"
        self.updated = BatchTable(
            output, "updated_products", upsert_ddl, "product_id", _get_latest_products
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        product_versions = self.updated.entries(before=batch_id).unionByName(
            self.shop.products, allowMissingColumns=True
        )
        current_products = materialize(
            _get_latest_products(lookup_by_key(product_versions, batch, "product_id"))
        )
        updates_with_last_seq = skew_join(
            batch, current_products.select("product_id", "last_seq"), "product_id"
        )
        in_order_updates = updates_with_last_seq.filter(
            "last_seq IS NULL OR seq > last_seq"
        )
        writes = {
            self.history: superseded_prices(current_products, in_order_updates),
            self.late: updates_with_last_seq.filter("seq <= last_seq").distinct(),
            self.updated: apply_assignments(
                current_products.drop("last_seq"),
                latest_assignments(in_order_updates, _LAST_SEQ_EXPR),
                how="inner",
            ),
        }
        append_all(batch_id, writes)

    def result(self) -> DataFrame:
        return self.history.read()


def stream_product_upserts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply partial updates that may arrive out of order and return the current product table."""
    return ProductUpserts.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()


def stream_price_history(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Log superseded prices as product updates arrive and return the price history."""
    return PriceHistoryCapture.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()
