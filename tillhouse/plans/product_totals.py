"""Incrementally update best-seller totals from new orders, without rescanning the stored order lines."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes import intake
from tillhouse.concurrency import run_concurrently
from tillhouse.functions import exprs
from tillhouse.operators.balance import filter_by_keys
from tillhouse.plans.orders import LOOKUP_TABLES, validate_shop_requests
from tillhouse.schema import ORDER_DETAILS, ORDER_REQUESTS
from tillhouse.sources.batches import BatchTable, append_all
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

_MEASURE_COLUMNS = ("line_count", "units", "new_units")


def _sum_by_product(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _MEASURE_COLUMNS))
    )


class ProductTotals:
    """Line and unit totals per product, stored with the ids of the requests already counted."""

    def __init__(self, output: Output):
        ddl = ", ".join(f"{name} bigint" for name in ("product_id", *_MEASURE_COLUMNS))
        self.totals = BatchTable(
            output, "product_totals", ddl, "product_id", _sum_by_product
        )
        self.counted = BatchTable(
            output, "counted_requests", "request_id bigint", "request_id"
        )

    def start(self, order_details: DataFrame, products: DataFrame) -> None:
        """Write the initial totals from the stored order lines as increment 0."""
        lines = order_details.selectExpr(
            "product_id", "1 AS line_count", "quantity AS units", "0 AS new_units"
        )
        totals = _sum_by_product(lines).join(products, "product_id", "semi")
        append_all(0, {self.totals: totals, self.counted: self.counted.read(before=0)})

    def merge(self, validated: DataFrame, increment: int) -> None:
        """Add accepted requests not counted by an earlier increment. Increments must be merged in order from 1."""
        counted_requests = filter_by_keys(
            self.counted.read(before=increment), validated, "request_id"
        )
        new_requests = validated.filter("reason IS NULL").join(
            counted_requests, "request_id", "anti"
        )
        lines = intake.explode_basket_entries(new_requests).selectExpr(
            "product_id",
            "1 AS line_count",
            "quantity AS units",
            "quantity AS new_units",
        )
        append_all(
            increment, {self.counted: new_requests, self.totals: _sum_by_product(lines)}
        )


def refresh_product_totals(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Aggregate the stored lines by product, merge the accepted requests incrementally, and return the totals."""
    if increments < 1:
        raise ValueError("increments must be at least 1")
    shop = Shop(spark, data_dir)
    inputs = (ORDER_DETAILS, ORDER_REQUESTS, *LOOKUP_TABLES)
    summary = ProductTotals(
        Output.for_job(
            "refresh_product_totals", shop, inputs, out_dir, increments=increments
        )
    )
    validated, _ = run_concurrently(
        spark,
        lambda: materialize(validate_shop_requests(shop, shop.order_requests)),
        lambda: summary.start(shop.order_details, shop.products),
    )
    for increment, requests in enumerate(
        _split_by_seq_range(validated, increments), start=1
    ):
        summary.merge(requests, increment)
    return summary.totals.read()


def _split_by_seq_range(rows: DataFrame, num_ranges: int) -> Iterator[DataFrame]:
    """Split rows into equal-width `seq` ranges. The split is deterministic, so a resumed job gets the same ranges."""
    min_seq, max_seq = rows.selectExpr("min(seq)", "max(seq)").first()
    if min_seq is not None:
        width = (max_seq - min_seq) // num_ranges + 1
        for start in range(min_seq, max_seq + 1, width):
            yield rows.filter(
                f"seq BETWEEN {start} AND {min(start + width - 1, max_seq)}"
            )
