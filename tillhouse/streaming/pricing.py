"""Price every request line as of its request time, from two streams that may both contain late data.

Spark's stream-stream join needs a time bound to evict state, but a price stays valid until it is superseded.
Both sides are therefore stored as tables, and each micro-batch runs an as-of join for only the lines it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.changes.intake import explode_basket_entries
from tillhouse.functions.money import AMOUNT_TYPE, REVENUE
from tillhouse.functions.times import time_sql
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.balance import key_range_predicates, skew_join
from tillhouse.operators.ordered import Max
from tillhouse.operators.ranking import latest_per_key
from tillhouse.schema import ORDER_REQUESTS, PRODUCT_UPDATES, PRODUCTS
from tillhouse.sources.batches import BatchTable, append_all
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES, StreamJob

_LINE_COLUMNS = ("request_id", "line_number", "product_id", "quantity", "requested_at")
_PRICE_COLUMNS = ("product_id", "seq", "changed_at", "selling_price")
_VERSIONED_PRICE_EXPR = "struct(seq, selling_price)"


def _get_latest_priced_lines(priced: DataFrame) -> DataFrame:
    """Return the latest version of each request line.

    Corrections always have a higher `price_seq`. Null marks the price from the product table and sorts lowest.
    """
    return latest_per_key(priced, ["request_id", "line_number"], "struct(price_seq)")


class RequestPricing(StreamJob):
    """Prices new lines, and reprices stored lines when a late update was already effective at their request time."""

    feeds = (ORDER_REQUESTS, PRODUCT_UPDATES)
    tables = (PRODUCTS,)

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        self.prices = BatchTable(
            output,
            "selling_prices",
            "product_id bigint, seq bigint, changed_at timestamp_ntz, selling_price decimal(10,2)",
            "product_id",
        )
        self.lines = BatchTable(
            output,
            "priced_lines",
            """request_id bigint, line_number int, product_id bigint, quantity int,
               requested_at timestamp_ntz, selling_price decimal(10,2), price_seq bigint""",
            "requested_at",
            _get_latest_priced_lines,
        )

    def events(self, requests: DataFrame, updates: DataFrame) -> DataFrame:
        lines = explode_basket_entries(requests, "request_id", "requested_at").select(
            *_LINE_COLUMNS
        )
        prices = updates.filter("selling_price IS NOT NULL").select(*_PRICE_COLUMNS)
        return lines.filter("product_id IS NOT NULL").unionByName(
            prices, allowMissingColumns=True
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.filter("request_id IS NOT NULL").select(*_LINE_COLUMNS)
        new_prices = (
            batch.filter("request_id IS NULL").select(*_PRICE_COLUMNS).distinct()
        )
        lines = new_lines.union(self._stale_lines(new_prices, batch_id)).distinct()
        prices = self._relevant_prices(batch, batch_id).unionByName(new_prices)
        priced_lines = (
            join_as_of(
                lines,
                prices,
                "product_id",
                ("changed_at", "<=", "requested_at"),
                price=Max(_VERSIONED_PRICE_EXPR),
            )
            .join(self.shop.products, "product_id")
            .selectExpr(
                *_LINE_COLUMNS,
                "coalesce(price.selling_price, selling_price) AS selling_price",
                "price.seq AS price_seq",
            )
        )
        append_all(batch_id, {self.lines: priced_lines, self.prices: new_prices})

    def _stale_lines(self, new_prices: DataFrame, batch_id: int) -> DataFrame:
        """Return stored lines requested at or after the time a new price for their product took effect."""
        stored_lines = self.lines.entries(before=batch_id).select(*_LINE_COLUMNS)
        repriced_products = new_prices.groupBy("product_id").agg(
            expr("min(changed_at) AS since")
        )
        min_changed_at = new_prices.selectExpr("min(changed_at)").first()[0]
        # Inline the bound as a literal so predicate pushdown can skip the files of older batches.
        recent_lines = stored_lines.filter(
            f"requested_at >= {time_sql(min_changed_at)}" if min_changed_at else "false"
        )
        return (
            skew_join(recent_lines, repriced_products, "product_id")
            .filter("requested_at >= since")
            .drop("since")
        )

    def _relevant_prices(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored prices for the batch's products.

        Prices up to a product's earliest event time in the batch are collapsed to the one with the highest `seq`.
        """
        start_times = batch.groupBy("product_id").agg(
            expr("min(coalesce(requested_at, changed_at)) AS start")
        )
        stored_prices = self.prices.entries(before=batch_id).filter(
            key_range_predicates(batch, "product_id")["product_id"]
        )
        return (
            skew_join(stored_prices, start_times, "product_id")
            .groupBy("product_id", expr("greatest(changed_at, start) AS changed_at"))
            .agg(expr(f"max({_VERSIONED_PRICE_EXPR}) AS price"))
            .select("product_id", "changed_at", "price.*")
        )

    def result(self) -> DataFrame:
        return self.lines.read().selectExpr(
            "* EXCEPT (requested_at, price_seq)",
            f"CAST({REVENUE} AS {AMOUNT_TYPE}) AS line_value",
        )


def stream_request_pricing(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally price every request line as of its request time and return the priced lines."""
    return RequestPricing.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()
