"""Streaming jobs over the order requests."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.changes import intake
from tillhouse.concurrency import run_concurrently
from tillhouse.functions import exprs
from tillhouse.operators import pairs
from tillhouse.operators.balance import key_range_predicates, filter_by_keys
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.orders import LOOKUP_TABLES, REJECTIONS
from tillhouse.schema import (
    ORDER_DETAILS,
    ORDER_REQUESTS,
    ORDER_STATUSES,
    PRODUCT_CHARACTERISTICS,
    SHOP_ORDERS,
)
from tillhouse.sources.batches import BatchTable, append_all
from tillhouse.sources.live_orders import (
    STATUS_UPDATE_DDL,
    STATUS_UPDATES,
    LiveOrders,
    last_statuses,
)
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES, StreamJob


class OrderRequestJob(StreamJob):
    """Base class for jobs that validate and process each order request exactly once.

    Each batch's validation results are persisted first, and all its outputs are derived from that copy. This keeps
    retries idempotent even if the customers or products have changed since the first attempt.
    """

    feeds = (ORDER_REQUESTS,)
    tables = LOOKUP_TABLES

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        self.seen = BatchTable(
            output, "seen_requests", "request_id bigint", "request_id"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = batch.selectExpr(
            "request_id",
            "customer_id",
            "explode_outer(basket.product_id) AS product_id",
        )
        predicates = key_range_predicates(batch_keys, *batch_keys.columns)

        def filter_to_batch(df: DataFrame, key: str) -> DataFrame:
            return filter_by_keys(df.filter(predicates[key]), batch_keys, key)

        new_requests = batch.join(
            filter_to_batch(self.seen.entries(before=batch_id), "request_id"),
            "request_id",
            "anti",
        )
        customers = filter_to_batch(self.shop.customers, "customer_id")
        products = filter_to_batch(self.shop.products, "product_id")
        validation_results = intake.validate_orders(
            new_requests, customers, products, self.shop.characteristic_values
        )
        path = self.output.write_once(
            f"{self.output.folder}/verdicts/batch={batch_id}",
            validation_results.write.parquet,
        )
        validated = self.spark.read.schema(validation_results.schema).parquet(path)
        run_concurrently(
            self.spark,
            lambda: self.seen.append(validated, batch_id),
            lambda: self.merge_validated(validated, batch_id, predicates["product_id"]),
        )

    @abstractmethod
    def merge_validated(
        self, validated: DataFrame, batch_id: int, product_predicate: str
    ) -> None:
        """Write one micro-batch of validated requests to the job's tables.

        `product_predicate` is a SQL range predicate that covers the batch's product IDs.
        """


class OrderIntake(OrderRequestJob):
    """Writes order headers, lines and new product-characteristic links for accepted requests, and logs rejections.

    Headers are committed last, and readers only see batches whose headers have been committed.
    """

    tables = (*LOOKUP_TABLES, PRODUCT_CHARACTERISTICS)

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        self.orders = BatchTable(
            output,
            SHOP_ORDERS.name,
            f"{SHOP_ORDERS.ddl}, request_id bigint",
            "order_date",
        )
        self.lines = BatchTable(
            output, ORDER_DETAILS.name, ORDER_DETAILS.ddl, "order_id"
        )
        self.links = BatchTable(
            output,
            PRODUCT_CHARACTERISTICS.name,
            PRODUCT_CHARACTERISTICS.ddl,
            "product_id",
        )
        rejection_ddl = "request_id bigint, customer_id bigint, reason string, line_number int, message string"
        self.rejections = BatchTable(output, REJECTIONS, rejection_ddl, "request_id")
        self.status_updates = BatchTable(
            output, STATUS_UPDATES, STATUS_UPDATE_DDL, "order_id", last_statuses
        )

    def merge_validated(
        self, validated: DataFrame, batch_id: int, product_predicate: str
    ) -> None:
        links = self.shop.product_characteristics.union(
            self.links.read(before=batch_id)
        ).filter(product_predicate)
        existing_links = filter_by_keys(
            links, intake.explode_basket_entries(validated), *intake.LINK_KEY
        )
        writes = {
            self.lines: intake.order_lines(validated),
            self.links: intake.new_links(validated, existing_links),
            self.rejections: intake.order_rejections(validated),
        }
        self.orders.append(
            intake.order_headers(validated),
            batch_id,
            lambda: append_all(batch_id, writes),
        )

    def set_status(self, status: str, condition: str) -> None:
        """Set the status of this job's orders that match a SQL condition. Only changed rows are written."""
        if status not in ORDER_STATUSES:
            raise ValueError(
                f"unknown status {status!r}; choose from {', '.join(ORDER_STATUSES)}"
            )
        update_number = self.status_updates.batches
        orders = LiveOrders(self.spark, self.output.folder).read(SHOP_ORDERS)
        orders_to_update = orders.filter(condition).filter(
            col("order_status") != status
        )
        if not orders_to_update.isEmpty():
            updates = orders_to_update.selectExpr(
                "order_id",
                f"'{status}' AS new_status",
                f"{update_number}L AS update_number",
            )
            self.status_updates.append(updates, update_number)

    def live_shop(self) -> Shop:
        """Return a `Shop` that combines the stored tables with the orders ingested so far."""
        return Shop(self.spark, [self.output.folder, *self.shop.folders])

    def result(self) -> DataFrame:
        batch_count = self.orders.batches
        line_aggs = exprs("count(*) AS line_count", "sum(quantity) AS units")
        return (
            self.orders.read(batch_count)
            .join(
                self.lines.read(batch_count).groupBy("order_id").agg(*line_aggs),
                "order_id",
                "left",
            )
            .unionByName(self.rejections.read(batch_count), allowMissingColumns=True)
            .select(
                "request_id",
                "reason",
                "order_date",
                "order_status",
                "line_count",
                "units",
            )
            .fillna(0, ["line_count", "units"])
        )


class DailyBestSellers(OrderRequestJob):
    """Maintains units sold per day and product. Requests count toward their request date, however late they arrive."""

    places = 10

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        ddl = "order_day date, product_id bigint, units bigint"
        self.totals = BatchTable(
            output, "daily_product_units", ddl, "order_day", self._sum
        )

    @staticmethod
    def _sum(df: DataFrame) -> DataFrame:
        return df.groupBy("order_day", "product_id").agg(expr("sum(units) AS units"))

    def merge_validated(
        self, validated: DataFrame, batch_id: int, product_predicate: str
    ) -> None:
        lines = intake.explode_basket_entries(
            intake.accepted_requests(validated), "requested_at"
        ).selectExpr(
            "to_date(requested_at) AS order_day", "product_id", "quantity AS units"
        )
        self.totals.append(self._sum(lines), batch_id)

    def result(self) -> DataFrame:
        ranked = top_per_group(
            self.totals.read(),
            ["order_day"],
            "units DESC, product_id",
            self.places,
            "sales_rank",
        )
        return ranked.select("order_day", "sales_rank", "product_id", "units")


class CoPurchaseCounts(OrderRequestJob):
    """Maintains the count and latest timestamp of accepted requests containing each product pair."""

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        ddl = "product_id bigint, other_product_id bigint, order_count bigint, last_requested_at timestamp_ntz"
        self.counts = BatchTable(
            output, "co_purchase_counts", ddl, "product_id", self._sum
        )

    @staticmethod
    def _sum(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id", "other_product_id").agg(
            *exprs(
                "sum(order_count) AS order_count",
                "max(last_requested_at) AS last_requested_at",
            )
        )

    def merge_validated(
        self, validated: DataFrame, batch_id: int, product_predicate: str
    ) -> None:
        request_cols = ["request_id", "requested_at"]
        items = intake.explode_basket_entries(
            intake.accepted_requests(validated), *request_cols
        ).select(*request_cols, "product_id")
        tiles = pairs.build_tiles(
            items,
            request_cols,
            "product_id",
            pairs.find_large_groups(items, "request_id"),
        )
        product_pairs = pairs.explode_pairs(tiles).selectExpr(
            "low AS product_id",
            "high AS other_product_id",
            "1 AS order_count",
            "requested_at AS last_requested_at",
        )
        self.counts.append(self._sum(product_pairs), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_order_intake(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate and save each order request as it arrives, exactly once; return every request's outcome."""
    return OrderIntake.caught_up(spark, data_dir, out_dir, inbox, batch_bytes).result()


def stream_daily_best_sellers(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update daily product totals from accepted requests and return each day's top ten."""
    return DailyBestSellers.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()


def stream_co_purchase_counts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update co-purchase counts from accepted requests and return the counts."""
    return CoPurchaseCounts.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()
