"""Jobs that ingest order requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import schema
from tillhouse.changes import intake
from tillhouse.functions.order_ids import is_generated_order_id, order_id_for
from tillhouse.operators.constraints import with_parent_lookup
from tillhouse.operators.writes import insert
from tillhouse.schema import (
    ORDER_DETAILS,
    PRODUCT_CHARACTERISTICS,
    RECEIVED,
    SHOP_ORDERS,
)
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import DataDir, Shop, append_rows, get_table_path

REJECTIONS = "order_rejections"
SAVED_TABLES = (
    SHOP_ORDERS.name,
    ORDER_DETAILS.name,
    PRODUCT_CHARACTERISTICS.name,
    REJECTIONS,
)

LOOKUP_TABLES = (schema.CUSTOMERS, schema.PRODUCTS, schema.CHARACTERISTIC_VALUES)
_SAVE_INPUTS = (
    schema.ORDER_REQUESTS,
    *LOOKUP_TABLES,
    SHOP_ORDERS,
    ORDER_DETAILS,
    PRODUCT_CHARACTERISTICS,
)

_SAVED_LINE_COUNT_SQL = "bigint(if(reason IS NULL, coalesce(array_size(basket), 0), 0))"


def validate_shop_requests(
    shop: Shop, requests: DataFrame, on_blocked: intake.OnBlocked = "reject"
) -> DataFrame:
    """Validate requests against the shop's customers, products and characteristics."""
    return intake.validate_orders(requests, *map(shop.read, LOOKUP_TABLES), on_blocked)


def prepare_to_save(shop: Shop, validated: DataFrame) -> DataFrame:
    """Materialize the validation results before writing any output, and flag existing orders as `saved`.

    A saved order stays accepted regardless of later changes to its customer or products.
    """
    with_ids = validated.withColumn("order_id", order_id_for("request_id"))
    saved_orders = shop.orders.filter(is_generated_order_id("order_id"))
    with_saved_flag = with_parent_lookup(
        with_ids, "order_id", saved_orders, "order_id", "saved"
    )
    return materialize(
        with_saved_flag.withColumn("reason", expr("if(saved, NULL, reason)"))
    )


def build_saved_tables(shop: Shop, prepared: DataFrame) -> dict[str, DataFrame]:
    """Build the order, line and link tables with the accepted requests added, plus the rejection log."""
    unsaved = prepared.filter("NOT saved")
    inserts_by_table = {
        SHOP_ORDERS: intake.order_headers(unsaved),
        ORDER_DETAILS: intake.order_lines(unsaved),
        PRODUCT_CHARACTERISTICS: intake.new_links(
            prepared, shop.product_characteristics
        ),
    }
    tables = {
        table.name: insert(shop.read(table), df, table)
        for table, df in inserts_by_table.items()
    }
    return tables | {REJECTIONS: intake.order_rejections(prepared)}


def save_orders(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    on_blocked: intake.OnBlocked = "reject",
) -> DataFrame:
    """Save the valid order requests (all-or-nothing per request), and return the outcome of every request.

    Writes copies of the order, line and link tables with the new rows added, along with `order_rejections`.
    """
    shop = Shop(spark, data_dir)
    validated = validate_shop_requests(shop, shop.order_requests, on_blocked)
    output = Output.for_job(
        "save_orders", shop, _SAVE_INPUTS, out_dir, on_blocked=on_blocked
    )
    prepared = prepare_to_save(shop, validated)
    output.publish_all(build_saved_tables(shop, prepared))
    return prepared.selectExpr(
        "request_id",
        "customer_id",
        "reason",
        "if(reason IS NULL, order_id, NULL) AS order_id",
        "if(reason IS NULL, requested_at, NULL) AS order_date",
        f"if(reason IS NULL, '{RECEIVED}', NULL) AS order_status",
        f"{_SAVED_LINE_COUNT_SQL} AS line_count",
    )


def save_orders_strict(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Save orders, inserting one link per line and enforcing the link table's primary key as a database would.

    An order is rejected if one of its product-characteristic pairs is already linked, even by an earlier request.
    Blocked customers are only flagged.
    """
    shop = Shop(spark, data_dir)
    output = Output.for_job("save_orders_strict", shop, _SAVE_INPUTS, out_dir)
    validated = prepare_to_save(
        shop, validate_shop_requests(shop, shop.order_requests, on_blocked="flag")
    )
    link_checked = intake.reject_duplicate_links(
        validated.filter("NOT saved"), shop.product_characteristics
    )
    prepared = materialize(
        link_checked.unionByName(validated.filter("saved")), replacing=validated
    )
    output.publish_all(build_saved_tables(shop, prepared))
    return prepared.selectExpr(
        "request_id", "was_blocked", "reason", f"{_SAVED_LINE_COUNT_SQL} AS links_added"
    )


def link_product_characteristics(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Add product-characteristic pairs from order requests to a copy of the link table, and return the new links."""
    shop = Shop(spark, data_dir)
    inputs = (schema.ORDER_REQUESTS, *LOOKUP_TABLES, PRODUCT_CHARACTERISTICS)
    output = Output.for_job("link_product_characteristics", shop, inputs, out_dir)
    existing_links = shop.product_characteristics
    new_links = output.publish(
        "new_links",
        intake.new_links(
            validate_shop_requests(shop, shop.order_requests), existing_links
        ),
    )
    output.publish(
        PRODUCT_CHARACTERISTICS.name,
        insert(existing_links, new_links, PRODUCT_CHARACTERISTICS),
    )
    return new_links


def append_new_orders(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append the accepted requests in place to the order tables in `out_dir`, and return all lines stored there.

    Unlike `save_orders`, this does not copy existing rows, so one directory can accumulate orders across runs.
    Orders already in a table are skipped. Lines are written first, so an order is complete once its header exists.
    """
    shop = Shop(spark, data_dir)
    target_dir = out_dir or new_scratch_path(spark, "append_new_orders")
    validated = materialize(validate_shop_requests(shop, shop.order_requests))
    for table, df in (ORDER_DETAILS, intake.order_lines(validated)), (
        SHOP_ORDERS,
        intake.order_headers(validated),
    ):
        existing_rows = Shop(spark, target_dir).read_optional(table)
        append_rows(
            df.join(existing_rows, "order_id", "anti"),
            get_table_path(target_dir, table.name),
            table,
        )
    return Shop(spark, target_dir).order_details


def screen_blocked_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return whether each request's customer exists and whether they are blocked."""
    shop = Shop(spark, data_dir)
    screened = intake.screen_blocked_customers(shop.order_requests, shop.customers)
    return screened.select("request_id", "customer_id", "customer_known", "was_blocked")


def validate_orders(
    spark: SparkSession, data_dir: DataDir, on_blocked: intake.OnBlocked = "reject"
) -> DataFrame:
    """Return the validation result for every request, without saving anything."""
    shop = Shop(spark, data_dir)
    validated = validate_shop_requests(shop, shop.order_requests, on_blocked)
    return validated.select("request_id", "customer_id", "reason", "line_number")


def intake_order_headers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the order headers that intake would save, one per accepted request."""
    shop = Shop(spark, data_dir)
    return intake.order_headers(validate_shop_requests(shop, shop.order_requests))


def intake_order_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the order lines that intake would save, one per basket entry of each accepted request."""
    shop = Shop(spark, data_dir)
    return intake.order_lines(validate_shop_requests(shop, shop.order_requests))


def order_rejections(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the requests that intake would reject, with the reason and the failing basket entry."""
    shop = Shop(spark, data_dir)
    return intake.order_rejections(validate_shop_requests(shop, shop.order_requests))
