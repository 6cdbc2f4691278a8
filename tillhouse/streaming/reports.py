"""Shop reports over both stored orders and orders ingested by the intake stream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CATEGORY_ID, FEEDS_END, PERIOD_START
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.times import TimeLike
from tillhouse.reports import customers, profit, sales
from tillhouse.schema import PAYMENT_APPROVED, RECEIVED
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES
from tillhouse.streaming.orders import OrderIntake


def build_summary_report(
    shop: Shop, category_id: int, since: TimeLike, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Union four standard reports into one long-format table with columns `report`, `item` and `amount`."""
    category_orders = sales.product_orders_by_category(
        shop.products, shop.order_details, shop.orders, category_id, since
    )
    period_profit = profit.period_profit(
        shop.orders, shop.order_details, shop.products, start, end
    )
    active_customer_orders = customers.active_customer_orders(
        shop.customers, shop.orders
    )
    reports = {
        "active_customer_orders": active_customer_orders.groupBy("customer_id").count(),
        "product_orders_by_category": category_orders.groupBy("product_id").count(),
        "best_sellers": sales.best_sellers(shop.products, shop.order_details),
        "period_profit": period_profit.selectExpr("'total'", "profit"),
    }
    cast_exprs = "string(item) AS item", f"CAST(amount AS {AMOUNT_TYPE}) AS amount"
    report_dfs = (
        df.toDF("item", "amount").selectExpr(f"'{name}' AS report", *cast_exprs)
        for name, df in reports.items()
    )
    return reduce(DataFrame.union, report_dfs)


def stream_shop_reports(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    category_id: int = CATEGORY_ID,
    since: TimeLike = PERIOD_START,
    start: TimeLike = PERIOD_START,
    end: TimeLike = FEEDS_END,
) -> DataFrame:
    """Ingest incoming orders, mark them as payment approved, and report on both new and stored orders."""
    intake_job = OrderIntake.caught_up(spark, data_dir, out_dir, inbox, batch_bytes)
    intake_job.set_status(PAYMENT_APPROVED, f"order_status = '{RECEIVED}'")
    return build_summary_report(intake_job.live_shop(), category_id, since, start, end)
