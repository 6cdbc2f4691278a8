"""The jobs that bring all ten tables up to date."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import schema, snapshot
from tillhouse.changes import timeline
from tillhouse.changes.addresses import AddressBook
from tillhouse.changes.products import (
    apply_assignments,
    latest_assignments,
    superseded_prices,
)
from tillhouse.concurrency import run_concurrently, map_concurrently
from tillhouse.defaults import CATEGORY_ID, PERIOD_END, PERIOD_START, SNAPSHOT_TIME
from tillhouse.functions import exprs
from tillhouse.functions.times import TimeLike, to_datetime
from tillhouse.operators.writes import insert
from tillhouse.plans import orders, products
from tillhouse.reports import queries
from tillhouse.reports.lines import PAID_STATUSES
from tillhouse.schema import ADDRESSES, FEEDS, PRICE_HISTORY, BASE_TABLES, TABLES, Table
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop

_UNCHANGED_BY_FEEDS = (
    schema.CUSTOMERS,
    schema.CATEGORIES,
    schema.CHARACTERISTIC_VALUES,
    schema.CATEGORY_CHARACTERISTICS,
)


def run_shop_batch(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    category_id: int = CATEGORY_ID,
    since: TimeLike = PERIOD_START,
    product_id: int | None = None,
    as_of: TimeLike = SNAPSHOT_TIME,
    days: int = 30,
    start: TimeLike = PERIOD_START,
    end: TimeLike = PERIOD_END,
    statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Apply the address, order and product feeds, and publish the ten tables and the six standard reports.

    The reports go to `reports/`, and the SQL view and table function are registered on the new tables.
    Returns each table's number of rows before and after.
    """
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "run_shop_batch",
        shop,
        (
            *BASE_TABLES,
            schema.ADDRESS_CHANGES,
            schema.PRODUCT_UPDATES,
            schema.ORDER_REQUESTS,
        ),
        out_dir,
        orders_by_category=(category_id, to_datetime(since)),
        price_trend=(product_id, to_datetime(as_of), days),
        profit=(to_datetime(start), to_datetime(end), statuses),
    )
    before = _initial_tables(shop)
    run_concurrently(
        spark,
        lambda: _apply_order_requests(shop, output),
        lambda: _apply_product_updates(shop, output),
        lambda: _apply_address_changes(shop, output),
        lambda: output.publish_all(
            {table.name: before[table] for table in _UNCHANGED_BY_FEEDS}
        ),
    )

    _publish_reports(
        output,
        {
            queries.co_purchased_products: {"product_id": product_id},
            queries.active_customer_orders: {},
            queries.product_orders_by_category: {
                "category_id": category_id,
                "since": since,
            },
            queries.best_sellers: {},
            queries.price_trend: {
                "as_of": as_of,
                "days": days,
                "product_id": product_id,
            },
            queries.period_profit: {"start": start, "end": end, "statuses": statuses},
        },
    )
    return _count_table_rows(
        before, {table: output.read(table.name, table.ddl) for table in before}
    )


def _apply_address_changes(shop: Shop, output: Output) -> None:
    book = AddressBook.stored(shop)
    tables = book.merged(shop.address_changes).tables()
    if shop.locate(ADDRESSES):
        tables["clashing_address_changes"] = book.clashing(
            shop.address_changes
        ).distinct()
    output.publish_all(tables)


def _apply_order_requests(shop: Shop, output: Output) -> None:
    if output.has(*orders.SAVED_TABLES):
        return
    prepared = orders.prepare_to_save(
        shop, orders.validate_shop_requests(shop, shop.order_requests)
    )
    output.publish_all(orders.build_saved_tables(shop, prepared))


def _apply_product_updates(shop: Shop, output: Output) -> None:
    updates = products.pending_updates(shop)
    tables = {
        schema.PRODUCTS.name: apply_assignments(
            shop.products, latest_assignments(updates)
        ),
        **products.build_update_tracking_tables(shop),
    }
    if not output.has(PRICE_HISTORY.name):
        logged = superseded_prices(shop.products, updates)
        tables[PRICE_HISTORY.name] = insert(shop.price_history, logged, PRICE_HISTORY)
    output.publish_all(tables)


def _publish_reports(
    output: Output, parameters: Mapping[Callable[..., DataFrame], dict[str, object]]
) -> None:
    """Run each report on the tables in `output`, and publish it there under its own name."""
    folder = output.subfolder("reports")

    def publish(report: Callable[..., DataFrame]) -> None:
        if not folder.has(report.__name__):
            folder.publish(
                report.__name__,
                report(output.spark, output.folder, **parameters[report]),
            )

    map_concurrently(output.spark, publish, parameters)


def replay_all_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_of: TimeLike | None = None,
    snapshot_time: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Rebuild the ten tables as they stood at `as_of`, or at the end, from all four feeds in time order.

    Each write is checked against the state that the earlier ones left: an imported customer can order
    from then on, and a line that comes before its header is refused. The refusals go to `refused_writes`.
    Returns each table's number of rows before and after, and of refused writes; writes to a table that does
    not exist are counted under `other`. Stored rows keep no earlier versions, so `as_of` may not lie before
    the `snapshot_time` at which they were copied.
    """
    shop = Shop(spark, data_dir)
    moment = None if as_of is None else to_datetime(as_of)
    if moment is not None and moment < to_datetime(snapshot_time):
        raise ValueError(
            f"cannot rebuild the tables as of {moment}, before their snapshot of {snapshot_time}"
        )
    output = Output.for_job(
        "replay_all_feeds", shop, (*BASE_TABLES, *FEEDS), out_dir, as_of=moment
    )
    before = _initial_tables(shop)
    replayed = timeline.replay(
        before, {feed: shop.read(feed) for feed in FEEDS}, moment
    )
    published = output.publish_all(
        replayed.tables | {"refused_writes": replayed.refused}
    )
    refusals = (
        published["refused_writes"]
        .groupBy(expr("target_table AS table_name"))
        .agg(expr("count(*) AS writes_refused"))
    )
    counts = _count_table_rows(
        before, {table: published[table.name] for table in before}
    )
    return counts.join(refusals, "table_name", "full").fillna(0)


def _initial_tables(shop: Shop) -> dict[Table, DataFrame]:
    """The ten tables before the feeds. There are no addresses yet, unless an earlier job wrote them."""
    return {
        table: (
            shop.read_optional(table)
            if table == ADDRESSES
            else snapshot.current(shop, table)
        )
        for table in TABLES.values()
    }


def _count_table_rows(
    before: Mapping[Table, DataFrame], after: Mapping[Table, DataFrame]
) -> DataFrame:
    """All tables counted in one aggregate. Each name is also listed once by itself, so empty tables show."""
    spark = next(iter(before.values())).sparkSession
    names = spark.sql(
        "SELECT explode(split(:names, ' ')) AS table_name, 'listed' AS side",
        {"names": " ".join(TABLES)},
    )
    marks = [
        rows.selectExpr(f"'{table.name}'", f"'{side}'")
        for side, tables in (("before", before), ("after", after))
        for table, rows in tables.items()
    ]
    return (
        reduce(DataFrame.union, marks, names)
        .groupBy("table_name")
        .agg(
            *exprs(
                "count_if(side = 'before') AS rows_before",
                "count_if(side = 'after') AS rows_after",
            )
        )
    )
