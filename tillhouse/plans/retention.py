"""Data retention job that archives old shipped orders and erases old, unreferenced accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import snapshot
from tillhouse.changes.addresses import AddressBook
from tillhouse.defaults import RETENTION_CUTOFF
from tillhouse.functions.text import has_status
from tillhouse.functions.times import TimeLike, to_datetime, time_sql
from tillhouse.operators.balance import skew_join
from tillhouse.operators.constraints import with_parent_lookup
from tillhouse.schema import ADDRESSES, CUSTOMERS, ORDER_DETAILS, SHIPPED, SHOP_ORDERS
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop


def archive_and_erase(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cutoff: TimeLike = RETENTION_CUTOFF,
) -> DataFrame:
    """Archive shipped orders placed before `cutoff`, and erase accounts created before it with no remaining orders.

    Archiving cascades to order lines and erasure to addresses, so no dangling references remain. Only the id of an
    erased account is written. Returns the outcome for each archived order and each account created before `cutoff`.
    """
    shop = Shop(spark, data_dir)
    inputs = (
        SHOP_ORDERS,
        ORDER_DETAILS,
        CUSTOMERS,
        snapshot.get_source_table(shop, ADDRESSES),
    )
    output = Output.for_job(
        "archive_and_erase", shop, inputs, out_dir, cutoff=to_datetime(cutoff)
    )
    should_archive = has_status(SHIPPED) & expr(f"order_date < {time_sql(cutoff)}")
    archived_orders = shop.orders.filter(should_archive)
    retained_orders = shop.orders.filter(~should_archive.eqNullSafe(True))

    old_accounts = shop.customers.filter(f"created_at < {time_sql(cutoff)}").select(
        "customer_id"
    )
    referenced_customers = retained_orders.select("customer_id").distinct()
    reviewed_accounts = with_parent_lookup(
        old_accounts, "customer_id", referenced_customers, "customer_id", "named"
    )
    reviewed_accounts = output.publish("reviewed_accounts", reviewed_accounts)
    erased_accounts = reviewed_accounts.filter("NOT named")
    address_state = AddressBook.of(shop)
    published = output.publish_all(
        {
            "archived_orders": archived_orders,
            "archived_order_details": skew_join(
                shop.order_details, archived_orders, "order_id", "semi"
            ),
            SHOP_ORDERS.name: retained_orders,
            ORDER_DETAILS.name: skew_join(
                shop.order_details, archived_orders, "order_id", "anti"
            ),
            CUSTOMERS.name: shop.customers.join(erased_accounts, "customer_id", "anti"),
            **address_state._replace(
                addresses=skew_join(
                    address_state.addresses, erased_accounts, "customer_id", "anti"
                )
            ).tables(),
        }
    )

    line_counts = published["archived_order_details"].groupBy("order_id").count()
    orders = published["archived_orders"].join(line_counts, "order_id", "left")
    accounts = reviewed_accounts.join(
        address_state.addresses.groupBy("customer_id").count(), "customer_id", "left"
    )
    return (
        orders.selectExpr(
            f"'{SHOP_ORDERS.name}'", "order_id", "'archived'", "coalesce(count, 0)"
        )
        .union(
            accounts.selectExpr(
                f"'{CUSTOMERS.name}'",
                "string(customer_id)",
                "if(named, 'referenced', 'erased')",
                "if(named, 0, coalesce(count, 0))",
            )
        )
        .toDF("table_name", "row_key", "outcome", "child_rows")
    )
