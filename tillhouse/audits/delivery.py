"""Audits for late-arriving and duplicate records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.fingerprints import multiset_fingerprint
from tillhouse.functions.times import microseconds_between_sql
from tillhouse.operators.ordered import Last, Max, with_running_aggregates
from tillhouse.schema import Feed
from tillhouse.sources.scratch import materialize


def feed_delivery_audit(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return row, distinct event and late event counts per feed and day, with the maximum delay in whole seconds.

    An event's delay is how far its timestamp lags the maximum timestamp among events with a lower `seq`.
    """
    delivery_dfs = [
        df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.key[0]} AS event",
            "seq",
            f"{feed.time_column} AS at",
        )
        for feed, df in feeds.items()
    ]
    events_df = materialize(
        reduce(DataFrame.union, delivery_dfs)
        .groupBy("feed", "event", "seq", "at")
        .count()
    )
    # Break ties by timestamp so that events with the same seq are never late relative to each other.
    running_max_df = with_running_aggregates(
        events_df, ["feed"], ["seq", "at", "event"], latest=Max("at")
    )
    return running_max_df.groupBy("feed", expr("to_date(at) AS event_day")).agg(
        *exprs(
            "sum(count) AS row_count",
            "count(*) AS event_count",
            "count_if(latest > at) AS late_count",
            f"greatest(max({microseconds_between_sql('at', 'latest')}) DIV 1000000, 0) AS max_delay_seconds",
        )
    )


def duplicate_orders(
    orders_df: DataFrame, order_details_df: DataFrame, minutes: int = 10
) -> DataFrame:
    """Return orders placed within `minutes` of the same customer's previous order with identical lines.

    Baskets are compared by fingerprint to avoid collecting each order's lines.
    """
    baskets_df = order_details_df.groupBy("order_id").agg(
        multiset_fingerprint("product_id", "quantity").alias("basket")
    )
    order_baskets_df = materialize(
        orders_df.drop("order_status").join(baskets_df, "order_id")
    )
    with_previous_df = with_running_aggregates(
        order_baskets_df,
        ["customer_id", "basket"],
        ["order_date", "order_id"],
        previous_date=Last("order_date"),
        previous_order_id=Last("order_id"),
    )
    return with_previous_df.filter(
        f"order_date <= previous_date + INTERVAL {minutes:d} MINUTES"
    ).select("order_id", "customer_id", "order_date", "previous_order_id")
