"""Market basket analysis: reports on products that are ordered together.

A *basket* is the set of distinct products in one order. Quantities and duplicate lines are ignored.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.operators import pairs
from tillhouse.operators.components import connected_components, with_group_totals
from tillhouse.operators.shards import ShardPlan
from tillhouse.sources.scratch import materialize


def _count_baskets_per_product(order_details: DataFrame) -> DataFrame:
    lines = order_details.select("order_id", "product_id")
    # The string order id makes each line use about as much memory as three numeric rows.
    shard_plan = ShardPlan.of(lines, "order_id", 3 * lines.count())
    distinct_lines = shard_plan.deal(lines, "order_id", "product_id").distinct()
    return distinct_lines.groupBy("product_id").agg(expr("count(order_id) AS baskets"))


def _count_baskets(order_details: DataFrame) -> int:
    return order_details.select("order_id").distinct().count()


def co_purchased_products(
    products: DataFrame, order_details: DataFrame, product_id: int | None = None
) -> DataFrame:
    """Return each product's co-purchased products and the number of orders containing both.

    If `product_id` is given, return only that product's rows, sorted by descending order count.
    """
    names = products.select("product_id", "product_name")
    # Join product names before symmetrizing the pairs, which halves the rows in both joins.
    if product_id is None:
        named_pairs = pairs.count_pairs(order_details, "order_id", "product_id", names)
    else:
        target_lines = order_details.filter(f"product_id = {product_id:d}")
        other_lines = materialize(
            order_details.filter(f"product_id != {product_id:d}").join(
                target_lines, "order_id", "semi"
            )
        )
        pair_counts = (
            _count_baskets_per_product(other_lines)
            .selectExpr(f"{product_id:d}L", "*")
            .toDF("low", "high", "shared")
        )
        named_pairs = pair_counts.join(names.toDF("low", "low_name"), "low").join(
            names.toDF("high", "high_name"), "high"
        )
    directions = ["low, low_name, high, high_name", "high, high_name, low, low_name"]
    columns = "product_id, product_name, other_product_id, other_product_name"
    symmetric_pairs = named_pairs.selectExpr(
        f"stack(2, {', '.join(directions)}) AS ({columns})", "shared AS order_count"
    )
    if product_id is None:
        return symmetric_pairs
    return symmetric_pairs.filter(f"product_id = {product_id:d}").orderBy(
        desc("order_count"), "other_product_id"
    )


def top_companions(order_details: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top co-purchased products, with the confidence and lift of each association rule."""
    top_pairs, basket_count, baskets_per_product = run_concurrently(
        order_details.sparkSession,
        lambda: pairs.top_cooccurring_items(
            order_details, "order_id", "product_id", limit
        ),
        lambda: _count_baskets(order_details),
        lambda: materialize(_count_baskets_per_product(order_details)),
    )
    return (
        top_pairs.join(baskets_per_product.toDF("item", "baskets"), "item")
        .join(baskets_per_product.toDF("partner", "partner_baskets"), "partner")
        .selectExpr(
            "item AS product_id",
            "place AS companion_rank",
            "partner AS other_product_id",
            "shared AS order_count",
            "shared / baskets AS confidence",
            f"shared / baskets * {basket_count:d} / partner_baskets AS lift",
        )
    )


def frequent_bundles(
    order_details: DataFrame,
    max_size: int = 4,
    min_orders: int = 10,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` products.

    An itemset is frequent if it occurs in at least `min_orders` baskets and its support is at least
    1 / `support_denominator`.

    Itemsets are built level by level, as in Apriori. Within a basket, two frequent itemsets that differ only
    in their last product form a candidate that is one product larger. Infrequent itemsets are pruned, so the
    support threshold bounds the work per basket regardless of its number of lines.
    """
    basket_count, large_baskets, baskets_per_product = run_concurrently(
        order_details.sparkSession,
        lambda: _count_baskets(order_details),
        lambda: pairs.find_large_groups(order_details, "order_id"),
        lambda: materialize(_count_baskets_per_product(order_details)),
    )
    is_frequent = f"baskets >= {min_orders:d} AND baskets * {support_denominator:d} >= {basket_count:d}"
    itemset_keys = ["prefix", "product_id"]
    occurrences = order_details.selectExpr("order_id", "'' AS prefix", "product_id")
    levels = [
        baskets_per_product.selectExpr("'' AS prefix", "*", "1 AS bundle_size").filter(
            is_frequent
        )
    ]
    for size in range(2, max_size + 1):
        frequent_occurrences = occurrences.join(levels[-1], itemset_keys, "semi")
        tiles = materialize(
            pairs.build_tiles(
                frequent_occurrences,
                ["order_id", "prefix"],
                "product_id",
                large_baskets,
            )
        )
        occurrences = pairs.explode_pairs(tiles).selectExpr(
            "order_id", "concat(prefix, low, ',') AS prefix", "high AS product_id"
        )
        candidate_counts = occurrences.groupBy(*itemset_keys).agg(
            expr("count(*) AS baskets")
        )
        levels.append(
            materialize(
                candidate_counts.filter(is_frequent).withColumn(
                    "bundle_size", lit(size)
                )
            )
        )
    return (
        reduce(DataFrame.union, levels)
        .filter("bundle_size > 1")
        .selectExpr(
            "concat(prefix, product_id) AS product_ids",
            "bundle_size",
            "baskets AS order_count",
            f"baskets / {basket_count:d} AS support",
        )
    )


def co_purchase_groups(
    order_details: DataFrame, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Return the connected components of the co-purchase graph, with each product's degree.

    Two products have an edge if they share at least `min_orders` baskets, and those make up at least
    `min_percent` percent of each product's baskets.
    """
    edges = materialize(
        pairs.find_strong_links(
            order_details, "order_id", "product_id", min_orders, min_percent
        )
    )
    degrees = edges.groupBy("item").sum("links").toDF("product_id", "link_count")
    components = connected_components(edges, "item", "partner").toDF(
        "product_id", "group_id"
    )
    return (
        with_group_totals(components, "count(*) AS group_size")
        .join(degrees, "product_id")
        .select("product_id", "group_id", "group_size", "link_count")
    )
