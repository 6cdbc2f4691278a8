"""Recommend products that each customer has not ordered yet.

A customer's next purchase is modelled as a mixture. It comes either from a category they have bought from,
weighted by their purchase count there, or from the whole shop. Within each component, a product's probability
is its share of purchases. The ranking within a category is therefore the same for all customers, so the top
offers come from scanning ranked lists rather than scoring each customer against the whole catalogue.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently, map_concurrently
from tillhouse.defaults import TRAINING_END
from tillhouse.functions import exprs
from tillhouse.functions.times import TimeLike, to_datetime, time_sql
from tillhouse.operators.ordered import Sum, with_running_aggregates
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.shards import PART_COLUMN, ShardPlan, estimate_task_count
from tillhouse.reports.lines import join_lines_to_orders
from tillhouse.schema import ORDER_DETAILS, PRODUCTS, SHOP_ORDERS
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

log = logging.getLogger(__name__)

# The global popularity prior has the same weight as this many of the customer's own purchases.
PRIOR_PURCHASES = 40
PLACES_PER_PAGE = 1024


def fit_popularity(purchases: DataFrame) -> DataFrame:
    """Fit the popularity model on distinct (`customer_id`, `product_id`) rows with the product's `category_id`.

    The model has a ranked list per category and a global list, whose `list_id` is null. Each product appears
    in two lists, with its rank (`place`) in that list and its share of both category and global purchases.
    """
    buyer_counts = purchases.groupBy("product_id", "category_id").agg(
        expr("count(*) AS buyers")
    )
    category_totals = purchases.groupBy("category_id").agg(
        expr("count(*) AS in_category")
    )
    buyer_counts, category_totals = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(buyer_counts),
        lambda: materialize(category_totals),
    )
    list_entries = buyer_counts.selectExpr(
        "*", "explode(array(category_id, NULL)) AS list_id"
    )
    return (
        with_running_aggregates(
            list_entries, ["list_id"], ["-buyers", "product_id"], ahead=Sum("1")
        )
        .join(category_totals, "category_id")
        .withColumn("in_shop", category_totals.select(F.sum("in_category")).scalar())
        .selectExpr(
            "list_id",
            "ahead + 1 AS place",
            "product_id",
            "category_id",
            "buyers / in_shop AS shop_share",
            "buyers / in_category AS category_share",
        )
    )


def make_offers(model: DataFrame, purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return each customer's top `limit` unpurchased products, ranked by `score`."""
    preference_keys = ["customer_id", "category_id"]
    repartitioned = purchases.repartition(
        estimate_task_count(purchases.sparkSession, purchases.count()), *preference_keys
    )
    preferences = _global_preferences(purchases).union(
        repartitioned.groupBy(*preference_keys).count()
    )
    score = f"{PRIOR_PURCHASES} * shop_share + if(list_id IS NULL, 0, bought * category_share)"
    return _top_unpurchased_products(model, purchases, preferences, score, limit)


def recommend_popular_products(
    model: DataFrame, purchases: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the baseline offers: the products with the most buyers that each customer has not bought."""
    return _top_unpurchased_products(
        model, purchases, _global_preferences(purchases), "shop_share", limit
    )


def _global_preferences(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        *exprs("bigint(NULL) AS wanted_list", "count(*) AS bought")
    )


def _top_unpurchased_products(
    model: DataFrame,
    purchases: DataFrame,
    preferences: DataFrame,
    score: str,
    limit: int,
) -> DataFrame:
    """Return each customer's top unpurchased products, scanning each of their lists to rank `bought + limit`.

    That depth is guaranteed to include the list's top `limit` unpurchased products. Long scans are split into
    pages, so a customer who has bought much of the catalogue is spread over many tasks. Each page is joined as
    a single row, and the task count scales with the number of entries scanned.
    """
    preferences = materialize(preferences)
    max_rank = f"bought + {limit:d}"
    estimated_rows = preferences.selectExpr(
        f"coalesce(sum({max_rank} + bought), 0)"
    ).first()[0]
    page_requests = preferences.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {PLACES_PER_PAGE})) AS start"
    ).selectExpr(
        "customer_id", "bought", "struct(wanted_list AS list_id, start) AS page"
    )
    pages = model.groupBy(
        expr(
            f"struct(list_id, place - (place - 1) % {PLACES_PER_PAGE} AS start) AS page"
        )
    ).agg(
        expr(
            "sort_array(collect_list(struct(place, product_id, shop_share, category_share))) AS entries"
        )
    )
    page_plan, customer_plan = run_concurrently(
        model.sparkSession,
        lambda: ShardPlan.of(page_requests, "page", estimated_rows),
        lambda: ShardPlan.of(purchases, "customer_id", estimated_rows),
    )
    entries = f"inline(slice(entries, 1, {max_rank} - page.start + 1))"
    scored = (
        page_plan.join(page_requests, pages, "page")
        .selectExpr("customer_id", "bought", "page.list_id", entries)
        .filter(f"place <= {max_rank}")
        .selectExpr("customer_id", "product_id", f"{score} AS score", "false AS owned")
    )
    purchased = purchases.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "product_id", "double(NULL)", "true"
    )
    candidates = (
        customer_plan.deal(scored.union(purchased), "customer_id", "product_id")
        .groupBy("customer_id", PART_COLUMN, "product_id")
        .agg(*exprs("max(score) AS score", "bool_or(owned) AS owned"))
        .filter("NOT owned")
    )
    top_offers = top_per_group(
        candidates, ["customer_id"], "score DESC, product_id", limit, "offer_rank"
    )
    return top_offers.select("customer_id", "offer_rank", "product_id", "score")


def count_hits(offers: DataFrame, holdout_purchases: DataFrame) -> int:
    """Count the offers that the customer went on to purchase."""
    return offers.join(holdout_purchases, ["customer_id", "product_id"], "semi").count()


def _split_purchases(shop: Shop, training_end: TimeLike) -> DataFrame:
    """Return distinct customer-product pairs with their category and training (`earlier`) and holdout (`later`) flags."""
    lines = shop.order_details.select("order_id", "product_id")
    order_plan, product_plan = map_concurrently(
        shop.spark, lambda key: ShardPlan.of(lines, key), lines.columns
    )
    purchases = join_lines_to_orders(shop.orders, lines, order_plan).selectExpr(
        "customer_id",
        "product_id",
        f"order_date < {time_sql(training_end)} AS is_earlier",
    )
    deduplicated = (
        product_plan.deal(purchases, "product_id", "customer_id")
        .groupBy("product_id", PART_COLUMN, "customer_id")
        .agg(
            *exprs("bool_or(is_earlier) AS earlier", "bool_or(NOT is_earlier) AS later")
        )
    )
    return product_plan.look_up(
        deduplicated, shop.products.select("product_id", "category_id"), "product_id"
    )


def recommend_products(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    training_end: TimeLike = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer, training on orders placed before `training_end`.

    Writes `popularity_model`, `offers`, and `evaluation.json` with the model and baseline hit counts.
    If `model_dir` is given, uses the model that an earlier run saved there instead of training one.
    """
    shop = Shop(spark, data_dir)
    parameters = {"training_end": to_datetime(training_end), "model_dir": model_dir}
    output = Output.for_job(
        "recommend_products",
        shop,
        (SHOP_ORDERS, ORDER_DETAILS, PRODUCTS),
        out_dir,
        **parameters,
    )
    purchases = materialize(_split_purchases(shop, training_end))
    training_purchases = purchases.filter("earlier")
    holdout_purchases = purchases.filter("later")
    if model_dir is None:
        model = output.publish("popularity_model", fit_popularity(training_purchases))
    else:
        model = Output(spark, model_dir).read("popularity_model")
    offers, baseline_hits = run_concurrently(
        spark,
        lambda: output.publish("offers", make_offers(model, training_purchases)),
        lambda: count_hits(
            recommend_popular_products(model, training_purchases), holdout_purchases
        ),
    )
    hits = count_hits(offers, holdout_purchases)
    log.info(
        "offers bought afterwards: %d, against %d for the most popular products",
        hits,
        baseline_hits,
    )
    output.publish_figures("evaluation", hits=hits, baseline_hits=baseline_hits)
    return offers
