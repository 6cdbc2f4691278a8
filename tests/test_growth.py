"""Scalability tests: task sizes and shuffle counts must stay bounded as data grows. All data is synthetic."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.effort import recorded_stages, max_mean_rows_per_task
from tests.helpers import parse_ts, row_multiset, create_df, collect_rows
from tests.shops import write_shop
from tillhouse.models import offers
from tillhouse.operators import shards
from tillhouse.operators.shards import ShardPlan
from tillhouse.plans import exports
from tillhouse.reports import baskets, sales
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize

ROWS_PER_TASK = 2000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_TASK", ROWS_PER_TASK)


def test_skewed_key_is_distributed_across_partitions(spark, small_tasks):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    by_partition = (
        ShardPlan.of(skewed_df, "key")
        .deal(skewed_df, "key", "id")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    assert (
        max(size for _, size in collect_rows(by_partition.count())) < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sharded_join_matches_standard_join_on_null_duplicate_and_skewed_keys(
    spark, how
):
    left_df = create_df(
        spark,
        "key int, a int",
        [(key, a) for a in range(200) for key in (None, 1, 2, a)],
    )
    right_df = create_df(
        spark, "key bigint, b int", [(None, 5), (1, 6), (1, 7), (9, 8)]
    )
    shard_plan = ShardPlan.of(left_df, "key")
    assert shard_plan.heavy
    assert row_multiset(shard_plan.join(left_df, right_df, "key", how)) == row_multiset(
        left_df.join(right_df, "key", how)
    )


def test_offer_ranking_has_bounded_task_size(spark, small_tasks):
    columns = (
        "id DIV 4 AS customer_id",
        "id % 400 AS product_id",
        "id % 8 AS category_id",
    )
    purchases = spark.range(4000).selectExpr(*columns)
    model = materialize(offers.fit_popularity(purchases))
    with recorded_stages(spark) as stages:
        assert offers.make_offers(model, purchases).count() == 10_000
    assert max_mean_rows_per_task(stages) <= ROWS_PER_TASK


def generate_catalogue(spark, num_products):
    columns = (
        "id AS product_id",
        "md5(string(id)) AS product_name",
        "id % 100 AS category_id",
    )
    return materialize(spark.range(num_products).selectExpr(*columns))


def generate_order_lines(spark, num_lines):
    return materialize(
        spark.range(num_lines).selectExpr(
            "string(id DIV 20) AS order_id", "id AS product_id"
        )
    )


def test_co_purchased_products_shuffles_pairs_twice(spark):
    products = generate_catalogue(spark, 2000)
    lines = generate_order_lines(spark, 2000)
    pair_count = 19_000
    with recorded_stages(spark) as stages:
        assert (
            len(collect_rows(baskets.co_purchased_products(products, lines)))
            == 2 * pair_count
        )
    assert sum(stage.rows_shuffled >= pair_count for stage in stages) == 2


def test_small_category_query_does_not_shuffle_unrelated_order_lines(spark):
    products = generate_catalogue(spark, 10_000)
    lines = generate_order_lines(spark, 100_000)
    orders = spark.range(5000).selectExpr(
        "string(id) AS order_id", "TIMESTAMP_NTZ '2022-03-01' AS order_date"
    )
    with recorded_stages(spark, broadcast_bytes=100_000) as stages:
        assert (
            len(
                collect_rows(
                    sales.product_orders_by_category(
                        products, lines, orders, 7, "2022-01-01"
                    )
                )
            )
            == 100
        )
    assert sum(stage.rows_shuffled for stage in stages) < 10_000


def test_co_purchase_ranking_has_bounded_task_size(spark, small_tasks):
    lines = generate_order_lines(spark, 2000)
    with recorded_stages(spark) as stages:
        assert baskets.top_companions(lines).count() == 10_000
    assert max_mean_rows_per_task(stages) <= ROWS_PER_TASK


def test_publish_and_quarantine_shuffles_order_lines_three_times(
    spark, tmp_path, out_dir
):
    orphan_lines = [
        ("missing", 1, 1),
        ("missing", -1, 1),
        ("3", -1, 1),
        ("3", None, 1),
        ("4", 30_000, 1),
        (None, 1, 1),
    ]
    products = [
        (key, f"{key**7:050}", Decimal(1), Decimal(2), 1) for key in range(30_000)
    ]
    shop = write_shop(
        tmp_path / "shop",
        products=products,
        shop_orders=[
            (str(key), 1, parse_ts(f"2022-0{1 + key % 2}-05"), "Shipped")
            for key in range(5000)
        ],
        order_details=[
            (str(line // 10), line * 7919 % 3000, 1) for line in range(50_000)
        ]
        + orphan_lines,
    )
    with recorded_stages(spark, broadcast_bytes=5000) as stages:
        totals = collect_rows(exports.publish_order_line_facts(spark, shop, out_dir))
    assert [total[1:] for total in totals] == [(25_000, 2500, 25_000, 50_000)] * 2
    reasons = (
        exports.OrderLineFacts(Output(spark, out_dir))
        .quarantine.read()
        .select("reason")
    )
    assert row_multiset(reasons) == Counter(
        {("unknown_order",): 3, ("unknown_product",): 3}
    )
    assert sum(stage.rows_shuffled >= 50_000 for stage in stages) == 3
