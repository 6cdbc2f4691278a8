"""Test report behaviour that SQL comparisons do not cover: parameters, ordering, scan pruning and estimation error."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.helpers import (
    parse_ts,
    row_multiset,
    connect_duckdb,
    expected_rows,
    create_df,
    physical_plan,
    collect_rows,
)
from tests.shops import SMALL_SHOP, write_shop
from tillhouse.audits.queries import constraint_scorecard
from tillhouse.plans.exports import approx_category_buyers, bucket_orders
from tillhouse.plans.orders import save_orders
from tillhouse.reports import queries, sketches
from tillhouse.reports.prices import price_trend
from tillhouse.schema import PRICE_HISTORY
from tillhouse.sources.tables import Shop

ONE_MICROSECOND = timedelta(microseconds=1)


def test_small_shop_reports_match_hand_computed_values(spark, small_shop, out_dir):
    save_orders(spark, small_shop, out_dir)
    shop = [out_dir, small_shop]
    january = ("2023-01-01", "2023-01-31")
    assert collect_rows(queries.best_sellers(spark, shop)) == [
        ("Kettle", 4),
        ("Ladle", 1),
    ]
    assert collect_rows(queries.product_line_counts(spark, shop, product_id=1)) == [
        (1, "Kettle", "Kettle", 2)
    ]
    assert sorted(
        row.customer_id for row in queries.active_customers(spark, shop).collect()
    ) == [1, 2]
    assert Counter(
        row.depth for row in queries.category_closure(spark, shop).collect()
    ) == {0: 11, 1: 8}
    assert collect_rows(queries.price_trend(spark, shop, as_of="2023-01-20")) == []
    assert collect_rows(queries.period_profit(spark, shop, *january)) == [(None,)]
    assert collect_rows(
        queries.period_profit(spark, shop, *january, statuses=["Received"])
    ) == [(50,)]


def test_best_sellers_are_sorted_by_quantity_descending(spark, sample_shop):
    totals = [
        row.total_quantity for row in queries.best_sellers(spark, sample_shop).collect()
    ]
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize(
    ("report", "column", "order"),
    [
        (queries.co_purchased_products, 0, lambda row: (-row[4], row[2])),
        (queries.price_trend, 1, lambda row: (row[2], row[0])),
        (queries.product_line_counts, 0, None),
    ],
)
def test_product_filter_returns_sorted_subset_of_full_report(
    spark, awkward_shop, report, column, order
):
    expected = sorted(
        (
            row
            for row in expected_rows(awkward_shop, report.__name__)
            if row[column] == 1
        ),
        key=order,
    )
    assert (
        expected and collect_rows(report(spark, awkward_shop, product_id=1)) == expected
    )


def test_profit_includes_both_bounds_and_only_paid_statuses(spark, tmp_path):
    start = parse_ts("2022-03-01")
    end = parse_ts("2022-03-31")
    orders = [
        (start - ONE_MICROSECOND, "Payment Approved"),
        (start, "PAYMENT APPROVED "),
        (end, "Payment Approved"),
    ]
    orders += [(end + ONE_MICROSECOND, "Payment Approved"), (end, "Shipped")]
    shop = write_shop(
        tmp_path,
        products=SMALL_SHOP["products"],
        shop_orders=[(str(i), 1, *order) for i, order in enumerate(orders)],
        order_details=[(str(i), 1, 10**i) for i in range(5)],
    )
    assert collect_rows(queries.period_profit(spark, shop, start, end.date())) == [
        (1100,)
    ]
    assert collect_rows(
        queries.period_profit(spark, shop, start, end, ["shipped"])
    ) == [(100_000,)]
    assert collect_rows(
        queries.period_profit(spark, shop, "2020-01-01", "2020-12-31")
    ) == [(None,)]


@pytest.mark.parametrize(
    "bound", ["start_date", "2022-02-30", "", None, "2022-01-01 00:00+02:00"]
)
def test_profit_rejects_invalid_timestamp_bound(spark, small_shop, bound):
    with pytest.raises(ValueError, match="time"):
        queries.period_profit(spark, small_shop, start=bound)


def test_price_trend_ignores_history_before_lookback_window(spark):
    cutoff = parse_ts("2022-05-25 12:00")
    timestamps = [cutoff - ONE_MICROSECOND, cutoff, cutoff, parse_ts("2030-01-01")]
    history_df = create_df(
        spark,
        PRICE_HISTORY.ddl,
        [(seq, 1, ts, 1, seq) for seq, ts in enumerate(timestamps)],
    )
    trend_df = price_trend(history_df, "2022-06-01 12:00", days=7, product_id=1)
    assert collect_rows(trend_df.select("seq", "previous_selling_price")) == [
        (1, None),
        (2, 1),
        (3, 2),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_shop):
    queries.product_orders_by_category(spark, sample_shop)
    plan = physical_plan(
        spark.sql(
            "SELECT * FROM product_orders_by_category(7, TIMESTAMP_NTZ '2022-01-01')"
        )
    )
    assert "EqualTo(category_id,7)" in plan and "GreaterThanOrEqual(order_date" in plan
    assert "selling_price" not in plan and "order_status" not in plan
    assert "order_id" not in physical_plan(queries.best_sellers(spark, sample_shop))


def test_bucketed_orders_produce_same_reports_and_join_without_shuffle(
    spark, awkward_shop, out_dir
):
    assert bucket_orders(spark, awkward_shop, out_dir, buckets=4).count() == 4
    shop = Shop(spark, [out_dir, awkward_shop])
    assert "Exchange" not in physical_plan(
        shop.order_details.join(shop.orders.hint("merge"), "order_id")
    )
    assert row_multiset(queries.order_totals(spark, shop.folders)) == Counter(
        expected_rows(awkward_shop, "order_totals")
    )
    assert collect_rows(queries.period_profit(spark, shop.folders)) == expected_rows(
        awkward_shop, "period_profit"
    )


def test_scorecard_matches_individual_audits(spark, small_shop, awkward_shop):
    assert {
        row.violation_count for row in constraint_scorecard(spark, small_shop).collect()
    } == {0}
    actual = {
        row[:2]: row[2]
        for row in collect_rows(constraint_scorecard(spark, awkward_shop))
        if row[2]
    }
    expected = Counter()
    for table, _, _, row_count in expected_rows(awkward_shop, "foreign_key_violations"):
        expected[table, "foreign_key"] += row_count
    expected["customers", "unique"] = sum(
        row[1] > 1 for row in expected_rows(awkward_shop, "unique_email_violations")
    )
    status_violations = expected_rows(awkward_shop, "order_status_violations")
    expected["shop_orders", "allowed_order_status"] = sum(
        row[0] == "stored" for row in status_violations
    )
    assert actual == expected


def test_buyer_estimates_are_close_to_exact_counts(spark, large_shop):
    exact_result = connect_duckdb(large_shop).sql(
        """SELECT category_id, date_trunc('month', order_date)::DATE AS month, count(*), count(DISTINCT customer_id)
           FROM order_details JOIN shop_orders USING (order_id) JOIN products USING (product_id)
           GROUP BY GROUPING SETS ((category_id, month), (category_id))"""
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(approx_category_buyers(spark, large_shop))
    }
    exact_counts = {row[:3]: row[3] for row in exact_result.fetchall()}
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(0.05 * count, 2)
        for group, count in exact_counts.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = """CASE WHEN id % 3 = 0 THEN -1
                      WHEN id % 600 IN (1, 2, 4) THEN -2
                      WHEN id % 600 IN (5, 7) THEN -3 ELSE id END"""
    actual = collect_rows(
        sketches.approx_best_sellers(
            spark.range(600_000).selectExpr(f"{product_id_expr} AS product_id")
        )
    )
    assert actual == [
        (-1, pytest.approx(200_000, abs=600), 600_000),
        (-2, pytest.approx(3000, abs=600), 600_000),
    ]


@pytest.mark.parametrize("shop", ["large_shop", "awkward_shop"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    revenues_by_month = {}
    for _, _, order_date, line_count, _, _, revenue, _ in expected_rows(
        data_dir, "order_totals"
    ):
        if line_count:
            revenues_by_month.setdefault(order_date.date().replace(day=1), []).append(
                revenue
            )

    result = collect_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        month: len(revenues) for month, revenues in revenues_by_month.items()
    }
    for month, count, *quantiles in result:
        sorted_revenues = sorted(revenues_by_month[month])
        tolerance = 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_revenues
            assert (
                bisect_left(sorted_revenues, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(sorted_revenues, value) + tolerance
            )
