"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import parse_ts, collect_rows
from tests.shops import SMALL_SHOP, address, write_shop
from tillhouse.audits import queries as audits
from tillhouse.plans.exports import export_product_catalog
from tillhouse.reports import queries

KETTLE = SMALL_SHOP["products"][:1]
# Address 1 is primary, then address 2 until its flag is cleared. The last change is backdated to before the one it ends.
ADDRESS_MOVES = [
    address(1, 1, 1, True, parse_ts("2022-01-10")),
    address(2, 2, 1, True, parse_ts("2022-01-20")),
    address(3, 2, 1, False, parse_ts("2022-01-30")),
    address(4, 3, 1, True, parse_ts("2022-02-10")),
    address(5, 3, 1, None, parse_ts("2022-02-05")),
]


def order(order_id, order_date, status="Payment Approved", customer_id=1):
    return (order_id, customer_id, parse_ts(order_date), status)


def price_history_row(seq, changed_at, selling_price):
    return (seq, 1, parse_ts(changed_at), Decimal(10), Decimal(selling_price))


def test_order_uses_primary_address_as_of_order_date(spark, tmp_path):
    days = ["2022-01-09", "2022-01-10", "2022-01-25", "2022-01-30", "2022-02-11"]
    shop = write_shop(
        tmp_path,
        address_changes=ADDRESS_MOVES * 2,
        shop_orders=[order(day, day) for day in days],
    )
    address_by_order = dict(
        collect_rows(
            queries.order_primary_address(spark, shop).select("order_id", "address_id")
        )
    )
    assert [address_by_order[day] for day in days] == [None, 1, 2, None, None]


def test_primary_address_periods_end_at_next_change_and_exclude_empty_intervals(
    spark, tmp_path
):
    periods_df = queries.primary_address_periods(
        spark, write_shop(tmp_path, address_changes=ADDRESS_MOVES * 2)
    )
    assert sorted(
        collect_rows(periods_df.select("address_id", "valid_from", "valid_to"))
    ) == [
        (1, parse_ts("2022-01-10"), parse_ts("2022-01-20")),
        (2, parse_ts("2022-01-20"), parse_ts("2022-01-30")),
    ]


def test_price_change_windows_include_start_and_exclude_end(spark, tmp_path):
    days = ["2022-03-02", "2022-03-03", "2022-03-10", "2022-03-16", "2022-03-17"]
    shop = write_shop(
        tmp_path,
        products=KETTLE,
        price_history=[
            price_history_row(1, "2022-02-01", 25),
            price_history_row(2, "2022-03-10", 25),
        ],
        shop_orders=[order(day, day) for day in days],
        order_details=[(day, 1, 10**i) for i, day in enumerate(days)],
    )
    assert collect_rows(queries.price_change_effect(spark, shop)) == [
        (2, 1, parse_ts("2022-03-10"), 25, 20, 10, 1100)
    ]


def test_price_range_ignores_zero_duration_prices(spark, tmp_path):
    history = [
        price_history_row(1, "2022-12-02", 5),
        price_history_row(2, "2022-12-12", 50),
        price_history_row(3, "2022-12-12", 999),
    ]
    (row,) = collect_rows(
        queries.price_range_30_days(
            spark, write_shop(tmp_path, products=KETTLE, price_history=history)
        )
    )
    assert row == (1, 20, 50, pytest.approx((10 * 50 + 20 * 20) / 30), 3)


def test_customer_summary_computes_median_gap_in_calendar_days(spark, tmp_path):
    timestamps = [
        "2022-01-01 23:00",
        "2022-01-02 01:00",
        "2022-01-02 09:00",
        "2022-01-06",
        "2022-01-16",
    ]
    shop = write_shop(
        tmp_path,
        customers=SMALL_SHOP["customers"][:2],
        products=KETTLE,
        shop_orders=[
            order(ts, ts, "Unpaid" if i else "payment approved")
            for i, ts in enumerate(timestamps)
        ],
        order_details=[(ts, 1, 3) for ts in timestamps],
    )
    assert sorted(collect_rows(queries.customer_order_summary(spark, shop))) == [
        (1, 5, parse_ts(timestamps[0]), parse_ts(timestamps[-1]), (1 + 4) / 2, 30),
        (2, 0, None, None, None, 0),
    ]


def test_event_delay_is_relative_to_max_timestamp_of_lower_seqs(spark, tmp_path):
    audit_df = audits.feed_delivery_audit(
        spark,
        write_shop(tmp_path, address_changes=[*ADDRESS_MOVES[3:], ADDRESS_MOVES[4]]),
    )
    assert sorted(collect_rows(audit_df)) == [
        (
            "address_changes",
            date(2022, 2, 5),
            2,
            1,
            1,
            timedelta(days=5).total_seconds(),
        ),
        ("address_changes", date(2022, 2, 10), 1, 1, 0, 0),
    ]


def test_duplicate_order_requires_same_lines_within_ten_minutes_of_previous(
    spark, tmp_path
):
    minutes = {"a": "00:00", "b": "10:00", "c": "15:00", "d": "20:01"}
    lines = [(order_id, product_id, 1) for order_id in "abcde" for product_id in (1, 2)]
    orders = [
        order(order_id, f"2022-01-01 12:{minute}")
        for order_id, minute in minutes.items()
    ]
    other_customer_order = order("e", "2022-01-01 12:01", customer_id=2)
    shop = write_shop(
        tmp_path,
        shop_orders=[*orders, other_customer_order],
        order_details=[*lines, ("c", 2, 1)],
    )
    assert collect_rows(audits.duplicate_orders(spark, shop)) == [
        ("b", 1, parse_ts("2022-01-01 12:10"), "a")
    ]


def test_duplicate_product_characteristic_is_counted_once(spark, tmp_path):
    order_tables = {
        "shop_orders": [order("a", "2022-01-01")],
        "order_details": [("a", 1, 2)],
    }
    shop = write_shop(
        tmp_path, **SMALL_SHOP, **order_tables, product_characteristics=[(1, 1), (1, 1)]
    )
    assert collect_rows(queries.profit_by_characteristic(spark, shop)) == [
        (1, "Shade", "Shade 1", 1, 2, 20)
    ]
    assert min(collect_rows(export_product_catalog(spark, shop)))[-2:] == (
        1,
        "Shade=Shade 1",
    )
