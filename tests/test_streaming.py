"""Tests that streaming results match batch results despite late data, duplicates, restarts and mid-batch failures."""

import os
from collections import Counter
from decimal import Decimal
from itertools import count

import pytest

from tests.helpers import parse_ts, row_multiset, expected_rows, collect_rows
from tests.shops import (
    ALL_BLOCKED_SHOP,
    EDGE_CASE_SHOP,
    PASSWORD,
    SMALL_SHOP,
    write_rows,
    write_shop,
)
from tillhouse.reports import queries
from tillhouse.schema import CUSTOMERS, ORDER_REQUESTS, PRODUCT_UPDATES
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.output import Output
from tillhouse.sources.tables import Shop
from tillhouse.streaming.addresses import PrimaryAddressUpserts
from tillhouse.streaming.imports import ImportStaging
from tillhouse.streaming.orders import CoPurchaseCounts, DailyBestSellers, OrderIntake
from tillhouse.streaming.pricing import RequestPricing
from tillhouse.streaming.products import PriceHistoryCapture, ProductUpserts

MERGING_JOBS = {
    OrderIntake: "stream_order_intake",
    DailyBestSellers: "stream_daily_best_sellers",
    CoPurchaseCounts: "stream_co_purchase_counts",
    PrimaryAddressUpserts: "stream_primary_address",
    ProductUpserts: "stream_product_upserts",
    PriceHistoryCapture: "stream_price_history",
    RequestPricing: "stream_request_pricing",
}


def deliver_feed_batch(job, inbox, batch_id):
    """Write the first or second half of each feed to the inbox. The second batch redelivers some earlier rows."""
    for feed in job.feeds:
        rows = EDGE_CASE_SHOP[feed.name]
        if job is PriceHistoryCapture:
            rows = sorted(rows, key=lambda row: row[0])
        mid = len(rows) // 2
        write_rows(
            inbox / feed.name / f"{batch_id}.parquet",
            feed,
            rows[mid:] + rows[:50] if batch_id else rows[:mid],
        )


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_restart_completes_partially_written_batch(
    spark, awkward_shop, tmp_path, out_dir, monkeypatch, job
):
    inbox = tmp_path / "inbox"
    original_append = BatchTable.append
    call_counter = count()

    def write_one_table_then_fail(table, *args):
        if next(call_counter) == 0:
            original_append(table, *args)
        raise InterruptedError("stopped")

    deliver_feed_batch(job, inbox, 0)
    job.caught_up(spark, awkward_shop, out_dir, str(inbox))
    deliver_feed_batch(job, inbox, 1)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(BatchTable, "append", write_one_table_then_fail)
        job.caught_up(spark, awkward_shop, out_dir, str(inbox))
    result_df = job.caught_up(spark, awkward_shop, out_dir, str(inbox)).result()
    assert row_multiset(result_df) == Counter(
        expected_rows(awkward_shop, MERGING_JOBS[job])
    )


def test_file_backlog_is_read_in_place_in_bounded_batches(
    spark, awkward_shop, tmp_path, out_dir
):
    for part in range(5):
        path = tmp_path / "order_requests.parquet" / f"{part}.parquet"
        write_rows(path, ORDER_REQUESTS, EDGE_CASE_SHOP["order_requests"][part::5])
    for _ in range(2):
        job = OrderIntake.caught_up(
            spark, [tmp_path, awkward_shop], out_dir, None, batch_bytes=1
        )
    assert job.orders.batches == 5 and not os.path.exists(f"{out_dir}/deliveries")
    assert row_multiset(job.result()) == Counter(
        expected_rows(awkward_shop, "stream_order_intake")
    )
    assert row_multiset(job.links.read()) == Counter(
        row[:2] for row in expected_rows(awkward_shop, "link_product_characteristics")
    )


@pytest.mark.parametrize(
    "stopped_at",
    ["order_details", "product_characteristics", "order_rejections", "shop_orders"],
)
def test_order_intake_is_atomic_at_every_failure_point(
    spark, tmp_path, out_dir, monkeypatch, stopped_at
):
    inbox = str(tmp_path / "inbox")
    original_write_once = Output.write_once
    write_rows(
        f"{inbox}/order_requests/0.parquet",
        ORDER_REQUESTS,
        SMALL_SHOP["order_requests"],
    )
    initial_shop = write_shop(tmp_path / "before", **SMALL_SHOP)
    all_blocked_shop = write_shop(tmp_path / "after", **ALL_BLOCKED_SHOP)

    def fail_on_target_table(output, path, write):
        if path.endswith(f"/{stopped_at}/batch=0"):
            raise InterruptedError("stopped")
        return original_write_once(output, path, write)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(Output, "write_once", fail_on_target_table)
        OrderIntake.caught_up(spark, initial_shop, out_dir, inbox)
    failed_job = OrderIntake(Shop(spark, initial_shop), Output(spark, out_dir))
    assert (
        failed_job.result().isEmpty() and failed_job.live_shop().order_details.isEmpty()
    )

    resumed_job = OrderIntake.caught_up(spark, all_blocked_shop, out_dir, inbox)
    outcomes_df = resumed_job.result().select("request_id", "reason", "line_count")
    assert sorted(collect_rows(outcomes_df)) == [(1, None, 1), (2, None, 2)]


def test_streamed_order_appears_in_reports_and_counts_toward_profit_once_approved(
    spark, tmp_path, out_dir
):
    order_tables = {
        "shop_orders": [("a", 1, parse_ts("2023-01-02"), "Received")],
        "order_details": [("a", 3, 7)],
    }
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, **order_tables)
    intake = OrderIntake.caught_up(spark, shop, out_dir, None)

    def get_profit():
        return (
            queries.period_profit(spark, [out_dir, shop], "2023-01-01", "2023-02-01")
            .first()
            .profit
        )

    assert collect_rows(queries.best_sellers(spark, [out_dir, shop])) == [
        ("Tray", 7),
        ("Kettle", 4),
        ("Ladle", 1),
    ]
    assert get_profit() is None
    intake.set_status("Payment Approved", "true")
    assert get_profit() == 4 * 10 + 10
    intake.set_status("Shipped", "customer_id = 2")
    assert (get_profit(), intake.live_shop().orders.count()) == (2 * 10, 3)
    with pytest.raises(ValueError, match="unknown status"):
        intake.set_status("Lost", "true")


def test_late_price_update_is_quarantined(spark, small_shop, tmp_path, out_dir):
    def make_update(seq, product_id, price):
        return (seq, parse_ts("2023-01-01"), product_id, None, None, Decimal(price))

    inbox = tmp_path / "inbox"
    for batch_id, rows in enumerate(
        [
            [make_update(5, 1, 30)],
            [make_update(3, 1, 99), make_update(4, 2, 16), make_update(6, 1, 20)],
        ]
    ):
        path = inbox / PRODUCT_UPDATES.name / f"{batch_id}.parquet"
        write_rows(path, PRODUCT_UPDATES, rows)
        if batch_id:
            # A late-arriving file must still be read, even if its modification time is a month old.
            os.utime(path, (path.stat().st_mtime - 30 * 86_400,) * 2)
        history_df = PriceHistoryCapture.caught_up(
            spark, small_shop, out_dir, str(inbox)
        ).result()
    assert dict(collect_rows(history_df.select("seq", "selling_price"))) == {
        4: 15,
        5: 20,
        6: 30,
    }
    late_table = PriceHistoryCapture(
        Shop(spark, small_shop), Output(spark, out_dir)
    ).late
    assert collect_rows(late_table.read()) == [make_update(3, 1, 99)]


def test_staging_resumes_after_restart_and_does_not_store_passwords(
    spark, awkward_shop, tmp_path, out_dir
):
    for batch_id in range(2):
        deliver_feed_batch(ImportStaging, tmp_path / "inbox", batch_id)
        result_df = ImportStaging.caught_up(
            spark, awkward_shop, out_dir, str(tmp_path / "inbox")
        ).result()
    assert row_multiset(result_df) == Counter(
        expected_rows(awkward_shop, "stream_import_staging")
    )
    assert PASSWORD not in str(spark.read.parquet(f"{out_dir}/staging").collect())

    job = ImportStaging(Shop(spark, awkward_shop), Output(spark, out_dir))
    staged_rows = set(
        collect_rows(job.staged(CUSTOMERS).drop("sent_at", "target_table"))
    )
    loadable_rows = {
        (seq, *row)
        for seq, reason, _, *row in expected_rows(awkward_shop, "load_customers")
        if reason is None
    }
    assert loadable_rows < staged_rows
    assert job.quarantine().count() == sum(
        row.row_count for row in result_df.collect() if row.outcome != "staged"
    )
