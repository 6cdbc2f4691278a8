"""Tests for order ingestion, address changes and price updates, using examples and a row-by-row reference model."""

import uuid
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    parse_ts,
    row_multiset,
    expected_rows,
    create_df,
    collect_rows,
    read_table_rows,
)
from tests.one_by_one import ReferenceDatabase, deduplicate_feed
from tests.shops import (
    ALL_BLOCKED_SHOP,
    EDGE_CASE_SHOP,
    SMALL_SHOP,
    address,
    write_rows,
    write_shop,
)
from tillhouse.changes import addresses, products
from tillhouse.functions.order_ids import order_id_for
from tillhouse.plans import addresses as address_jobs
from tillhouse.plans import orders as order_jobs
from tillhouse.plans import products as product_jobs
from tillhouse.plans.product_totals import ProductTotals
from tillhouse.schema import ADDRESS_CHANGES, PRODUCT_UPDATES, PRODUCTS
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Shop

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def order_request(request_id, customer_id, basket):
    return (request_id, request_id, parse_ts("2023-01-10"), customer_id, basket)


def test_save_orders_reports_first_rejection_reason_and_is_atomic_per_request(
    spark, tmp_path, out_dir
):
    requests = {
        order_request(1, 3, ((99, 1, 1),)): ("blocked_customer", None),
        order_request(2, None, (None,)): ("unknown_customer", None),
        order_request(3, 1, ((99, 1, 1), (1, None, 1), None)): ("null_line_field", 2),
        order_request(4, 1, ((3, 1, 4), (1, 1, 99), (99, 1, 1))): (
            "unknown_product",
            3,
        ),
        order_request(5, 1, ((1, 1, 99),)): ("unknown_characteristic", 1),
        order_request(6, 4, ((1, 0, 1), (1, -1, 1))): None,
        order_request(7, 1, ()): None,
        order_request(8, 1, None): None,
    }
    null_flag_customer = (4, None, "Di", "Moor", "di@shop.example", None, None)
    tables = SMALL_SHOP | {
        "order_requests": [*requests] * 2,
        "customers": [*SMALL_SHOP["customers"], null_flag_customer],
    }
    order_jobs.save_orders(spark, write_shop(tmp_path / "shop", **tables), out_dir)

    rejections = read_table_rows(
        out_dir, "order_rejections", "request_id", "reason", "line_number"
    )
    assert sorted(rejections) == [
        (row[0], *rejection) for row, rejection in requests.items() if rejection
    ]
    assert sorted(read_table_rows(out_dir, "shop_orders", "customer_id")) == [
        (1,),
        (1,),
        (4,),
    ]
    assert sorted(
        read_table_rows(out_dir, "order_details", "product_id", "quantity")
    ) == [(1, -1), (1, 0)]
    assert read_table_rows(out_dir, "product_characteristics") == [(1, 1)]


def test_flag_mode_accepts_orders_from_blocked_customers(spark, tmp_path):
    shop = write_shop(
        tmp_path, **SMALL_SHOP | {"order_requests": [order_request(1, 3, [])]}
    )
    assert (
        order_jobs.validate_orders(spark, shop, on_blocked="flag").first().reason
        is None
    )
    with pytest.raises(ValueError, match="on_blocked"):
        order_jobs.validate_orders(spark, shop, on_blocked="allow")


def test_order_ids_are_distinct_uuids(spark):
    request_ids = create_df(
        spark, "id bigint", [(0,), (1,), (-1,), (2**63 - 1,), (-(2**63),)]
    )
    order_ids = [row[0] for row in request_ids.select(order_id_for("id")).collect()]
    assert len(set(order_ids)) == 5
    assert all(
        str(uuid.UUID(order_id)) == order_id and uuid.UUID(order_id).version == 8
        for order_id in order_ids
    )


def test_save_orders_is_idempotent(spark, awkward_shop, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    first_result = row_multiset(order_jobs.save_orders(spark, awkward_shop, first_dir))
    assert (
        row_multiset(
            order_jobs.save_orders(spark, [first_dir, awkward_shop], second_dir)
        )
        == first_result
    )
    for table in ("shop_orders", "order_details", "product_characteristics"):
        assert Counter(read_table_rows(second_dir, table)) == Counter(
            read_table_rows(first_dir, table)
        )
    new_lines = expected_rows(awkward_shop, "append_new_orders")
    assert Counter(read_table_rows(first_dir, "order_details")) == Counter(
        EDGE_CASE_SHOP["order_details"] + new_lines
    )


@pytest.mark.parametrize(
    "save", [order_jobs.save_orders, order_jobs.save_orders_strict]
)
def test_saved_orders_are_not_rejected_on_rerun(spark, small_shop, tmp_path, save):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    all_blocked_shop = write_shop(tmp_path / "later", **ALL_BLOCKED_SHOP)
    save(spark, small_shop, first_dir)
    assert [
        row.reason
        for row in save(spark, [first_dir, all_blocked_shop], second_dir).collect()
    ] == [None, None]
    assert (
        read_table_rows(second_dir, "order_rejections"),
        len(read_table_rows(second_dir, "shop_orders")),
    ) == ([], 2)


def test_append_new_orders_is_idempotent(spark, small_shop, out_dir):
    for _ in range(2):
        assert order_jobs.append_new_orders(spark, small_shop, out_dir).count() == 3
    assert len(read_table_rows(out_dir, "shop_orders")) == 2


def test_strict_save_releases_links_claimed_by_rejected_requests(spark, tmp_path):
    line_a, line_b = (1, 1, 1), (2, 1, 2)
    requests = [
        order_request(1, 1, [line_a]),
        order_request(2, 1, [line_a, line_b]),
        order_request(3, 3, [line_b]),
        order_request(4, 1, [(3, 1, 1), (3, 2, 1)]),
    ]
    result = order_jobs.save_orders_strict(
        spark, write_shop(tmp_path, **SMALL_SHOP | {"order_requests": requests})
    )
    assert sorted(collect_rows(result)) == [
        (1, False, None, 1),
        (2, False, "duplicate_link", 0),
        (3, True, None, 1),
        (4, False, "duplicate_link", 0),
    ]


def test_strict_save_matches_sequential_reference(spark, awkward_shop, out_dir):
    reference_db = ReferenceDatabase(EDGE_CASE_SHOP)
    ordered_requests = sorted(
        deduplicate_feed(EDGE_CASE_SHOP["order_requests"]),
        key=lambda row: (row[1], row[0]),
    )
    expected_reasons = {
        row[0]: reference_db.save_order(*row, strict=True) for row in ordered_requests
    }

    result = order_jobs.save_orders_strict(spark, awkward_shop, out_dir)
    assert {row.request_id: row.reason for row in result.collect()} == expected_reasons
    assert sorted(read_table_rows(out_dir, "product_characteristics")) == sorted(
        reference_db.rows["product_characteristics"]
    )
    assert len(read_table_rows(out_dir, "order_details")) == len(
        reference_db.rows["order_details"]
    )


def test_product_totals_deduplicate_requests_across_overlapping_increments(
    spark, awkward_shop, out_dir
):
    shop = Shop(spark, awkward_shop)
    validated_df = materialize(
        order_jobs.validate_shop_requests(shop, shop.order_requests)
    )
    summary = ProductTotals(Output(spark, out_dir))
    summary.start(shop.order_details, shop.products)
    for increment, condition in (
        (1, "seq < 120"),
        (1, "seq < 120"),
        (2, "seq > 50"),
        (3, "seq > 50"),
    ):
        summary.merge(validated_df.filter(condition), increment)
    assert row_multiset(summary.totals.read()) == Counter(
        expected_rows(awkward_shop, "refresh_product_totals")
    )


@few_examples
@given(
    writes=st.lists(
        st.tuples(
            st.integers(1, 8),
            st.integers(1, 3),
            st.sampled_from([True, True, False, None]),
        ),
        min_size=20,
    ),
    chance=st.randoms(use_true_random=False),
)
def test_bulk_and_out_of_order_address_merges_match_sequential_reference(
    spark, writes, chance
):
    changes = [address(seq, *write) for seq, write in enumerate(writes)]
    reference_db = ReferenceDatabase(SMALL_SHOP)
    for change in changes:
        reference_db.write_address(change[2:])

    chance.shuffle(changes)
    first_batch, second_batch = (
        create_df(spark, ADDRESS_CHANGES.ddl, batch)
        for batch in (changes[:12], changes[10:])
    )
    target_df = addresses.versioned_addresses(first_batch)
    merged_df = addresses.apply_upserts(
        target_df,
        addresses.merge_changes(
            target_df, addresses.latest_primary_claims(first_batch), second_batch
        ),
    )
    assert row_multiset(
        addresses.single_primary_address(first_batch.union(second_batch))
    ) == Counter(reference_db.rows["addresses"])
    assert row_multiset(merged_df.drop("seq")) == Counter(
        reference_db.rows["addresses"]
    )


def test_unsetting_or_reassigning_primary_address_does_not_restore_previous_primary(
    spark,
):
    writes = [
        (1, 1, True),
        (2, 1, True),
        (2, 1, None),
        (3, 2, True),
        (4, 2, True),
        (4, 3, True),
    ]
    changes = create_df(
        spark,
        ADDRESS_CHANGES.ddl,
        [address(seq, *write) for seq, write in enumerate(writes)],
    )
    flags = addresses.single_primary_address(changes).select("address_id", "is_primary")
    assert dict(collect_rows(flags)) == {1: False, 2: None, 3: False, 4: True}


def test_incremental_address_merge_matches_full_refresh_and_is_idempotent(
    spark, awkward_shop, out_dir
):
    address_jobs.merge_address_increment(
        spark, awkward_shop, out_dir, since="2022-06-01"
    )
    target_df, claims_df = (
        spark.read.parquet(f"{out_dir}/{name}.parquet")
        for name in ("addresses", "primary_claims")
    )
    assert row_multiset(target_df.drop("seq")) == Counter(
        expected_rows(awkward_shop, "single_primary_address")
    )
    assert addresses.merge_changes(
        target_df, claims_df, Shop(spark, awkward_shop).address_changes
    ).isEmpty()


PRICES = st.sampled_from([None, Decimal(0), Decimal(10), Decimal(20)])


@few_examples
@given(
    writes=st.lists(
        st.tuples(
            st.integers(1, 4), st.sampled_from([None, "", "Pot"]), PRICES, PRICES
        ),
        min_size=20,
    )
)
def test_products_and_price_history_match_sequential_reference(spark, writes):
    updates = [
        (seq, parse_ts("2023-01-01"), *write) for seq, write in enumerate(writes)
    ]
    reference_db = ReferenceDatabase(SMALL_SHOP)
    for update in updates:
        reference_db.update_product(*update)

    products_df = create_df(spark, PRODUCTS.ddl, SMALL_SHOP["products"])
    updates_df = create_df(spark, PRODUCT_UPDATES.ddl, updates[::-1] * 2)
    assert row_multiset(
        products.apply_updates(products_df, updates_df).drop("update_count")
    ) == Counter(reference_db.rows["products"])
    assert row_multiset(products.superseded_prices(products_df, updates_df)) == Counter(
        reference_db.rows["price_history"]
    )


def test_replaying_product_updates_is_idempotent(spark, awkward_shop, tmp_path):
    state_dir, history_dir, rerun_dir = (
        str(tmp_path / name) for name in ("state", "history", "again")
    )
    first_result = product_jobs.replay_product_state(
        spark, awkward_shop, state_dir
    ).drop("update_count")
    assert row_multiset(
        product_jobs.replay_product_state(spark, [state_dir, awkward_shop]).drop(
            "update_count"
        )
    ) == row_multiset(first_result)
    assert product_jobs.replay_price_history(spark, [state_dir, awkward_shop]).isEmpty()

    new_history_rows = collect_rows(
        product_jobs.replay_price_history(spark, awkward_shop, history_dir)
    )
    product_jobs.replay_price_history(spark, [history_dir, awkward_shop], rerun_dir)
    assert Counter(read_table_rows(rerun_dir, "price_history")) == Counter(
        EDGE_CASE_SHOP["price_history"] + new_history_rows
    )


def test_incremental_price_history_starts_from_previous_run_prices(
    spark, small_shop, tmp_path, out_dir
):
    update = (4, parse_ts("2023-02-01"), 1, None, None, Decimal(450))
    write_rows(tmp_path / "feeds/product_updates.parquet", PRODUCT_UPDATES, [update])
    product_jobs.replay_price_history(spark, small_shop, out_dir)
    history_df = product_jobs.replay_price_history(
        spark, [tmp_path / "feeds", out_dir, small_shop]
    )
    assert collect_rows(history_df) == [(4, 1, parse_ts("2023-02-01"), 200, 500)]


def test_bulk_reprice_logs_both_previous_prices_once(spark, small_shop, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    assignments = {
        "shipping_price": "least(shipping_price, shipping_price / 2 + 3.995)"
    }
    for data_dir, out_dir in (
        (small_shop, first_dir),
        (small_shop, first_dir),
        ([first_dir, small_shop], second_dir),
    ):
        product_jobs.bulk_reprice(
            spark, data_dir, out_dir, "product_id > 0", assignments, "2023-02-01"
        )
        assert sorted(
            read_table_rows(out_dir, "products", "product_id", "shipping_price")
        ) == [(1, 9), (2, 5), (3, 8)]
        assert read_table_rows(out_dir, "price_history") == [
            (1, 1, parse_ts("2023-02-01"), 10, 20)
        ]


def test_product_change_images_diffs_arbitrary_snapshots(
    spark, small_shop, tmp_path, out_dir
):
    kettle, ladle, _ = SMALL_SHOP["products"]
    new_snapshot = write_shop(
        tmp_path / "newer",
        products=[(1, "kettle", *kettle[2:]), (*ladle[:3], Decimal(16), 9)],
    )
    change_images = product_jobs.product_change_images(
        spark, small_shop, out_dir, new_snapshot, "2023-03-04"
    )
    assert dict(collect_rows(change_images.select("product_id", "price_changed"))) == {
        1: False,
        2: True,
    }
    assert read_table_rows(out_dir, "price_history") == [
        (1, 2, parse_ts("2023-03-04"), 5, 15)
    ]
