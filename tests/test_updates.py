"""Tests for constraint-checked updates and the retention job, on a dataset small enough to verify by hand."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import parse_ts, collect_rows, read_table_rows
from tests.shops import SMALL_SHOP, write_shop
from tillhouse.changes.updates import Statement
from tillhouse.cli import main
from tillhouse.plans.products import bulk_reprice
from tillhouse.plans.retention import archive_and_erase
from tillhouse.plans.shop_batch import run_shop_batch
from tillhouse.plans.updates import apply_checked_updates
from tillhouse.reports import queries

ORDERS = {
    "shop_orders": [
        ("a", 1, parse_ts("2022-03-01"), "Received"),
        ("b", 2, parse_ts("2022-03-01"), "shipped "),
    ],
    "order_details": [("a", 1, 2), ("a", 1, 2), ("b", 2, 1)],
    "product_characteristics": [(1, 1), (1, 2), (2, 1)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("ordered"), **SMALL_SHOP, **ORDERS)


def collect_reasons(outcomes_df):
    return {
        (statement_no, row_key): reason
        for statement_no, row_key, reason, _ in collect_rows(outcomes_df)
    }


def test_profit_report_includes_approved_order(spark, shop, out_dir):
    assignments = {"order_status": "'Payment Approved'"}
    statement = {
        "table": "shop_orders",
        "condition": "order_id = 'a'",
        "assignments": assignments,
    }
    main(
        [
            "apply_checked_updates",
            "--data",
            shop,
            "--out",
            out_dir,
            "--statements",
            json.dumps(statement),
        ]
    )
    assert collect_rows(queries.period_profit(spark, [out_dir, shop])) == [(40,)]


def test_updates_enforce_uniqueness_and_parent_and_child_referential_integrity(
    spark, shop, out_dir
):
    statements = [
        Statement("products", "true", {"product_id": "product_id + 10"}),
        Statement(
            "product_characteristics",
            "characteristic_id = 1",
            {"characteristic_id": "2"},
        ),
        Statement(
            "customers",
            "email RLIKE '^.{2,3}@'",
            {"email": "if(customer_id = 1, 'BEN@shop.example ', 'x@y')"},
        ),
        Statement(
            "order_details",
            "true",
            {"product_id": "product_id + 12", "quantity": "quantity * 2"},
        ),
    ]
    assert collect_reasons(apply_checked_updates(spark, shop, out_dir, statements)) == {
        **{(1, "1"): "referenced", (1, "2"): "referenced", (1, "3"): None},
        **{(2, "1,1"): "duplicate", (2, "2,1"): None},
        **{(3, "1"): "duplicate", (3, "2"): None, (3, "3"): "duplicate"},
        **{(4, "a,1"): None, (4, "b,2"): "orphan"},
    }
    assert sorted(read_table_rows(out_dir, "order_details")) == [
        ("a", 13, 4),
        ("a", 13, 4),
        ("b", 2, 1),
    ]
    assert sorted(read_table_rows(out_dir, "product_characteristics")) == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]
    assert (3, "3", '{"email":"x@y"}') in read_table_rows(
        out_dir, "refused_updates", "statement_no", "row_key", "proposed"
    )


def test_triggers_fire_once_for_accepted_rows_only(spark, shop, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    statements = [
        Statement(
            "products",
            "true",
            {"selling_price": "elt(int(product_id), '21.005', '1e3', NULL)"},
        ),
        Statement(
            "products", "product_id = 1", {"shipping_price": "shipping_price + 1"}
        ),
        Statement("addresses", "address_id = 1", {"is_primary": "true"}),
        Statement("category_characteristics", "true", {"category_id": "2"}),
    ]
    reasons = collect_reasons(
        apply_checked_updates(spark, shop, first_dir, statements, "2023-02-01")
    )
    assert [reasons[1, key] for key in "123"] == [None, "unfit", "missing"]
    assert apply_checked_updates(
        spark, [first_dir, shop], second_dir, statements, "2023-02-01"
    ).isEmpty()
    for folder in first_dir, second_dir:
        expected_history = [
            (1, 1, parse_ts("2023-02-01"), 10, 20),
            (2, 1, parse_ts("2023-02-01"), 10, Decimal("21.01")),
        ]
        assert sorted(read_table_rows(folder, "price_history")) == expected_history
        assert dict(
            read_table_rows(folder, "addresses", "address_id", "is_primary")
        ) == {1: True, 2: False, 3: False, 4: True}
        assert [
            (row[0], row[-1])
            for row in read_table_rows(folder, "categories")
            if row[-1]
        ] == [(2, [3])]


@pytest.mark.parametrize(
    "table, column",
    [("customers", "password_text"), ("products", "colour"), ("carts", "id")],
)
def test_statement_requires_known_table_and_assignable_column(table, column):
    with pytest.raises(ValueError, match=table):
        Statement(table, "true", {column: "1"})


def test_repricing_rejects_null_price_and_unknown_category(spark, shop, out_dir):
    assignments = {
        "selling_price": "nullif(product_id, 1)",
        "category_id": "product_id * 5",
    }
    bulk_reprice(spark, shop, out_dir, "true", assignments)
    assert dict(read_table_rows(out_dir, "refused_updates", "row_key", "reason")) == {
        "1": "missing",
        "3": "orphan",
    }
    assert sorted(
        read_table_rows(out_dir, "products", "selling_price", "category_id")
    ) == [(2, 10), (18, 3), (20, 1)]


def test_erased_accounts_retain_only_ids_and_are_not_restored_by_replayed_changes(
    spark, shop, tmp_path, out_dir
):
    assert sorted(
        collect_rows(archive_and_erase(spark, shop, out_dir, cutoff="2022-06-01"))
    ) == [
        ("customers", "1", "referenced", 0),
        ("customers", "2", "erased", 1),
        ("customers", "3", "erased", 1),
        ("shop_orders", "b", "archived", 1),
    ]
    assert (
        read_table_rows(out_dir, "order_details")
        + read_table_rows(out_dir, "archived_order_details")
        == ORDERS["order_details"]
    )
    assert not [
        path
        for path in Path(out_dir).glob("*.parquet")
        if "ben@" in str(read_table_rows(out_dir, path.stem))
    ]
    run_shop_batch(spark, [out_dir, shop], str(tmp_path / "later"))
    assert sorted(read_table_rows(tmp_path / "later", "addresses", "address_id")) == [
        (1,),
        (2,),
    ]
