"""Tests for inserts, updates and constraint checks on typed rows."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.helpers import parse_ts, row_multiset, create_df, collect_rows
from tests.shops import PASSWORD
from tillhouse.operators import constraints
from tillhouse.operators.writes import (
    apply_defaults,
    assign_identity,
    change_images,
    conform_to_schema,
    update_where,
)
from tillhouse.schema import CUSTOMERS, ORDER_STATUSES, PRODUCTS, SHOP_ORDERS
from tillhouse.sources.batch_folders import create_empty_df
from tillhouse.sources.tables import append_rows, create_literal_df, read_table

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email"]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    omitted_df = create_literal_df(
        spark, [(1, "Ada", "Reed", "a@shop.example")], CUSTOMERS, CUSTOMER_COLUMNS
    )
    explicit_null_df = omitted_df.selectExpr("*", "boolean(NULL) AS is_blocked")
    columns = ["created_at", "is_blocked", "password_text"]
    assert collect_rows(
        apply_defaults(omitted_df, CUSTOMERS, "2023-01-02").select(columns)
    ) == [(parse_ts("2023-01-02"), False, None)]
    assert collect_rows(
        apply_defaults(explicit_null_df, CUSTOMERS, "2023-01-02").select(columns)
    ) == [(parse_ts("2023-01-02"), None, None)]
    assert apply_defaults(omitted_df, CUSTOMERS).first().created_at > parse_ts(
        "2024-01-01"
    )


def test_insert_fails_on_missing_required_columns(spark):
    with pytest.raises(ValueError, match="last_name, email"):
        conform_to_schema(
            create_literal_df(spark, [(1, "Ada")], CUSTOMERS, CUSTOMER_COLUMNS[:2]),
            CUSTOMERS,
        )


def test_rows_are_appended_by_column_name(spark, out_dir):
    append_rows(
        create_literal_df(
            spark, [("a", 1, parse_ts("2022-05-06"), "Shipped")], SHOP_ORDERS
        ),
        out_dir,
        SHOP_ORDERS,
    )
    reordered_df = create_literal_df(
        spark,
        [("Unpaid", 2, "b")],
        SHOP_ORDERS,
        ["order_status", "customer_id", "order_id"],
    )
    append_rows(reordered_df, out_dir, SHOP_ORDERS, now="2023-01-01 12:00")
    assert sorted(collect_rows(read_table(spark, out_dir, SHOP_ORDERS))) == [
        ("a", 1, parse_ts("2022-05-06"), "Shipped"),
        ("b", 2, parse_ts("2023-01-01 12:00"), "Unpaid"),
    ]


def test_identity_starts_at_one_or_after_max_existing_id(spark):
    new_df = create_df(spark, "seq bigint", [(30,), (10,)])
    assert dict(
        collect_rows(
            assign_identity(new_df, "id", ["seq"], create_empty_df(spark, "id bigint"))
        )
    ) == {10: 1, 30: 2}
    assert dict(
        collect_rows(assign_identity(new_df, "id", ["seq"], spark.range(8)))
    ) == {10: 8, 30: 9}


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = create_df(
        spark, "hit boolean, a int, b int", [(True, 1, 2), (False, 3, 4), (None, 5, 6)]
    )
    swapped_df = update_where(df, "hit", {"a": "b", "b": "a", "hit": "false"})
    assert row_multiset(swapped_df) == Counter(
        [(False, 2, 1), (False, 3, 4), (None, 5, 6)]
    )
    with pytest.raises(ValueError, match="unknown columns: c"):
        update_where(df, "hit", {"c": "1"})


def test_change_images_pair_changed_rows_and_treat_nulls_as_equal(spark):
    before_df = create_df(
        spark, "id int, note string", [(1, None), (2, None), (3, "a"), (4, "gone")]
    )
    after_df = create_df(
        spark, "id int, note string", [(1, None), (2, ""), (3, "a "), (5, "new")]
    )
    assert row_multiset(change_images(before_df, after_df, ["id"])) == Counter(
        [(2, None, ""), (3, "a", "a ")]
    )


def test_null_violations_report_each_column_and_exclude_secrets(spark):
    df = create_df(spark, CUSTOMERS.ddl, [(1, None, "", None, None, PASSWORD, None)])
    violations_df = constraints.null_violations(df, CUSTOMERS)
    assert [row.column_name for row in violations_df.collect()] == [
        "last_name",
        "email",
    ]
    assert "password_text" not in violations_df.columns


def test_type_violations_detect_too_long_malformed_and_out_of_range_values(spark):
    ddl = "product_id bigint, product_name string, shipping_price string, selling_price decimal(20,3), category_id int"
    rows = [
        (1, "🌿" * 50 + "  ", "1.50", Decimal("99999999.994"), 1),
        (2, "x" * 51, "1,50", Decimal("99999999.995"), 1),
    ]
    violations_df = constraints.type_violations(
        create_df(spark, ddl, rows), PRODUCTS
    ).select("product_id", "column_name", "kind")
    assert collect_rows(violations_df) == [
        (2, "product_name", "too_long"),
        (2, "shipping_price", "bad_form"),
        (2, "selling_price", "out_of_range"),
    ]


def test_keys_compare_exactly_and_unique_text_ignores_case_and_trailing_spaces(spark):
    df = create_df(
        spark,
        "a int, email string",
        [(1, "É@x"), (1, "é@X  "), (1, " é@x"), (1, " é@x"), (2, "e@x")],
    )
    assert collect_rows(constraints.primary_key_violations(df, ["a", "email"])) == [
        (1, " é@x", 2)
    ]
    assert sorted(collect_rows(constraints.unique_violations(df, "email"))) == [
        (" é@x", 2),
        ("é@x", 2),
    ]


def test_null_foreign_key_is_not_a_violation(spark):
    df = create_df(spark, "id int, parent int", [(1, None), (2, 1), (3, 9), (3, 9)])
    assert collect_rows(constraints.foreign_key_violations(df, "parent", df, "id")) == [
        (3, 9),
        (3, 9),
    ]


def test_allowed_values_ignore_case_and_trailing_spaces_only(spark):
    df = create_df(
        spark,
        "status string",
        [("SHIPPED ",), (" Shipped",), ("",), (None,), ("Shipped\t",)],
    )
    violations_df = constraints.allowed_value_violations(df, "status", ORDER_STATUSES)
    assert sorted(collect_rows(violations_df)) == [("",), (" Shipped",), ("Shipped\t",)]
