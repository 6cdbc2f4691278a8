"""End-to-end tests for the jobs that process all ten tables, from the CLI to the output files."""

import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests import one_by_one
from tests.helpers import (
    parse_ts,
    row_multiset,
    expected_rows,
    collect_rows,
    read_table_rows,
)
from tests.shops import (
    EDGE_CASE_SHOP,
    SMALL_SHOP,
    address,
    import_row,
    write_rows,
    write_shop,
)
from tillhouse.cli import build_parser, main
from tillhouse.commands import COMMANDS
from tillhouse.plans import exports, loads, migration, shop_batch
from tillhouse.schema import (
    ADDRESS_CHANGES,
    ORDER_REQUESTS,
    PRODUCT_UPDATES,
    BASE_TABLES,
    TABLES,
)
from tillhouse.sources.output import Output


def parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def test_small_shop_end_to_end(spark, small_shop, out_dir, capsys):
    input_mtimes = parquet_mtimes(small_shop)
    period_args = [
        "--start",
        "2023-01-01",
        "--end",
        "2023-01-31",
        "--statuses",
        "Received",
        "Shipped",
    ]
    trend_args = ["--product-id", "1", "--as-of", "2023-01-20"]
    main(
        [
            "run_shop_batch",
            "--data",
            small_shop,
            "--out",
            out_dir,
            *trend_args,
            *period_args,
        ]
    )
    reports_dir = f"{out_dir}/reports"

    assert "price_history" in capsys.readouterr().out
    assert parquet_mtimes(small_shop) == input_mtimes
    assert dict(read_table_rows(out_dir, "addresses", "address_id", "is_primary")) == {
        1: False,
        2: True,
        3: False,
        4: True,
    }
    assert sorted(read_table_rows(out_dir, "product_characteristics")) == [
        (1, 1),
        (1, 2),
        (2, 3),
    ]
    assert min(read_table_rows(out_dir, "products")) == (
        1,
        "Copper Kettle",
        200,
        500,
        1,
    )
    assert read_table_rows(out_dir, "order_rejections") == []

    assert sorted(
        read_table_rows(reports_dir, "active_customer_orders", "customer_id")
    ) == [(1,), (2,)]
    assert read_table_rows(reports_dir, "product_orders_by_category", "product_id") == [
        (1,),
        (1,),
    ]
    assert read_table_rows(reports_dir, "best_sellers") == [
        ("Copper Kettle", 4),
        ("Ladle", 1),
    ]
    assert read_table_rows(reports_dir, "co_purchased_products") == [
        (1, "Copper Kettle", 2, "Ladle", 1)
    ]
    assert read_table_rows(reports_dir, "price_trend") == [
        (1, 1, parse_ts("2023-01-11"), 10, 20, None),
        (2, 1, parse_ts("2023-01-12"), 10, 500, 20),
    ]
    assert read_table_rows(reports_dir, "period_profit") == [(4 * 300 + 10,)]

    assert spark.table("active_customer_orders").count() == 2
    result_df = spark.sql(
        "SELECT product_name FROM product_orders_by_category(2, TIMESTAMP_NTZ '2023-01-10')"
    )
    assert collect_rows(result_df) == [("Ladle",)]


def test_incremental_batch_builds_on_previous_output(spark, small_shop, tmp_path):
    first_dir, second_dir, feeds_dir = (
        tmp_path / name for name in ("first", "second", "feeds")
    )
    late_update, on_time_update = (
        (seq, parse_ts("2023-02-01"), 1, None, None, Decimal(price))
        for seq, price in ((0, 7), (4, 450))
    )
    new_request = (3, 3, parse_ts("2023-02-01"), 2, [(3, 1, 1)])
    write_rows(
        feeds_dir / "address_changes.parquet",
        ADDRESS_CHANGES,
        [address(5, 5, 1, True), address(6, 3, 2, None)],
    )
    write_rows(
        feeds_dir / "product_updates.parquet",
        PRODUCT_UPDATES,
        [late_update, on_time_update],
    )
    write_rows(
        feeds_dir / "order_requests.parquet",
        ORDER_REQUESTS,
        [SMALL_SHOP["order_requests"][1], new_request],
    )

    shop_batch.run_shop_batch(spark, small_shop, str(first_dir))
    shop_batch.run_shop_batch(spark, [feeds_dir, first_dir], str(second_dir))
    primary_flags = dict(
        read_table_rows(second_dir, "addresses", "address_id", "is_primary")
    )
    assert primary_flags == {1: False, 2: False, 3: None, 4: True, 5: True}
    assert dict(
        read_table_rows(second_dir, "price_history", "seq", "selling_price")
    ) == {1: 20, 2: 500, 4: 500}
    assert read_table_rows(second_dir, "late_updates") == [late_update]
    assert (
        len(read_table_rows(second_dir, "shop_orders")),
        len(read_table_rows(second_dir, "order_details")),
    ) == (3, 4)


def test_addresses_are_independent_of_batch_boundaries(
    spark, small_shop, awkward_shop, tmp_path
):
    changes = EDGE_CASE_SHOP["address_changes"]
    previous_dirs = []
    for day, batch in enumerate(
        [changes[:250], changes[200:450], changes[400:] + changes[:30]]
    ):
        write_rows(
            tmp_path / f"feeds{day}/address_changes.parquet", ADDRESS_CHANGES, batch
        )
        shop_batch.run_shop_batch(
            spark,
            [tmp_path / f"feeds{day}", *previous_dirs, small_shop],
            str(tmp_path / f"day{day}"),
        )
        previous_dirs = [tmp_path / f"day{day}"]
    assert Counter(read_table_rows(previous_dirs[0], "addresses")) == Counter(
        expected_rows(awkward_shop, "single_primary_address")
    )


def test_batch_after_load_preserves_imported_address_and_primary_flag(spark, tmp_path):
    address_fields = {
        "address_line1": "2 New Row",
        "city": "Eastwick",
        "country": "Arland",
        "zipcode": "1",
    }
    imported_row = import_row(
        1, "addresses", customer_id=1, is_primary=1, **address_fields
    )
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, import_rows=[imported_row])
    conflicting_change = address(9, 5, 2, True)
    load_dir = str(tmp_path / "loaded")
    batch_dir = str(tmp_path / "after")
    write_rows(
        tmp_path / "feeds/address_changes.parquet",
        ADDRESS_CHANGES,
        [*SMALL_SHOP["address_changes"], conflicting_change],
    )

    loads.load_addresses(spark, shop, load_dir)
    shop_batch.run_shop_batch(spark, [tmp_path / "feeds", load_dir, shop], batch_dir)
    rows = sorted(
        read_table_rows(
            batch_dir, "addresses", "address_id", "customer_id", "is_primary"
        )
    )
    assert rows == [
        (1, 1, False),
        (2, 1, False),
        (3, 2, False),
        (4, 3, True),
        (5, 1, True),
    ]
    assert read_table_rows(batch_dir, "clashing_address_changes") == [
        conflicting_change
    ]


def test_interrupted_batch_resumes_without_lost_or_duplicate_rows(
    spark, awkward_shop, out_dir, monkeypatch
):
    original_publish = Output.publish

    def fail_on_order_details(output, name, df):
        if name == "order_details":
            raise InterruptedError
        return original_publish(output, name, df)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Output, "publish", fail_on_order_details)
        shop_batch.run_shop_batch(spark, awkward_shop, out_dir)
    published_mtimes = parquet_mtimes(out_dir)

    counts_df = shop_batch.run_shop_batch(spark, awkward_shop, out_dir)
    assert row_multiset(counts_df) == Counter(
        expected_rows(awkward_shop, "run_shop_batch")
    )
    assert (
        published_mtimes and published_mtimes.items() <= parquet_mtimes(out_dir).items()
    )


@pytest.mark.parametrize("as_of", [None, datetime(2023, 1, 3)])
def test_replay_all_feeds_matches_sequential_writes(
    spark, awkward_shop, out_dir, as_of
):
    reference_db, rejected_writes = one_by_one.replay(
        EDGE_CASE_SHOP, awkward_shop, as_of or datetime.max
    )
    counts = {
        row.table_name: row
        for row in shop_batch.replay_all_feeds(
            spark, awkward_shop, out_dir, as_of
        ).collect()
    }

    def normalize_row(table, row):
        if table == "categories":
            return row[:3]
        if isinstance(row[0], str) and uuid.UUID(row[0]).version == 8:
            hex_digits = row[0].replace("-", "")
            return (
                int.from_bytes(
                    bytes.fromhex(hex_digits[15] + hex_digits[17:]), signed=True
                ),
                *row[1:],
            )
        return row

    assert Counter(
        read_table_rows(out_dir, "refused_writes", "feed", "seq", "reason")
    ) == Counter(rejected_writes)
    assert sum(row.writes_refused for row in counts.values()) == len(rejected_writes)
    for table in TABLES:
        actual = Counter(
            normalize_row(table, row) for row in read_table_rows(out_dir, table)
        )
        assert actual == Counter(
            normalize_row(table, row) for row in reference_db.rows[table]
        )
        assert counts[table].rows_after == len(reference_db.rows[table])


def test_replay_rejects_as_of_before_snapshot(spark, small_shop):
    with pytest.raises(ValueError, match="before their snapshot"):
        shop_batch.replay_all_feeds(spark, small_shop, as_of="2021-06-01")


def test_restored_tables_match_originals(spark, awkward_shop, empty_shop, out_dir):
    profile = row_multiset(
        migration.restore_from_text_dump(spark, awkward_shop, out_dir)
    )
    for table in BASE_TABLES:
        assert sorted(map(str, read_table_rows(out_dir, table.name))) == sorted(
            map(str, read_table_rows(awkward_shop, table.name))
        )
    assert (
        row_multiset(
            migration.restore_from_text_dump(
                spark, empty_shop, dump_dir=f"{out_dir}/dump"
            )
        )
        == profile
    )


def test_every_order_line_is_published_or_quarantined_and_month_can_be_republished(
    spark, awkward_shop, tmp_path, out_dir
):
    before = exports.publish_order_line_facts(spark, awkward_shop, out_dir).collect()
    tables = exports.OrderLineFacts(Output(spark, out_dir))
    assert tables.facts.read().count() + tables.quarantine.read().count() == len(
        EDGE_CASE_SHOP["order_details"]
    )

    without_best_seller = write_shop(
        tmp_path / "newer",
        **EDGE_CASE_SHOP | {"products": EDGE_CASE_SHOP["products"][1:]},
    )
    after = exports.republish_order_line_month(
        spark, without_best_seller, out_dir, "2022-10-15"
    ).collect()
    assert {str(row.month_start) for row in set(after) ^ set(before)} == {"2022-10-01"}
    assert tables.facts.read().count() + tables.quarantine.read().count() == len(
        EDGE_CASE_SHOP["order_details"]
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert "--data" in capsys.readouterr().out


def test_cli_accepts_assignments_and_writes_result(spark, small_shop, tmp_path):
    update_args = [
        "--table",
        "customers",
        "--condition",
        "customer_id = 3",
        "--assignments",
        "is_blocked=1 = 0",
    ]
    main(
        [
            "preview_update",
            "--data",
            small_shop,
            *update_args,
            "--result",
            f"{tmp_path}/preview.parquet",
        ]
    )
    assert read_table_rows(tmp_path, "preview", "is_blocked") == [(False,)] * 3


def test_cli_rejects_invalid_timestamp_before_writing(
    spark, small_shop, out_dir, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "run_shop_batch",
                "--data",
                small_shop,
                "--out",
                out_dir,
                "--end",
                "end_date",
            ]
        )
    assert "'end_date' is not a valid time" in capsys.readouterr().err
    assert not Path(out_dir).exists()
