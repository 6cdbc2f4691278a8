"""Tests for table reads, idempotent publishing, and the storage layouts built on them."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import parse_ts, row_multiset, create_df, physical_plan, collect_rows
from tests.shops import SMALL_SHOP, write_rows, write_shop
from tillhouse.schema import CUSTOMERS, PRICE_HISTORY, PRODUCTS
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.monthly import MonthlyTable
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_tables,
)
from tillhouse.sources.tables import Shop
from tillhouse.sources.text_dump import read_dump, write_dump


def test_read_fails_on_missing_table_column_or_nested_field(spark, tmp_path):
    write_shop(tmp_path, **SMALL_SHOP)
    products_path = tmp_path / "products.parquet"
    requests_path = tmp_path / "order_requests.parquet"
    pq.write_table(
        pq.read_table(products_path).drop_columns("selling_price"), products_path
    )
    baskets = pa.array([[{"product_id": 1, "characteristic_id": 1}]] * 2)
    pq.write_table(
        pq.read_table(requests_path).set_column(4, "basket", baskets), requests_path
    )
    with pytest.raises(ValueError, match="selling_price"):
        Shop(spark, tmp_path).products
    with pytest.raises(ValueError, match="basket.quantity"):
        Shop(spark, tmp_path).order_requests
    with pytest.raises(FileNotFoundError, match="no table customers"):
        Shop(spark, tmp_path / "nowhere").customers


def test_reads_table_from_first_folder_containing_it(spark, tmp_path, small_shop):
    write_rows(tmp_path / "products.parquet", PRODUCTS, SMALL_SHOP["products"][:1])
    shop = Shop(spark, [tmp_path, small_shop])
    assert (shop.products.count(), shop.customers.count()) == (1, 3)


def test_publish_is_atomic_and_does_not_overwrite(spark, out_dir):
    output = Output(spark, out_dir)
    with pytest.raises(Exception, match="halfway"):
        output.publish(
            "numbers", spark.range(100).filter("id < 90 OR raise_error('halfway')")
        )
    assert not os.path.exists(f"{out_dir}/numbers.parquet")
    assert output.publish("numbers", spark.range(3)).count() == 3
    assert output.publish("numbers", spark.range(5)).count() == 3


def test_output_folder_is_reusable_only_by_same_run(
    spark, small_shop, awkward_shop, out_dir
):
    def init_output(job, data_dir, folder=out_dir, **params):
        Output.for_job(job, Shop(spark, data_dir), [PRODUCTS], folder, **params)

    init_output("job", small_shop, factor=1)
    init_output("job", small_shop, factor=1)
    for job, data_dir, factor in (
        ("other", small_shop, 1),
        ("job", awkward_shop, 1),
        ("job", small_shop, 2),
    ):
        with pytest.raises(ValueError, match="different run"):
            init_output(job, data_dir, factor=factor)
    with pytest.raises(ValueError, match="other files"):
        init_output("job", small_shop, folder=small_shop)


def test_materialize_uses_checkpoint_folder_and_cleans_up_short_lived_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        temp_file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(temp_file)
    assert not os.path.exists(temp_file)
    assert (
        get_checkpoint_folder(spark).removeprefix("file:")
        in retained_df.inputFiles()[0]
    )
    assert retained_df.count() == 3


def test_materialize_deletes_replaced_intermediate_but_keeps_source(spark, small_shop):
    source_df = Shop(spark, small_shop).products
    intermediate_df = materialize(source_df, replacing=source_df)
    paths = [
        df.inputFiles()[0].removeprefix("file://")
        for df in (source_df, intermediate_df)
    ]
    assert materialize(intermediate_df, replacing=intermediate_df).count() == 3
    assert [os.path.exists(path) for path in paths] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_batch_table_ignores_retries_and_compacts_earlier_batches(spark, out_dir):
    table = BatchTable(
        Output(spark, out_dir),
        "sums",
        "id bigint",
        "id",
        lambda df: df.selectExpr("sum(id) AS id"),
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.append(spark.range(batch_id + 1, batch_id + 2), batch_id)
    assert [table.read(before).first()[0] for before in (0, 2, 3, 4, None)] == [
        None,
        3,
        6,
        10,
        15,
    ]
    assert sorted(collect_rows(table.entries())) == [(5,), (10,)]


def test_input_file_count_stays_bounded_over_fifty_batches(spark, out_dir):
    table = BatchTable(Output(spark, out_dir), "ids", "id bigint", "id")
    file_counts = []
    for batch_id in range(50):
        file_counts.append(len(table.entries(before=batch_id).inputFiles()))
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert max(file_counts) <= 8
    assert sorted(collect_rows(table.read())) == [(i,) for i in range(50)]


def test_replace_month_preserves_other_partitions(spark, out_dir):
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    table = MonthlyTable(Output(spark, out_dir), "facts", "id int")
    for _ in range(2):
        table.publish(
            create_df(
                spark,
                "id int, month_start date",
                [(1, january), (2, february), (3, None)],
            )
        )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("*.parquet")
    }

    table.replace_month(
        create_df(spark, "id int, month_start date", [(7, january), (8, february)]),
        date(2022, 2, 9),
    )
    assert row_multiset(table.read()) == Counter(
        [(1, january), (8, february), (3, None)]
    )
    table.replace_month(create_df(spark, "id int, month_start date", []), january)
    assert row_multiset(table.read()) == Counter([(8, february), (3, None)])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert "PartitionFilters: [isnotnull(month_start" in physical_plan(
        table.read().filter("month_start = '2022-02-01'")
    )


EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*' ,"\\\n\r\t\0#%N\ufeff\x85\u2028é🌿', r"\N", "%25", "%0A", '""', "null"]
    ),
    max_size=5,
).map("".join)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=5),
        min_size=90,
        max_size=90,
    )
)
def test_text_dump_round_trip_is_lossless(spark, tmp_path_factory, texts):
    text_fields = zip(texts, reversed(texts), ["", None, " "] * 30)
    rows = [
        (-(2**63), parse_ts("2022-03-13 02:30:00.000001"), *values, values[0], None)
        for values in text_fields
    ]
    path = str(tmp_path_factory.mktemp("dump") / "customers")
    write_dump(create_df(spark, CUSTOMERS.ddl, rows), path)
    assert row_multiset(read_dump(spark, path, CUSTOMERS)) == Counter(rows)


def test_read_dump_fails_on_malformed_row_or_header(spark, tmp_path):
    def write_and_read(name, *lines):
        (tmp_path / name).write_text("\n".join(lines))
        return collect_rows(read_dump(spark, str(tmp_path / name), PRICE_HISTORY))

    header = ",".join(PRICE_HISTORY.columns)
    line = "1,2,2022-01-01 00:00:00.000000,0.10,3.00"
    assert write_and_read("good", header, line) == [
        (1, 2, parse_ts("2022-01-01"), Decimal("0.10"), Decimal(3))
    ]
    # These malformed files are synthetic test cases.
    malformed_files = {
        "cut": (header, line[:9]),
        "word": (header, line + "x"),
        "header": (header[::-1], line),
    }
    for name, lines in malformed_files.items():
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            write_and_read(name, *lines)
