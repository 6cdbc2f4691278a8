"""Test each command against its plain SQL equivalent on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_same_rows, connect_duckdb, physical_plan, collect_rows
from tillhouse import plain_sql
from tillhouse.commands import COMMANDS

# Commands that depend on a previous run or need caller-supplied options are tested separately.
STANDALONE_COMMANDS = {
    name: command
    for name, command in COMMANDS.items()
    if name not in {"republish_order_line_month", "bucket_orders", "file_new_products"}
}

# These commands register SQL names in the shared session, so they must not run concurrently.
USES_SESSION_NAMES = {
    "run_shop_batch",
    "active_customer_orders",
    "orders_per_active_customer",
    "product_orders_by_category",
    "category_order_activity",
}


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop", "empty_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ], plan


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every Parquet write, since intermediate tables account for most of a job's work."""
    write_parquet = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable_plan(writer._df)
        write_parquet(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    """Yield a future per command, keyed by name. The tables are small enough to run several commands concurrently."""

    def run_command(command):
        result_df = command(spark, data_dir)
        return result_df, collect_rows(result_df)

    with ThreadPoolExecutor(5) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            name: (serial_pool if name in USES_SESSION_NAMES else parallel_pool).submit(
                run_command, command
            )
            for name, command in STANDALONE_COMMANDS.items()
        }
        parallel_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if plain_sql.has_statement(name)]
)
def test_result_matches_plain_sql(outcomes, data_dir, name):
    result_df, rows = outcomes[name].result()
    expected = connect_duckdb(data_dir).execute(plain_sql.load_statement(name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", STANDALONE_COMMANDS)
def test_plan_has_no_cross_joins_or_row_at_a_time_python_udfs(outcomes, name):
    result_df, _ = outcomes[name].result()
    assert_scalable_plan(result_df)
    assert "password_text" not in result_df.columns
