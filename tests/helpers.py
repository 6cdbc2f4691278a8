"""Helpers for reading DataFrames and Parquet tables as plain Python rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import plain_sql
from tillhouse.schema import FEEDS, BASE_TABLES

parse_ts = datetime.fromisoformat


def create_df(spark, ddl, rows):
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def row_multiset(df):
    return Counter(collect_rows(df))


def read_table_rows(base_dir, table_name, *columns):
    """Read a table's rows from a data or output directory without Spark."""
    table = pq.read_table(
        Path(base_dir) / f"{table_name}.parquet", columns=list(columns) or None
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the base tables and feeds in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in (*BASE_TABLES, *FEEDS):
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def expected_rows(data_dir, query_name):
    """Run the named reference SQL query in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(plain_sql.load_statement(query_name)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_row = (
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_row)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
