"""Read the shop's tables with their declared schemas, and insert rows by column name."""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse import schema
from tillhouse.functions.times import TimeLike
from tillhouse.operators.writes import conform_to_schema
from tillhouse.schema import Table
from tillhouse.sources.batch_folders import create_empty_df
from tillhouse.sources.bucketed import read_bucketed
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.live_orders import LIVE_TABLES, LiveOrders

DataDir = str | Sequence[str]


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory. It may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Raise ValueError if declared columns are missing from the files, since Spark would fill them with nulls.
    """
    df = spark.read.schema(table.ddl).parquet(path)
    stored_columns = _read_stored_columns(
        spark, path, HadoopFileSystem(spark, path).modified_at(path)
    )
    missing_columns = [
        name for name in _iter_column_paths(df.schema) if name not in stored_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks declared columns of {table.name}: {', '.join(missing_columns)}"
        )
    bucketed_df = read_bucketed(spark, path, table)
    return df if bucketed_df is None else bucketed_df


@lru_cache(maxsize=256)
def _read_stored_columns(
    spark: SparkSession, path: str, modified_at: int
) -> frozenset[str]:
    """Return the stored column paths, cached per table version because reading a footer triggers a Spark job."""
    return frozenset(_iter_column_paths(spark.read.parquet(path).schema))


def _iter_column_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_column_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _iter_column_paths(field.dataType, f"{prefix}{field.name}.")


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    table: Table,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows, such as seed data, typed as the table's `columns` (all by default)."""
    column_types = {field.name: field.spark_type for field in table.fields}
    return spark.createDataFrame(
        list(rows),
        ", ".join(f"{name} {column_types[name]}" for name in columns or column_types),
    )


def append_rows(
    df: DataFrame, path: str, table: Table, now: TimeLike | None = None
) -> None:
    """Insert into the table at `path` by column name. Columns may be in any order, or omitted to use defaults."""
    conform_to_schema(df, table, now).write.mode("append").parquet(path)


def _table_property(table: Table) -> property:
    return property(lambda shop: shop.read(table), doc=f"A scan of `{table.name}`.")


class Shop:
    """A reader for the tables and feeds in a data directory.

    Given several directories, each table is read from the first one that contains it, so a job's output
    can overlay its input snapshot. An intake stream's directory does not shadow any table: the orders
    it has committed so far are unioned with those from the directories listed after it.
    """

    customers = _table_property(schema.CUSTOMERS)
    categories = _table_property(schema.CATEGORIES)
    characteristic_values = _table_property(schema.CHARACTERISTIC_VALUES)
    products = _table_property(schema.PRODUCTS)
    product_characteristics = _table_property(schema.PRODUCT_CHARACTERISTICS)
    orders = _table_property(schema.SHOP_ORDERS)
    order_details = _table_property(schema.ORDER_DETAILS)
    price_history = _table_property(schema.PRICE_HISTORY)
    address_changes = _table_property(schema.ADDRESS_CHANGES)
    product_updates = _table_property(schema.PRODUCT_UPDATES)
    order_requests = _table_property(schema.ORDER_REQUESTS)
    import_rows = _table_property(schema.IMPORT_ROWS)

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        folders = [data_dir] if isinstance(data_dir, str | os.PathLike) else data_dir
        self.folders = [str(folder).rstrip("/") for folder in folders]
        self._scans: dict[str, DataFrame] = {}
        self._intakes = {
            folder: LiveOrders(spark, folder) for folder in self.folders[:-1]
        }

    def locate(self, table: Table) -> str | None:
        """Return the table's path, or None if no directory contains it."""
        paths = (get_table_path(folder, table.name) for folder in self.folders)
        return next(
            (path for path in paths if HadoopFileSystem(self.spark, path).exists(path)),
            None,
        )

    def path(self, table: Table) -> str:
        """Return the table's path, raising FileNotFoundError if it does not exist."""
        path = self.locate(table)
        if path is None:
            raise FileNotFoundError(
                f"no table {table.name} in {', '.join(self.folders)}"
            )
        return path

    def all_paths(self, table: Table) -> list[str]:
        """Return the table's base path and the batch directories that intake streams have written for it."""
        return [
            self.path(table),
            *(
                path
                for intake in self._intakes_ahead_of(table)
                for path in intake.paths(table)
            ),
        ]

    def _intakes_ahead_of(self, table: Table) -> list[LiveOrders]:
        if table not in LIVE_TABLES or not self._intakes:
            return []
        base_path = self.path(table)
        preceding_folders = takewhile(
            lambda folder: get_table_path(folder, table.name) != base_path,
            self._intakes,
        )
        return [
            self._intakes[folder]
            for folder in preceding_folders
            if self._intakes[folder].batches
        ]

    def size(self, table: Table) -> int:
        """Return the table's size on disk in bytes."""
        path = self.path(table)
        return HadoopFileSystem(self.spark, path).size(path)

    def read(self, table: Table) -> DataFrame:
        """Read a table or feed with its declared schema."""
        if table.name not in self._scans:
            intake_dfs = [
                intake.read(table) for intake in self._intakes_ahead_of(table)
            ]
            self._scans[table.name] = reduce(
                DataFrame.union,
                intake_dfs,
                read_table(self.spark, self.path(table), table),
            )
        return self._scans[table.name]

    def read_optional(self, table: Table) -> DataFrame:
        """Read a table produced by an earlier job, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.locate(table)
            else create_empty_df(self.spark, table.ddl)
        )
