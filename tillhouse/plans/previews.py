"""Read-only previews of any of the ten tables, in its current state or after an update."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tillhouse import snapshot
from tillhouse.operators.writes import update_where
from tillhouse.schema import PRODUCTS, TABLES
from tillhouse.sources.tables import DataDir, Shop

SOLD_BELOW_COST = "selling_price < shipping_price"
RAISE_TO_COST = MappingProxyType({"selling_price": "shipping_price"})


def scan_table(
    spark: SparkSession, data_dir: DataDir, table: str = PRODUCTS.name
) -> DataFrame:
    """Read a table with its declared schema, excluding columns marked `secret`."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(TABLES)}")
    visible_columns = [field.name for field in TABLES[table].fields if not field.secret]
    return snapshot.current(Shop(spark, data_dir), TABLES[table]).select(
        *visible_columns
    )


def preview_update(
    spark: SparkSession,
    data_dir: DataDir,
    table: str = PRODUCTS.name,
    condition: str = SOLD_BELOW_COST,
    assignments: Mapping[str, str] = RAISE_TO_COST,
) -> DataFrame:
    """Preview a table after a conditional update. The default update raises below-cost prices to cost."""
    return update_where(scan_table(spark, data_dir, table), condition, assignments)
