"""Access to all ten tables in a data directory, including the two derived tables that a snapshot does not store."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from tillhouse.changes.addresses import single_primary_address
from tillhouse.schema import (
    ADDRESS_CHANGES,
    ADDRESSES,
    CATEGORIES,
    CATEGORY_CHARACTERISTICS,
    Table,
)
from tillhouse.sources.tables import Shop

TableReader = Callable[[Table], DataFrame]


def category_links(categories: DataFrame) -> DataFrame:
    """Explode each category's `characteristic_ids` into a link table, dropping nulls and duplicates."""
    return categories.selectExpr(
        "category_id",
        "explode(array_distinct(array_compact(characteristic_ids))) AS characteristic_id",
    )


_DERIVED_TABLES = {
    ADDRESSES: (ADDRESS_CHANGES, single_primary_address),
    CATEGORY_CHARACTERISTICS: (CATEGORIES, category_links),
}


def get_source_table(shop: Shop, table: Table) -> Table:
    """Return the upstream source if `table` is derived and not stored, otherwise `table` itself."""
    return (
        _DERIVED_TABLES[table][0]
        if table in _DERIVED_TABLES and not shop.locate(table)
        else table
    )


def current(shop: Shop, table: Table) -> DataFrame:
    """Read a table's current rows, deriving them from its source if necessary."""
    source = get_source_table(shop, table)
    return (
        shop.read(table)
        if source == table
        else _DERIVED_TABLES[table][1](shop.read(source))
    )


def make_table_reader(shop: Shop) -> TableReader:
    """Return a memoized `current` bound to `shop`, for operators that traverse foreign keys."""
    return cache(partial(current, shop))
