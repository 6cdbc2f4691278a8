"""Jobs that load import rows, enforce table constraints and record the outcome of every row.

Each job writes copies of its tables with the accepted rows appended, the rejected rows to `quarantine`, and every
row's outcome to `import_log`. A later load that finds this log in its input skips the rows already logged.

Ids generated by a load cannot be referenced by other rows of the same load. Keys supplied in the payload can:
a category's parent and an order line's header are resolved regardless of their position in the feed.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import schema, snapshot
from tillhouse.changes.addresses import AddressBook
from tillhouse.concurrency import map_concurrently
from tillhouse.imports import loading
from tillhouse.imports.parsing import OTHER_TARGET, check_rows, filter_by_target
from tillhouse.operators.writes import insert
from tillhouse.schema import (
    IMPORT_ROWS,
    ORDER_DETAILS,
    SHOP_ORDERS,
    TABLES,
    Field,
    Kind,
    Table,
)
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import DataDir, Shop

QUARANTINE = "quarantine"
IMPORT_LOG = Table(
    "import_log",
    (
        Field("seq", Kind.ID),
        Field("target_table", Kind.TEXT),
        Field("outcome", Kind.TEXT),
    ),
    key=("seq",),
)


class _TableLoadResult(NamedTuple):
    """One table's validated import rows with their `reason` (`admitted`), and the rows to insert (`new`)."""

    admitted: DataFrame
    new: DataFrame

    def verdicts(self, *columns: str) -> DataFrame:
        """Return each row's `seq` and rejection `reason`, plus the given columns for accepted rows."""
        rejected = self.admitted.filter("reason IS NOT NULL").select("seq", "reason")
        return rejected.unionByName(
            self.new.select("seq", *columns), allowMissingColumns=True
        )


class _LoadResult(NamedTuple):
    tables: dict[Table, _TableLoadResult]
    log: DataFrame


def _pending_imports(shop: Shop) -> DataFrame:
    return shop.import_rows.join(shop.read_optional(IMPORT_LOG), "seq", "anti")


def _run_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None, *tables: Table
) -> _LoadResult:
    """Load the import rows for the given tables. Loading all ten tables also rejects rows with an unknown target."""
    shop = Shop(spark, data_dir)
    parent_tables = [
        TABLES[foreign_key.parent]
        for table in tables
        for foreign_key in table.foreign_keys
    ]
    inputs = [
        IMPORT_ROWS,
        *(
            snapshot.get_source_table(shop, table)
            for table in (*tables, *parent_tables)
        ),
    ]
    output = Output.for_job(
        "load", shop, inputs, out_dir, tables=[table.name for table in tables]
    )
    read_table = snapshot.make_table_reader(shop)

    pending = _pending_imports(shop)
    previous_log = shop.read_optional(IMPORT_LOG)
    loads_all_tables = len(tables) == len(TABLES)
    checked_rows = check_rows(
        pending if loads_all_tables else filter_by_target(pending, *tables), tables
    )
    # A single table with no uniqueness check reads its rows only once, so they need not be materialized.
    if len(tables) > 1 or loading.unique_key_columns(tables[0]):
        checked_rows = materialize(checked_rows)
    results = _validate_tables(checked_rows, tables, read_table)

    outcome_dfs = [
        loading.load_outcomes(result.admitted, table)
        for table, result in results.items()
    ]
    if loads_all_tables:
        outcome_dfs.append(
            loading.load_outcomes(
                checked_rows.filter(f"target_table = '{OTHER_TARGET}'")
            )
        )
    outcomes = reduce(DataFrame.union, outcome_dfs)
    audit_tables = {
        QUARANTINE: outcomes.filter(f"outcome != '{loading.LOADED}'"),
        IMPORT_LOG.name: insert(previous_log, outcomes, IMPORT_LOG),
    }
    published = output.publish_all(
        _build_loaded_tables(shop, results, read_table) | audit_tables
    )
    release(checked_rows)
    return _LoadResult(
        results, published[IMPORT_LOG.name].join(previous_log, "seq", "anti")
    )


def _validate_tables(
    checked_rows: DataFrame, tables: Sequence[Table], stored: snapshot.TableReader
) -> dict[Table, _TableLoadResult]:
    """Validate the tables concurrently, except order lines, which are validated after their headers."""
    results: dict[Table, _TableLoadResult] = {}

    def read_parent(table: Table) -> DataFrame:
        if table != SHOP_ORDERS:
            return stored(table)
        referenced_ids = (
            stored(table)
            .selectExpr("lower(order_id) AS order_id")
            .join(checked_rows, "order_id", "semi")
        )
        return referenced_ids.distinct().union(results[table].new.select("order_id"))

    def validate_table(table: Table) -> None:
        validated = loading.validate_constraints(
            checked_rows, table, stored(table), read_parent
        )
        results[table] = _TableLoadResult(
            validated, loading.rows_to_insert(validated, table, stored(table))
        )
        if table == SHOP_ORDERS and ORDER_DETAILS in tables:
            validate_table(ORDER_DETAILS)

    map_concurrently(
        checked_rows.sparkSession,
        validate_table,
        [table for table in tables if table != ORDER_DETAILS],
    )
    return {table: results[table] for table in tables}


def _build_loaded_tables(
    shop: Shop, results: dict[Table, _TableLoadResult], stored: snapshot.TableReader
) -> dict[str, DataFrame]:
    tables = {
        table: loading.append_loaded_rows(stored(table), result.new, table)
        for table, result in results.items()
    }
    if schema.CATEGORY_CHARACTERISTICS in results:
        categories = tables.get(schema.CATEGORIES, stored(schema.CATEGORIES))
        tables[schema.CATEGORIES] = loading.merge_category_links(
            categories, results[schema.CATEGORY_CHARACTERISTICS].new
        )
    address_tables = (
        AddressBook.of(shop).rewritten(tables[schema.ADDRESSES]).tables()
        if schema.ADDRESSES in results
        else {}
    )
    return {table.name: df for table, df in tables.items()} | address_tables


def _load_table(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None, table: Table
) -> _TableLoadResult:
    return _run_load(spark, data_dir, out_dir, table).tables[table]


def load_imports(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load the import rows of all ten tables, and count them by target and outcome."""
    log = _run_load(spark, data_dir, out_dir, *TABLES.values()).log
    return log.groupBy("target_table", "outcome").agg(expr("count(*) AS row_count"))


def load_customers(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load new customers, applying defaults, enforcing unique emails and assigning consecutive ids."""
    result = _load_table(spark, data_dir, out_dir, schema.CUSTOMERS)
    return result.verdicts(
        "customer_id", "created_at", "first_name", "last_name", "email", "is_blocked"
    )


def load_addresses(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load new addresses for existing customers; a new primary address demotes the previous one."""
    result = _load_table(spark, data_dir, out_dir, schema.ADDRESSES)
    return result.verdicts("address_id", "customer_id", "zipcode", "is_primary")


def load_categories(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load category trees in any row order, rejecting orphan categories and their descendants."""
    result = _load_table(spark, data_dir, out_dir, schema.CATEGORIES)
    return result.verdicts("category_id", "category_name", "parent_id")


def load_characteristic_values(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load new characteristics with consecutive ids."""
    result = _load_table(spark, data_dir, out_dir, schema.CHARACTERISTIC_VALUES)
    return result.verdicts(*schema.CHARACTERISTIC_VALUES.columns)


def load_products(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load new products in existing categories with consecutive ids. Inserts do not log price history."""
    return _load_table(spark, data_dir, out_dir, schema.PRODUCTS).verdicts(
        *schema.PRODUCTS.columns
    )


def load_price_history(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load historical prices for existing products. Each keeps the `seq` of its import row."""
    result = _load_table(spark, data_dir, out_dir, schema.PRICE_HISTORY)
    return result.verdicts(
        "product_id", "price_date", "shipping_price", "selling_price"
    )


def load_characteristic_links(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load both characteristic link tables; `owner_id` is the product id or the category id."""
    load_result = _run_load(
        spark,
        data_dir,
        out_dir,
        schema.CATEGORY_CHARACTERISTICS,
        schema.PRODUCT_CHARACTERISTICS,
    )
    outcome_dfs = [
        result.verdicts(*table.key).selectExpr(
            "seq",
            f"'{table.name}' AS target_table",
            "reason",
            f"{table.key[0]} AS owner_id",
            "characteristic_id",
        )
        for table, result in load_result.tables.items()
    ]
    return reduce(DataFrame.union, outcome_dfs)


def load_orders(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load order headers that have a new id, an existing customer and a valid status."""
    return _load_table(spark, data_dir, out_dir, SHOP_ORDERS).verdicts(
        *SHOP_ORDERS.columns
    )


def load_order_lines(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load order headers and then their lines; the lines of a rejected header are also rejected."""
    load_result = _run_load(spark, data_dir, out_dir, SHOP_ORDERS, ORDER_DETAILS)
    return load_result.tables[ORDER_DETAILS].verdicts(*ORDER_DETAILS.columns)


def preview_assigned_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the id a load would assign to each accepted import row, so its producer can reference it later."""
    shop = Shop(spark, data_dir)
    tables = [table for table in TABLES.values() if table.identity]
    checked_rows = materialize(
        check_rows(filter_by_target(_pending_imports(shop), *tables), tables)
    )
    assigned_id_dfs = [
        result.new.selectExpr(
            "seq", f"'{table.name}' AS target_table", f"{table.identity} AS assigned_id"
        )
        for table, result in _validate_tables(
            checked_rows, tables, snapshot.make_table_reader(shop)
        ).items()
    ]
    return reduce(DataFrame.union, assigned_id_dfs)
