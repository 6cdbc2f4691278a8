"""Audits for existing constraint violations and those that loading unvalidated import rows would introduce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, isnull, lit

from tillhouse.functions import exprs
from tillhouse.functions.text import normalize_text, is_one_of
from tillhouse.functions.value_forms import type_violation_sql, cast_value_sql
from tillhouse.imports.loading import unique_key_columns
from tillhouse.imports.parsing import parse_payloads, filter_by_target
from tillhouse.operators import constraints
from tillhouse.schema import (
    ADDRESSES,
    CUSTOMERS,
    ORDER_STATUSES,
    SHOP_ORDERS,
    TABLES,
    ForeignKey,
    Table,
)
from tillhouse.snapshot import TableReader
from tillhouse.sources.scratch import materialize

# Tables whose primary key is supplied in the payload. The others have no key or generate one during the load.
NATURAL_KEY_TABLES = tuple(
    table for table in TABLES.values() if table.key and not table.identity
)


def primary_key_violations(import_df: DataFrame, read_table: TableReader) -> DataFrame:
    """Return duplicate primary keys across stored and import rows as `key_text`, with row counts per source."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {_key_text_sql(table)}"
        for table in NATURAL_KEY_TABLES
    )
    incoming_df = parse_payloads(
        filter_by_target(import_df, *NATURAL_KEY_TABLES)
    ).selectExpr(
        "target_table AS table_name", f"CASE target_table {cases} END AS key_text"
    )
    stored_dfs = [
        read_table(table).select(
            lit(table.name), concat_ws(",", *unique_key_columns(table))
        )
        for table in NATURAL_KEY_TABLES
    ]
    return _find_duplicate_keys(incoming_df.filter("key_text IS NOT NULL"), stored_dfs)


def _key_text_sql(table: Table) -> str:
    """Build SQL for a payload's primary key as a string, or null if any key field is missing or invalid."""
    key_types = {
        f"fields['{field.name}']": field.kind
        for field in table.fields
        if field.name in table.key
    }
    return " || ',' || ".join(
        f"if({type_violation_sql(expr, kind)} IS NULL, string({cast_value_sql(expr, kind)}), NULL)"
        for expr, kind in key_types.items()
    )


def unique_email_violations(import_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return duplicate emails with their stored and import row counts, ignoring case and trailing spaces."""
    emails_df = parse_payloads(filter_by_target(import_df, CUSTOMERS)).selectExpr(
        "fields['email'] AS email"
    )
    incoming_df = emails_df.filter("email IS NOT NULL").select(
        normalize_text("email").alias("email_key")
    )
    return _find_duplicate_keys(
        incoming_df, [customers_df.select(normalize_text("email"))]
    )


def _find_duplicate_keys(
    incoming_df: DataFrame, stored_dfs: Sequence[DataFrame]
) -> DataFrame:
    tagged_dfs = [
        incoming_df.selectExpr("*", "false AS is_stored"),
        *(df.selectExpr("*", "true") for df in stored_dfs),
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*incoming_df.columns)
        .agg(
            *exprs(
                "count_if(is_stored) AS stored_count",
                "count_if(NOT is_stored) AS import_count",
            )
        )
        .filter("stored_count + import_count > 1")
    )


def order_status_violations(import_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return stored and incoming orders with a status outside `ORDER_STATUSES`, by order ID or import `seq`."""
    stored_df = orders_df.selectExpr(
        "'stored' AS origin", "order_id AS record_id", "order_status"
    )
    incoming_df = parse_payloads(filter_by_target(import_df, SHOP_ORDERS)).selectExpr(
        "'import'", "string(seq)", "fields['order_status']"
    )
    return constraints.allowed_value_violations(
        stored_df.union(incoming_df), "order_status", ORDER_STATUSES
    )


def orphan_rows(table: Table, read_table: TableReader) -> DataFrame:
    """Return rows that reference a missing parent, once per violated foreign key."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        parent_df = read_table(TABLES[key.parent])
        return constraints.foreign_key_violations(
            read_table(table), key.column, parent_df, key.parent_key
        ).selectExpr(
            "*",
            f"'{key.column}' AS child_column",
            f"string({key.column}) AS missing_key",
        )

    return reduce(DataFrame.union, map(find_orphans, table.foreign_keys))


def missing_keys(orphans_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each table's `orphan_rows` into row counts per foreign key column and missing key."""
    key_dfs = [
        df.selectExpr(f"'{table_name}' AS child_table", "child_column", "missing_key")
        for table_name, df in orphans_by_table.items()
    ]
    keys_df = reduce(DataFrame.union, key_dfs)
    return keys_df.groupBy(*keys_df.columns).agg(F.expr("count(*) AS row_count"))


def constraint_scorecard(read_table: TableReader) -> DataFrame:
    """Count violations for each table and applicable constraint type."""
    addresses_df = materialize(read_table(ADDRESSES))

    def get_table_df(table: Table) -> DataFrame:
        return addresses_df if table == ADDRESSES else read_table(table)

    count_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table in TABLES.values()
        for df in (
            _count_row_violations(get_table_df(table), table),
            *_count_cross_row_violations(table, get_table_df),
        )
    ]
    return reduce(DataFrame.union, count_dfs)


def _count_row_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of all row-level constraints in a single scan."""
    checks = {
        "not_null": [
            isnull(field.name) for field in table.fields if not field.nullable
        ],
        "type": [
            F.expr(
                constraints.type_fault_sql(field.name, field.spark_type, field)
            ).isNotNull()
            for field in table.fields
        ],
        **{
            f"allowed_{field.name}": [~is_one_of(field.name, field.allowed)]
            for field in table.fields
            if field.allowed
        },
    }
    counts_df = df.agg(
        *(
            reduce(add, map(count_if, conditions)).alias(rule)
            for rule, conditions in checks.items()
        )
    )
    return counts_df.unpivot([], None, "rule", "violation_count")


def _count_cross_row_violations(
    table: Table, read_table: TableReader
) -> list[DataFrame]:
    violations_by_rule = {}
    if table.key:
        violations_by_rule["primary_key"] = constraints.primary_key_violations(
            read_table(table), table.key
        )
    if table.unique:
        violations_by_rule["unique"] = constraints.unique_violations(
            read_table(table), table.unique
        )
    if table.foreign_keys:
        violations_by_rule["foreign_key"] = orphan_rows(table, read_table)
    return [
        df.selectExpr(f"'{rule}' AS rule", "count(*) AS violation_count")
        for rule, df in violations_by_rule.items()
    ]
