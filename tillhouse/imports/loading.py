"""Validate parsed import rows against table-level constraints: check, foreign key and unique.

Validation never drops rows. A violated constraint sets the row's `reason` unless it is already set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, when

from tillhouse.changes.addresses import (
    demote_superseded,
    latest_primary_claims,
    upsert_addresses,
)
from tillhouse.functions import exprs
from tillhouse.functions.text import normalize_text, is_one_of
from tillhouse.imports.parsing import filter_by_target
from tillhouse.operators.chains import resolve_chain_ends
from tillhouse.operators.constraints import with_parent_lookup
from tillhouse.operators.writes import assign_identity, insert
from tillhouse.schema import ADDRESSES, CATEGORIES, ORDER_DETAILS, TABLES, Kind, Table
from tillhouse.snapshot import TableReader
from tillhouse.sources.scratch import materialize

LOADED = "loaded"

_ENVELOPE_COLUMNS = ("seq", "sent_at", "target_table", "reason", "payload")

# An order line has two foreign keys, so the reason tells the sender which parent is missing.
_LINE_ORPHAN_REASONS = {"order_id": "unknown_order", "product_id": "unknown_product"}


def validate_constraints(
    checked_df: DataFrame,
    table: Table,
    existing_df: DataFrame,
    read_parent: TableReader,
) -> DataFrame:
    """Return one table's `check_rows` output with its final `reason`, which is null for accepted rows.

    `existing_df` holds the table's current rows, and `read_parent` reads the tables it references.
    """
    df = select_table_rows(checked_df, table)
    for field in table.fields:
        if field.allowed:
            df = reject(df, ~is_one_of(field.name, field.allowed), "bad_status")
    if table == CATEGORIES:
        df = _reject_orphaned_branches(
            materialize(reject_duplicates(df, table, existing_df)), existing_df
        )
    else:
        df = reject_duplicates(
            reject_orphans(df, table, read_parent), table, existing_df
        )
    return materialize(df)


def rows_to_insert(
    validated_df: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Prepare the accepted rows for insertion, keeping `seq` and assigning any identity values."""
    df = accepted_rows(validated_df).select("seq", *_non_secret_columns(table))
    if table.identity:
        df = assign_identity(df, table.identity, ["seq"], existing_df)
    if table == ADDRESSES:
        df = demote_superseded(df, latest_primary_claims(accepted_rows(validated_df)))
    if table == CATEGORIES:
        df = df.selectExpr("*", "CAST(array() AS array<bigint>) AS characteristic_ids")
    return materialize(df) if table.identity else df


def select_table_rows(checked_df: DataFrame, table: Table) -> DataFrame:
    """Select one table's rows and columns from multi-table `check_rows` output."""
    return filter_by_target(checked_df, table).select(
        *_ENVELOPE_COLUMNS, *_non_secret_columns(table)
    )


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have not been rejected so far."""
    return df.filter("reason IS NULL")


def reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `reason` on rows that match the condition and have not already been rejected."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def reject_orphans(df: DataFrame, table: Table, read_parent: TableReader) -> DataFrame:
    """Reject rows whose foreign key references a missing parent."""
    for fk in table.foreign_keys:
        reason = _LINE_ORPHAN_REASONS[fk.column] if table == ORDER_DETAILS else "orphan"
        flagged_df = with_parent_lookup(
            df, fk.column, read_parent(TABLES[fk.parent]), fk.parent_key, "found"
        )
        df = reject(
            flagged_df, expr(f"{fk.column} IS NOT NULL AND NOT found"), reason
        ).drop("found")
    return df


def reject_duplicates(df: DataFrame, table: Table, existing_df: DataFrame) -> DataFrame:
    """Reject rows whose key or unique value already exists in the table or in an accepted row with a lower `seq`."""
    key_columns = unique_key_columns(table)
    if not key_columns:
        return df
    incoming_keys_df = df.select(*key_columns)
    existing_keys_df = existing_df.select(*key_columns).join(
        incoming_keys_df, incoming_keys_df.columns, "semi"
    )
    first_seen_df = (
        accepted_rows(df)
        .select(*key_columns, "seq")
        .unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy(*incoming_keys_df.columns)
        .agg(*exprs("min(seq) AS seq", "bool_or(seq IS NULL) AS is_stored"))
        .filter("NOT is_stored")
        .selectExpr("seq", "true AS is_first")
    )
    # Join back on seq rather than the key to avoid skew from heavily duplicated keys.
    return reject(
        df.join(first_seen_df, "seq", "left"), expr("is_first IS NULL"), "duplicate"
    ).drop("is_first")


def unique_key_columns(table: Table) -> list[Column]:
    """Return the payload columns that form the table's unique key, normalized for comparison."""
    if table.unique:
        return [normalize_text(table.unique).alias(table.unique)]
    return [
        (
            lower(field.name).alias(field.name)
            if field.kind is Kind.UUID
            else col(field.name)
        )
        for field in table.payload_fields
        if field.name in table.key
    ]


def _reject_orphaned_branches(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Reject categories whose parent is in neither the table nor this load, along with all their descendants."""
    chain_ends_df = resolve_chain_ends(
        accepted_rows(df), "category_id", "parent_id"
    ).filter("end_node IS NOT NULL")
    orphans_df = chain_ends_df.join(
        existing_df.selectExpr("category_id AS end_node"), "end_node", "anti"
    )
    flagged_df = df.join(
        orphans_df.selectExpr("category_id", "true AS orphaned"), "category_id", "left"
    )
    return reject(flagged_df, col("orphaned"), "orphan").drop("orphaned")


def append_loaded_rows(
    existing_df: DataFrame, new_df: DataFrame, table: Table
) -> DataFrame:
    """Append the output of `rows_to_insert` to the existing rows. Secret columns are left blank."""
    return (
        upsert_addresses(existing_df, new_df, new_df.filter("is_primary"))
        if table == ADDRESSES
        else insert(existing_df, new_df, table)
    )


def merge_category_links(
    categories_df: DataFrame, new_links_df: DataFrame
) -> DataFrame:
    """Append new links to each category's `characteristic_ids` to keep the array in sync with the link table."""
    added_df = new_links_df.groupBy("category_id").agg(
        expr("sort_array(collect_set(characteristic_id)) AS added")
    )
    merged_ids = expr("concat(characteristic_ids, coalesce(added, array()))")
    return (
        categories_df.join(added_df, "category_id", "left")
        .withColumn("characteristic_ids", merged_ids)
        .drop("added")
    )


def load_outcomes(df: DataFrame, table: Table | None = None) -> DataFrame:
    """Return each row's `outcome` with a redacted payload that is safe to quarantine."""
    payload_sql = (
        f"coalesce(payload, to_json(struct({', '.join(_non_secret_columns(table))})))"
        if table
        else "payload"
    )
    return df.selectExpr(
        "seq",
        "sent_at",
        "target_table",
        f"coalesce(reason, '{LOADED}') AS outcome",
        f"{payload_sql} AS payload",
    )


def _non_secret_columns(table: Table) -> list[str]:
    return [field.name for field in table.payload_fields if not field.secret]
