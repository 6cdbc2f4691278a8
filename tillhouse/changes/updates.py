"""Apply UPDATE statements, enforcing the shop's constraints and triggers.

Statements are validated row by row. A row whose new values would violate a constraint is left unchanged and gets a
`reason`; the others are updated. Only assigned values are validated, so existing violations do not block a fix.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct

from tillhouse.changes.addresses import BECAME_PRIMARY
from tillhouse.changes.products import capture_price_changes, price_changed
from tillhouse.functions import exprs
from tillhouse.functions.text import normalize_text, is_one_of
from tillhouse.functions.times import TimeLike
from tillhouse.functions.value_forms import cast_value_sql
from tillhouse.imports.loading import accepted_rows, reject
from tillhouse.operators.balance import filter_by_keys, skew_join
from tillhouse.operators.constraints import type_fault_sql, with_parent_lookup
from tillhouse.operators.writes import insert
from tillhouse.schema import (
    ADDRESSES,
    CATEGORIES,
    CATEGORY_CHARACTERISTICS,
    PRICE_HISTORY,
    PRODUCTS,
    TABLES,
    Field,
    Kind,
    Table,
)
from tillhouse.snapshot import TableReader
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Statement:
    """`UPDATE table SET assignments WHERE condition`.

    The condition and the values are deterministic SQL. They are evaluated against the pre-update row, and may
    reference any of the ten tables by name in subqueries.
    """

    table: str
    condition: str
    assignments: Mapping[str, str]

    def __post_init__(self):
        if self.table not in TABLES:
            raise ValueError(
                f"unknown table {self.table!r}; choose from {', '.join(TABLES)}"
            )
        assignable = [
            field.name
            for field in self.target.fields
            if not field.secret and field.kind is not Kind.ID_LIST
        ]
        if not self.assignments or not set(self.assignments) <= set(assignable):
            raise ValueError(
                f"an update of {self.table} assigns to some of {', '.join(assignable)}"
            )

    @classmethod
    def of(cls, statement: "Statement | str") -> Self:
        """Return a `Statement` unchanged, or parse one from a JSON object with its three fields."""
        return statement if isinstance(statement, cls) else cls(**json.loads(statement))

    @property
    def target(self) -> Table:
        return TABLES[self.table]

    @property
    def fields(self) -> list[Field]:
        """The assigned columns."""
        return [field for field in self.target.fields if field.name in self.assignments]

    @property
    def named_tables(self) -> list[Table]:
        tokens = set(
            re.findall(
                r"\w+",
                " ".join(
                    [self.table, self.condition, *self.assignments.values()]
                ).lower(),
            )
        )
        return [table for name, table in TABLES.items() if name in tokens]

    @property
    def needed_tables(self) -> list[Table]:
        """The tables named in the statement, read by its constraint checks or written by its triggers."""
        parents = [
            TABLES[key.parent]
            for key in self.target.foreign_keys
            if key.column in self.assignments
        ]
        trigger_targets = {
            PRODUCTS: [PRICE_HISTORY],
            CATEGORY_CHARACTERISTICS: [CATEGORIES],
        }.get(self.target, [])
        return [
            *self.named_tables,
            *parents,
            *(table for table, _ in self.references),
            *trigger_targets,
        ]

    @property
    def references(self) -> list[tuple[Table, str]]:
        """The foreign keys, as (table, column) pairs, that reference a key assigned by the statement."""
        keys = (
            (table, key)
            for table in TABLES.values()
            for key in table.foreign_keys
            if key.parent == self.table
        )
        return [
            (table, key.column)
            for table, key in keys
            if key.parent_key in self.assignments
        ]


class UpdateResult(NamedTuple):
    """The new version of each table that a statement changes, and the validation result for every matched row.

    `verdicts` holds the `row_key`, the `reason`, the `proposed` values as JSON, and `value_after`, the final value
    of the first assigned column.
    """

    tables: dict[Table, DataFrame]
    verdicts: DataFrame


def apply_statement(
    statement: Statement, read_table: TableReader, changed_at: TimeLike
) -> UpdateResult:
    """Run one statement against the tables provided by `read_table`.

    The rejection reason is the first match among `missing`, `unfit`, `bad_status`, `orphan`, `referenced` (other rows
    reference the key being changed) and `duplicate` (the key or email is in use, or goes to a row with a lower key).
    A price change logs both old prices at `changed_at`, and a new primary address demotes the previous one.
    """
    table, sources = statement.target, {
        table.name: read_table(table) for table in statement.named_tables
    }
    new_values_sql = ", ".join(
        f"({value}) AS new_{name}" for name, value in statement.assignments.items()
    )
    matched = _run_sql(
        f"SELECT *, {new_values_sql} FROM {table.name} WHERE {statement.condition}",
        sources,
    )
    unmatched = _run_sql(
        f"SELECT * FROM {table.name} WHERE ({statement.condition}) IS NOT TRUE", sources
    )

    checked = materialize(
        _check_references(_check_values(matched, statement), statement, read_table)
    )
    for columns in filter(None, [table.key, table.unique and (table.unique,)]):
        if set(columns) & set(statement.assignments):
            checked = materialize(
                _check_uniqueness(checked, statement, columns, read_table(table)),
                replacing=checked,
            )

    set_exprs = {
        name: expr(f"if(reason IS NULL, new_{name}, {name})")
        for name in statement.assignments
    }
    updated = checked.withColumn("old", struct(*table.columns)).withColumns(set_exprs)
    if table == ADDRESSES:
        updated, unmatched = _demote_earlier_primaries(updated, unmatched)
    tables = {table: unmatched.union(updated.select(*table.columns))}
    if table == PRODUCTS:
        tables[PRICE_HISTORY] = _append_price_history(
            read_table(PRICE_HISTORY), updated, changed_at
        )
    if table == CATEGORY_CHARACTERISTICS:
        tables[CATEGORIES] = _refresh_characteristic_ids(
            read_table(CATEGORIES), tables[table]
        )

    row_key = ", ".join(
        f"string(old.{name})" for name in table.key or table.columns[:2]
    )
    result_exprs = (
        f"concat_ws(',', {row_key}) AS row_key",
        "reason",
        "proposed",
        f"string({next(iter(set_exprs))}) AS value_after",
    )
    return UpdateResult(tables, updated.selectExpr(*result_exprs))


def _run_sql(query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a query with `tables` exposed as CTEs, without registering anything in the session."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(
        f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **tables
    )


def _check_values(matched: DataFrame, statement: Statement) -> DataFrame:
    """Check each new value for nullability, type and allowed values, then cast it to its column's type."""
    types = dict(matched.dtypes)
    fields = {f"new_{field.name}": field for field in statement.fields}
    proposed = ", ".join(
        f"'{field.name}', string({name})" for name, field in fields.items()
    )
    df = matched.selectExpr(
        "*", "string(NULL) AS reason", f"to_json(map({proposed})) AS proposed"
    )
    violations = {
        "missing": [
            isnull(name) for name, field in fields.items() if not field.nullable
        ],
        "unfit": [
            expr(type_fault_sql(name, types[name], field)).isNotNull()
            for name, field in fields.items()
        ],
        "bad_status": [
            ~is_one_of(name, field.allowed)
            for name, field in fields.items()
            if field.allowed
        ],
    }
    for reason, conditions in violations.items():
        for condition in conditions:
            df = reject(df, condition, reason)
    return df.withColumns(
        {name: expr(cast_value_sql(name, field.kind)) for name, field in fields.items()}
    )


def _check_references(
    df: DataFrame, statement: Statement, read_table: TableReader
) -> DataFrame:
    for key in statement.target.foreign_keys:
        if key.column in statement.assignments:
            flagged = with_parent_lookup(
                df,
                f"new_{key.column}",
                read_table(TABLES[key.parent]),
                key.parent_key,
                "found",
            )
            df = reject(
                flagged, expr(f"new_{key.column} IS NOT NULL AND NOT found"), "orphan"
            ).drop("found")
    for child, column in statement.references:
        (key,), referenced_keys = statement.target.key, read_table(child).select(column)
        if child == statement.target and column in statement.assignments:
            referenced_keys = referenced_keys.union(
                accepted_rows(df).select(f"new_{column}")
            )
        flagged = with_parent_lookup(
            df, key, referenced_keys.distinct(), column, "found"
        )
        df = reject(flagged, expr(f"found AND new_{key} != {key}"), "referenced").drop(
            "found"
        )
    return df


def _check_uniqueness(
    df: DataFrame, statement: Statement, columns: tuple[str, ...], before: DataFrame
) -> DataFrame:
    """Reject duplicates. A value in use is valid only for its sole owner; a new one goes to the lowest row key."""
    table = statement.target

    def build_key(names: list[str]) -> Column:
        parts = (
            normalize_text(name) if table.unique in columns else col(name)
            for name in names
        )
        return struct(
            *(part.alias(column) for part, column in zip(parts, columns))
        ).alias("value")

    row_key = struct(*table.key).alias("owner")
    new_names = [
        f"new_{name}" if name in statement.assignments else name for name in columns
    ]
    proposed = df.select("*", build_key(new_names), row_key)
    existing = filter_by_keys(
        before.select(build_key(list(columns)), row_key), proposed, "value"
    ).selectExpr("*", "owner AS holder")
    candidates = existing.unionByName(
        accepted_rows(proposed).select("value", "owner"), allowMissingColumns=True
    )
    winner_sql = "CASE count(holder) WHEN 0 THEN min(owner) WHEN 1 THEN min(holder) END AS winner"
    resolved = skew_join(
        proposed, candidates.groupBy("value").agg(expr(winner_sql)), "value", "left"
    )
    return reject(resolved, expr("winner IS DISTINCT FROM owner"), "duplicate").select(
        *df.columns
    )


def _demote_earlier_primaries(
    updated: DataFrame, unmatched: DataFrame
) -> list[DataFrame]:
    """Demote superseded primary addresses. If a statement sets several for one customer, keep the highest id."""
    claims = (
        updated.filter(BECAME_PRIMARY)
        .groupBy("customer_id")
        .agg(expr("max(address_id) AS claimed"))
    )
    is_primary = expr("if(is_primary AND claimed != address_id, false, is_primary)")
    return [
        skew_join(df, claims, "customer_id", "left")
        .withColumn("is_primary", is_primary)
        .drop("claimed")
        for df in (updated, unmatched)
    ]


def _append_price_history(
    history: DataFrame, updated: DataFrame, changed_at: TimeLike
) -> DataFrame:
    old_prices = exprs(
        "old.shipping_price AS old_shipping_price",
        "old.selling_price AS old_selling_price",
    )
    images = updated.select("product_id", *old_prices, price_changed("old.", ""))
    return insert(
        history, capture_price_changes(images, changed_at, history), PRICE_HISTORY
    )


def _refresh_characteristic_ids(categories: DataFrame, links: DataFrame) -> DataFrame:
    ids_by_category = links.groupBy("category_id").agg(
        expr("sort_array(collect_set(characteristic_id)) AS linked")
    )
    joined = categories.join(ids_by_category, "category_id", "left")
    return joined.withColumn(
        "characteristic_ids", expr("coalesce(linked, array())")
    ).drop("linked")
