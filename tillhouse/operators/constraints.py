"""Queries that find table constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.text import normalize_text, is_one_of
from tillhouse.functions.value_forms import type_violation_sql, cast_value_sql
from tillhouse.operators.balance import skew_join
from tillhouse.schema import Field, Table


def null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per null in a non-nullable column, with that column named in `column_name`."""
    required = [field.name for field in table.fields if not field.nullable]
    return _violations_by_column(
        df, table, {name: f"if({name} IS NULL, 'null', NULL)" for name in required}
    )


def type_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that does not fit its declared column type, with `column_name` and `kind`.

    Input columns may be strings or have wider types than the schema declares.
    """
    dtypes = dict(df.dtypes)
    checks = {
        field.name: type_fault_sql(field.name, dtypes[field.name], field)
        for field in table.fields
    }
    return _violations_by_column(df, table, checks)


def type_fault_sql(value: str, spark_type: str, field: Field) -> str:
    """Build a SQL expression for the kind of type violation, or null if the value fits `field` or is null."""
    if spark_type == "string" or field.spark_type == "string":
        return type_violation_sql(f"string({value})", field.kind, field.max_length)
    if spark_type == field.spark_type:
        return "string(NULL)"
    return f"if({value} IS NOT NULL AND {cast_value_sql(value, field.kind)} IS NULL, 'out_of_range', NULL)"


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return df.groupBy(*key).agg(expr("count(*) AS row_count")).filter("row_count > 1")


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate string values with their `row_count`, ignoring case and trailing spaces."""
    return primary_key_violations(
        df.select(normalize_text(column).alias(column)), [column]
    )


def foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose foreign key has no match in the parent. Null foreign keys are allowed."""
    orphans = child.filter(f"{column} IS NOT NULL").join(
        parent.selectExpr(f"{key} AS {column}"), column, "anti"
    )
    return orphans.select(*child.columns)


def with_parent_lookup(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    key: str,
    flag_col: str,
    parent_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the parent's `parent_cols` and a boolean `flag_col` indicating whether `column` matches a parent row.

    If the parent has a `since` column, a parent row counts as a match only for rows whose `seq` is greater
    than its `since`, or for all rows if `since` is null.
    """
    lookup_exprs = [f"{key} AS {column}", *parent_cols, "true AS _found"]
    exists_sql = "_found IS NOT NULL"
    if "since" in parent.columns:
        lookup_exprs.append("since AS _since")
        exists_sql += " AND coalesce(_since < seq, true)"
    lookup = parent.selectExpr(*lookup_exprs)
    return skew_join(df, lookup, column, "left").selectExpr(
        *df.columns, *parent_cols, f"{exists_sql} AS {flag_col}"
    )


def allowed_value_violations(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return rows whose value is not in `allowed`, ignoring case and trailing spaces. Nulls are allowed."""
    return df.filter(~is_one_of(column, allowed))


def _violations_by_column(
    df: DataFrame, table: Table, checks: dict[str, str]
) -> DataFrame:
    """Return one row per violation. `checks` maps column names to SQL that yields the violation `kind` or null."""
    secret_cols = [field.name for field in table.fields if field.secret]
    structs = ", ".join(
        f"struct('{name}' AS column_name, {kind} AS kind)"
        for name, kind in checks.items()
    )
    return (
        df.filter(f"coalesce({', '.join(checks.values())}) IS NOT NULL")
        .selectExpr("*", f"inline(array({structs}))")
        .filter("kind IS NOT NULL")
        .drop(*secret_cols)
    )
