"""Inserts and updates as transformations: each takes a table and returns its next version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.times import TimeLike, time_sql
from tillhouse.functions.value_forms import default_sql
from tillhouse.operators.ordered import with_row_number
from tillhouse.schema import Table


def apply_defaults(
    df: DataFrame, table: Table, now: TimeLike | None = None
) -> DataFrame:
    """Add missing optional columns with their default values. Nulls in existing columns are preserved.

    Time defaults use `now` if given, otherwise the query start time.
    """
    now_sql = "localtimestamp()" if now is None else time_sql(now)
    optional = [field for field in table.fields if field.nullable or field.default]
    missing = [field for field in optional if field.name not in df.columns]
    return df.selectExpr(
        "*", *(f"{default_sql(field, now_sql)} AS {field.name}" for field in missing)
    )


def conform_to_schema(
    df: DataFrame, table: Table, now: TimeLike | None = None
) -> DataFrame:
    """Prepare rows for an insert: apply defaults, then select the table's columns and cast them to its types."""
    with_defaults = apply_defaults(df, table, now)
    missing = [
        column for column in table.columns if column not in with_defaults.columns
    ]
    if missing:
        raise ValueError(
            f"an insert into {table.name} needs the columns {', '.join(missing)}"
        )
    return with_defaults.selectExpr(
        *(
            f"CAST({field.name} AS {field.spark_type}) AS {field.name}"
            for field in table.fields
        )
    )


def insert(
    target_df: DataFrame, new_df: DataFrame, table: Table, now: TimeLike | None = None
) -> DataFrame:
    """Return `target_df` with `new_df` appended, matching columns by name."""
    return target_df.unionByName(conform_to_schema(new_df, table, now))


def next_identity(target_df: DataFrame, id_col: str) -> int:
    """Return the maximum existing ID plus one, or 1 if the table is empty."""
    return target_df.selectExpr(f"coalesce(max({id_col}), 0) + 1").first()[0]


def assign_identity(
    new_df: DataFrame, id_col: str, order_by: Sequence[str], target_df: DataFrame
) -> DataFrame:
    """Assign consecutive IDs to new rows in the given order, starting after the maximum ID in `target_df`."""
    return with_row_number(new_df, order_by, id_col, next_identity(target_df, id_col))


def update_where(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]
) -> DataFrame:
    """Set columns where the condition is true, leaving rows where it is false or null unchanged.

    The condition and values are Columns or SQL expressions, all evaluated against the row before the update.
    Column types are preserved.
    """
    types = dict(df.dtypes)
    unknown = [name for name in assignments if name not in types]
    if unknown:
        raise ValueError(f"cannot assign to unknown columns: {', '.join(unknown)}")
    return df.withColumns(
        {
            name: when(
                _as_column(condition), _as_column(value).cast(types[name])
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def change_images(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys and `old_*`/`new_*` column pairs of rows updated between two versions of a table."""
    common_cols = [
        column
        for column in before.columns
        if column in after.columns and column not in keys
    ]
    old = before.selectExpr(
        *keys, *(f"{column} AS old_{column}" for column in common_cols)
    )
    new = after.selectExpr(
        *keys, *(f"{column} AS new_{column}" for column in common_cols)
    )
    image_cols = [
        f"{side}_{column}" for column in common_cols for side in ("old", "new")
    ]
    has_changed = " OR ".join(
        f"old_{column} IS DISTINCT FROM new_{column}" for column in common_cols
    )
    return old.join(new, list(keys)).filter(has_changed).select(*keys, *image_cols)


def _as_column(expression: Column | str) -> Column:
    return expr(expression) if isinstance(expression, str) else expression
