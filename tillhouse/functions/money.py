"""Exact decimal expressions for monetary amounts. `shipping_price` is the shop's unit cost."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_TYPE = "decimal(38,2)"

REVENUE = "quantity * selling_price"
PROFIT = "quantity * (selling_price - shipping_price)"


def total(amount_sql: str, alias: str) -> Column:
    """Sum a SQL expression into a column named `alias`, exact to the cent."""
    return expr(f"CAST(sum({amount_sql}) AS {AMOUNT_TYPE}) AS {alias}")


def amount_or_zero(column: str) -> Column:
    """Return the amount in `column`, replacing nulls (e.g. from an outer join) with zero."""
    return expr(f"coalesce({column}, CAST(0 AS {AMOUNT_TYPE})) AS {column}")
