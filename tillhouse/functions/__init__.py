"""Column expressions shared by the jobs. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for `agg` and other methods with no `selectExpr` equivalent."""
    return [expr(expression) for expression in expressions]
