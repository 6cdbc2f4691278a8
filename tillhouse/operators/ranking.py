"""Select the top rows of each group without shuffling the entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest value of the SQL expression `version` for each key.

    This uses an aggregate, so each task reduces its rows to one per key before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        expr(f"max_by(struct({', '.join(value_cols)}), {version}) AS _latest")
    )
    return latest.selectExpr(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group by a SQL ordering, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit in each
    task before the shuffle, so only the top rows of a large group are shuffled.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit:d}")
