"""Group and join with bounded task sizes, regardless of input size or key skew.

The session's shuffle partition count is fixed, so its tasks grow with the input. Here the task count scales with
the row count, and hot keys are salted into buckets (*parts*) that go to different tasks. Hot keys are detected
from a sample and embedded in the plan as literals. Sampling affects only load balance, never results.
"""

from collections import defaultdict
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

ROWS_PER_TASK = 1_000_000
PARTS_PER_TASK = 4
SAMPLES_PER_PART = 25

PART_COLUMN = "_part"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and limits each task to about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def _key_hash_sql(key: str) -> str:
    """Return SQL that hashes the key consistently across integer types."""
    return f"xxhash64(string({key})) AS _mark"


class ShardPlan(NamedTuple):
    """A salting plan: the number of `tasks`, and the hot key hashes (`heavy`) grouped by salt bucket count."""

    tasks: int
    heavy: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, key: str, expanded_row_count: int = 0) -> Self:
        """Build a plan for `df`, or for its `expanded_row_count` after fan-out. Reads `df` twice, so pass a scan."""
        row_count = df.count()
        num_tasks = estimate_task_count(
            df.sparkSession, max(row_count, expanded_row_count)
        )
        fraction = SAMPLES_PER_PART * PARTS_PER_TASK * num_tasks / max(row_count, 1)
        key_counts = (
            df.select(key)
            .sample(fraction=min(fraction, 1.0), seed=0)
            .groupBy(expr(_key_hash_sql(key)))
            .count()
        )
        hot_keys = defaultdict(list)
        for key_hash, sample_count in sorted(
            key_counts.filter(f"count > {SAMPLES_PER_PART}").collect()
        ):
            hot_keys[1 << (sample_count // SAMPLES_PER_PART).bit_length()].append(
                key_hash
            )
        return cls(num_tasks, dict(hot_keys))

    def deal(self, df: DataFrame, key: str, *salt_cols: str) -> DataFrame:
        """Repartition by `key` and a new salt column, `PART_COLUMN`. Rows with equal `key` and `salt_cols` stay together.

        Neither `look_up` nor a grouping that includes both partitioning columns needs another shuffle.
        """
        return self._partitioned(
            df, key, f"pmod(xxhash64({', '.join(salt_cols)}), {self._parts()})"
        )

    def look_up(
        self, salted: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join the output of `deal` on its `key`, replicating rows of `table` to their key's salt buckets."""
        replicated = self._partitioned(
            table, key, f"explode(sequence(0L, {self._parts()} - 1))"
        )
        return salted.join(replicated, [key, PART_COLUMN], how).drop(PART_COLUMN)

    def join(
        self, df: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join on `key`."""
        return self.look_up(self.deal(df, key, *df.columns), table, key, how)

    def _parts(self) -> str:
        cases = [
            f"WHEN _mark IN ({', '.join(map(str, hashes))}) THEN {num_buckets}L"
            for num_buckets, hashes in self.heavy.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1L END" if cases else "1L"

    def _partitioned(self, df: DataFrame, key: str, salt_expr: str) -> DataFrame:
        salted = df.selectExpr("*", _key_hash_sql(key)).selectExpr(
            *df.columns, f"{salt_expr} AS {PART_COLUMN}"
        )
        return salted.repartition(self.tasks, key, PART_COLUMN)
