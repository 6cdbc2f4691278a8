"""Directory layout and compaction scheme for tables written incrementally in batches.

Batch `n` is written once, to `batch=n`. Every 4th directory also compacts the previous three batches, every 16th
the previous fifteen, and so on. Both the number of directories to read and the number of times a row is
rewritten therefore grow logarithmically with the batch count.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem

MERGE_FACTOR = 4


def get_first_merged_batch_id(batch_id: int) -> int:
    """Return the ID of the earliest batch stored in the directory for `batch_id`."""
    span = 1
    while (batch_id + 1) % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return batch_id + 1 - span


def get_batch_paths(table_dir: str, before: int, since: int = 0) -> list[str]:
    """Return the directories that cover each batch in the range [`since`, `before`) exactly once."""
    paths = []
    while before > since:
        paths.append(f"{table_dir}/batch={before - 1}")
        before = get_first_merged_batch_id(before - 1)
    return paths


def count_committed_batches(fs: HadoopFileSystem, table_dir: str) -> int:
    """Return the number of committed batches."""
    return max(
        (
            int(path.rpartition("=")[2]) + 1
            for path in fs.matching(f"{table_dir}/batch=*")
        ),
        default=0,
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def read_paths(spark: SparkSession, paths: list[str], ddl: str) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(ddl).parquet(*paths) if paths else create_empty_df(spark, ddl)
    )
