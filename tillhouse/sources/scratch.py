"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the optimizer
accurate size statistics for join planning. Only the randomly named directories created here are ever deleted.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "TILLHOUSE_LOCAL_SCRATCH"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to `LOCAL_SCRATCH_ENV_VAR`, then the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


@cache
def _get_app_scratch_folder(
    spark: SparkSession, shared: str
) -> tuple[HadoopFileSystem, str]:
    fs = HadoopFileSystem(spark, shared)
    return fs, fs.folder_until_exit(shared)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the application or enclosing `short_lived_tables` block exits."""
    scratch_dir = (
        _scoped_scratch_folder.get()
        or _get_app_scratch_folder(spark, get_checkpoint_folder(spark))[1]
    )
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    fs, app_scratch_dir = _get_app_scratch_folder(spark, get_checkpoint_folder(spark))
    return fs.own_folder(_scoped_scratch_folder.get() or app_scratch_dir)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long-running application."""
    folder = _create_scratch_folder(spark)
    token = _scoped_scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so that it is computed only once.

    In a loop, pass the previous iteration's result as `replacing` to release it after the write.
    """
    folder = _create_scratch_folder(df.sparkSession)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder.path
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()
