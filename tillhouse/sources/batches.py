"""Append-only tables with one directory per batch, for streaming and incremental jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently, map_concurrently
from tillhouse.sources.batch_folders import (
    count_committed_batches,
    get_batch_paths,
    get_first_merged_batch_id,
    create_empty_df,
    read_paths,
)
from tillhouse.sources.output import Output

MergeFunction = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A Parquet table stored as `<name>/batch=<id>`, with ids from 0. Batch writes are idempotent.

    Without a `merge_fn`, the table is the union of its batches. With one, the batches hold upserts or partial
    aggregates, and `merge_fn` reduces them to the current rows. Compaction applies `merge_fn` and sorts by
    the `key` column, so that key-range lookups read only the matching row groups.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        ddl: str,
        key: str,
        merge_fn: MergeFunction | None = None,
    ):
        self._output = output
        self._folder = f"{output.folder}/{name}"
        self._ddl = ddl
        self._columns = create_empty_df(output.spark, ddl).columns
        self._key = key
        self._fold = merge_fn or (lambda df: df)

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return count_committed_batches(self._output.files, self._folder)

    def append(
        self, df: DataFrame, batch_id: int, *pre_commit_tasks: Callable[[], object]
    ) -> None:
        """Write the table's columns from `df` as a batch, unless that batch already exists.

        `pre_commit_tasks` run concurrently with the write, and the batch is committed only after they succeed.
        """
        df = df.select(*self._columns)
        if paths_to_compact := get_batch_paths(
            self._folder, batch_id, since=get_first_merged_batch_id(batch_id)
        ):
            merged_df = self._fold(
                read_paths(self._output.spark, paths_to_compact, self._ddl).union(df)
            )
            # Also sort by a row hash so that a hot key can be split across files.
            df = merged_df.orderBy(self._key, F.hash(*self._columns))

        def write_batch(staging_path: str) -> None:
            run_concurrently(
                self._output.spark,
                lambda: df.write.parquet(staging_path),
                *pre_commit_tasks,
            )

        self._output.write_once(f"{self._folder}/batch={batch_id}", write_batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch `before`."""
        return self._fold(self.entries(before))

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows, so that callers can filter by key before merging."""
        paths = get_batch_paths(
            self._folder, self.batches if before is None else before
        )
        return read_paths(self._output.spark, paths, self._ddl)


def append_all(batch_id: int, dfs_by_table: Mapping[BatchTable, DataFrame]) -> None:
    """Append one batch to several tables concurrently."""
    spark = next(iter(dfs_by_table.values())).sparkSession
    map_concurrently(
        spark, lambda table: table.append(dfs_by_table[table], batch_id), dfs_by_table
    )
