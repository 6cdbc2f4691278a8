"""Source readers and micro-batch commit logic shared by the streaming jobs.

The streaming queries are stateless. Each job keeps its state in its own tables, so a hot key can still be
processed by many tasks and old state never has to be evicted.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import ClassVar, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.balance import lookup_by_key
from tillhouse.schema import Feed, Table
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import short_lived_tables
from tillhouse.sources.tables import DataDir, Shop

# Maximum bytes per feed in a micro-batch. A single file over the limit is still read whole.
BATCH_BYTES = 1 << 30
MIN_BACKFILL_BATCHES = 3


def read_feed(
    spark: SparkSession, source_dir: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under `source_dir` recursively, oldest first, with the feed's declared schema."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": batch_bytes,
    }
    return spark.readStream.schema(feed.ddl).options(**options).parquet(source_dir)


def filter_unseen_rows(
    batch_df: DataFrame, seen_table: BatchTable, batch_id: int, key: str
) -> DataFrame:
    """Deduplicate across batches by dropping rows whose `key` an earlier batch wrote to `seen_table`."""
    seen_keys_df = lookup_by_key(
        seen_table.entries(before=batch_id).select(key), batch_df, key
    )
    return batch_df.join(seen_keys_df, key, "anti").select(*batch_df.columns)


@contextmanager
def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` bound to `spark`, because the streaming query's own session may lack AQE skew handling."""
    view_name = f"batch_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamJob(ABC):
    """Streams `feeds`, uses `tables` for lookups, and merges each micro-batch into `BatchTable`s in one directory.

    `merge` must read only state written by earlier batches. A retried batch then recomputes the same rows
    and writes only the tables that it had not yet committed.
    """

    feeds: ClassVar[tuple[Feed, ...]]
    tables: ClassVar[tuple[Table, ...]] = ()
    needs_seq_order: ClassVar[bool] = False

    def __init__(self, shop: Shop, output: Output):
        self.spark = shop.spark
        self.shop = shop
        self.output = output

    def events(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to `merge`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `events` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all rows processed so far from the job's tables."""

    @classmethod
    def caught_up(
        cls,
        spark: SparkSession,
        data_dir: DataDir,
        out_dir: str | None,
        inbox: str | None,
        batch_bytes: int = BATCH_BYTES,
    ) -> Self:
        """Process all new files in `inbox`, or backfill from `data_dir` if there is no inbox, and return the job."""
        shop = Shop(spark, data_dir)
        # Only archived feeds must stay unchanged between runs; lookup tables may be updated.
        archived_feeds = cls.feeds if inbox is None else ()
        job = cls(
            shop,
            Output.for_job(cls.__name__, shop, archived_feeds, out_dir, inbox=inbox),
        )
        map_concurrently(spark, shop.read, cls.tables)
        writer = (
            job.backfill(batch_bytes)
            if inbox is None
            else job.follow(inbox, batch_bytes)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return job

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a writer from one stream per feed, from any source, checkpointed in the job's output directory.

        The caller sets the trigger and starts the query.
        """
        writer = self.events(*streams).writeStream.foreachBatch(self._take_batch)
        return writer.option("checkpointLocation", f"{self.output.folder}/_checkpoint")

    def follow(self, inbox: str, batch_bytes: int = BATCH_BYTES) -> DataStreamWriter:
        """Build a writer that processes files as they arrive under `<inbox>/<feed>`."""
        return self.writer(
            *(
                read_feed(self.spark, f"{inbox}/{feed.name}", feed, batch_bytes)
                for feed in self.feeds
            )
        )

    def backfill(self, batch_bytes: int = BATCH_BYTES) -> DataStreamWriter:
        """Build a writer that replays the shop's archived feeds, complete and unmodified, in several micro-batches."""
        return self.writer(
            *map_concurrently(
                self.spark,
                lambda feed: self._read_archive(feed, batch_bytes),
                self.feeds,
            )
        )

    def _read_archive(self, feed: Feed, batch_bytes: int) -> DataFrame:
        """Stream an archived feed in place, or from a repartitioned copy if it is one file or needs `seq` order."""
        fs = self.output.files
        source_dir = self.shop.path(feed)
        size_bytes = self.shop.size(feed)
        if self.needs_seq_order or len(self.shop.read(feed).inputFiles()) < 2:
            num_partitions = max(MIN_BACKFILL_BATCHES, ceil(size_bytes / batch_bytes))
            source_dir = f"{self.output.folder}/deliveries/{feed.name}"
            size_bytes = fs.size(
                self.output.write_once(
                    source_dir,
                    lambda staging_path: self._cut(feed, staging_path, num_partitions),
                )
            )
        return read_feed(
            self.spark,
            source_dir,
            feed,
            min(batch_bytes, size_bytes // MIN_BACKFILL_BATCHES + 1),
        )

    def _cut(self, feed: Feed, target_dir: str, num_partitions: int) -> None:
        self.shop.read(feed).repartitionByRange(num_partitions, "seq").write.parquet(
            target_dir
        )
        part_files = self.output.files.matching(f"{target_dir}/part-*")
        self.output.files.date_in_order(
            sorted(part_files, key=lambda path: (len(path), path))
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.spark), _rebind_to_session(
            self.spark, batch_df
        ) as rebound_df:
            self.merge(rebound_df, batch_id)
