"""Apply row-level validation to incoming import rows, and route them to typed staging tables or to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently
from tillhouse.imports.loading import load_outcomes, select_table_rows
from tillhouse.imports.parsing import check_rows
from tillhouse.schema import IMPORT_ROWS, Table
from tillhouse.sources.batch_folders import create_empty_df
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES, StreamJob, filter_unseen_rows

QUARANTINE = "quarantine"


def _routed(import_rows: DataFrame) -> DataFrame:
    return check_rows(import_rows).selectExpr(
        "*", f"if(reason IS NULL, target_table, '{QUARANTINE}') AS folder"
    )


class ImportStaging(StreamJob):
    """Writes each row once, to `staging/batch=<id>/folder=<target table>` or `.../folder=quarantine`.

    A micro-batch's partitions commit atomically. Key, foreign key and status checks are deferred to the load step.
    """

    feeds = (IMPORT_ROWS,)

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        self.seen = BatchTable(output, "seen_rows", "seq bigint", "seq")
        self._path = f"{output.folder}/staging"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = filter_unseen_rows(batch_df, self.seen, batch_id, "seq")
        staging_writer = _routed(unseen_df).write.partitionBy("folder")
        run_concurrently(
            self.spark,
            lambda: self.output.write_once(
                f"{self._path}/batch={batch_id}", staging_writer.parquet
            ),
            lambda: self.seen.append(unseen_df.select("seq").distinct(), batch_id),
        )

    def staged(self, table: Table) -> DataFrame:
        """Return the rows ready to load into `table`, with types and defaults applied."""
        return select_table_rows(
            self._written().filter(f"folder = '{table.name}'"), table
        ).drop("reason", "payload")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their outcomes."""
        return load_outcomes(self._written().filter(f"folder = '{QUARANTINE}'"))

    def result(self) -> DataFrame:
        outcomes_df = self._written().selectExpr(
            "to_date(sent_at) AS sent_day",
            "target_table",
            "coalesce(reason, 'staged') AS outcome",
        )
        return outcomes_df.groupBy(*outcomes_df.columns).agg(
            expr("count(*) AS row_count")
        )

    def _written(self) -> DataFrame:
        if not self.output.files.matching(f"{self._path}/batch=*/folder=*"):
            return _routed(create_empty_df(self.spark, IMPORT_ROWS.ddl))
        return self.spark.read.parquet(self._path)


def stream_import_staging(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stage or quarantine incoming import rows, and return row counts by day, target table and outcome."""
    return ImportStaging.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()
