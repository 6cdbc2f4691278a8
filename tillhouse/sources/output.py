"""Atomic, idempotent writes to a job's output directory.

Each table is written to a hidden staging path and renamed on completion, and existing tables are never
rewritten. A job restarted on the same directory therefore writes only the missing tables, without losing
or duplicating rows. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import json
from collections.abc import Callable, Iterable
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.schema import Table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import Shop, get_table_path

MANIFEST_FILE = "_run.json"


def make_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer. Published tables are mostly order ids and names, which Snappy compresses poorly."""
    return df.write.option("compression", "zstd")


def _get_file_version(spark: SparkSession, path: str) -> dict[str, int]:
    fs = HadoopFileSystem(spark, path)
    return {"bytes": fs.size(path), "modified_at": fs.modified_at(path)}


class Output:
    """An output directory of write-once tables and files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = HadoopFileSystem(spark, self.folder)

    @classmethod
    def for_job(
        cls,
        job: str,
        shop: Shop,
        inputs: Iterable[Table],
        out_dir: str | None,
        **parameters: object,
    ) -> Self:
        """Validate a job's inputs and reserve `out_dir` with a run manifest; if None, use a new scratch directory.

        A directory initialized by another job, or with different inputs or parameters, is rejected because
        resuming there would mix the tables of two runs.
        """
        inputs = list(dict.fromkeys(inputs))
        map_concurrently(shop.spark, shop.read, inputs)
        if out_dir is None:
            return cls(shop.spark, new_scratch_path(shop.spark, job))
        output = cls(shop.spark, out_dir)
        input_versions = {
            path: _get_file_version(shop.spark, path)
            for table in inputs
            for path in shop.all_paths(table)
        }
        output._claim(
            json.dumps(
                {"job": job, "inputs": input_versions, **parameters},
                indent=2,
                default=str,
            )
        )
        return output

    def _claim(self, manifest: str) -> None:
        path = f"{self.folder}/{MANIFEST_FILE}"
        if not self.files.exists(path) and self.files.matching(f"{self.folder}/[^_.]*"):
            raise ValueError(
                f"{self.folder} already holds other files; choose a new output folder"
            )
        self.write_once(
            path, lambda staging_path: self.files.write_text(staging_path, manifest)
        )
        if self.files.read_text(path) != manifest:
            raise ValueError(
                f"{self.folder} belongs to a different run, see {path}; choose a new folder"
            )

    def subfolder(self, name: str) -> "Output":
        """Return an `Output` for a subdirectory, with the same guarantees."""
        return Output(self.spark, f"{self.folder}/{name}")

    def staging_path(self) -> str:
        """Return a unique staging path in this directory that Spark's readers ignore."""
        return f"{self.folder}/_staging/{uuid4().hex}"

    def write_once(self, path: str, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` with a staging path and rename the result to `path`, unless `path` already exists."""
        if not self.files.exists(path):
            staging_path = self.staging_path()
            write_fn(staging_path)
            self.files.move(staging_path, path)
        return path

    def has(self, *names: str) -> bool:
        """Return whether all named tables are published, so that a resumed job can skip recomputing them."""
        return all(
            self.files.exists(get_table_path(self.folder, name)) for name in names
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table once, using the data directory layout, and read it back."""
        path = self.write_once(
            get_table_path(self.folder, name), make_compressed_writer(df).parquet
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda item: self.publish(*item), tables.items()
                ),
            )
        )

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read a published table with the given schema, or with its stored schema by default."""
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(get_table_path(self.folder, name))

    def publish_figures(self, name: str, **metrics: object) -> None:
        """Write metrics, such as model scores, to a JSON file."""
        metrics_json = json.dumps(metrics, indent=2)
        self.write_once(
            f"{self.folder}/{name}.json",
            lambda staging_path: self.files.write_text(staging_path, metrics_json),
        )

    def read_figures(self, name: str) -> dict:
        return json.loads(self.files.read_text(f"{self.folder}/{name}.json"))
