"""Tables partitioned by month, whose partitions can be replaced individually."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.sources.batch_folders import create_empty_df
from tillhouse.sources.output import Output, make_compressed_writer


class MonthlyTable:
    """A Parquet table stored as `<name>/month_start=<date>/edition=<n>`. Reads use each month's latest version.

    Replacing a month adds a version (`edition`) rather than overwriting files. Concurrent readers are
    unaffected, and a failed rewrite leaves the partition unchanged.
    """

    def __init__(self, output: Output, name: str, ddl: str):
        self._output = output
        self._folder = f"{output.folder}/{name}"
        self._ddl = f"{ddl}, month_start date"
        self._empty = create_empty_df(output.spark, self._ddl)

    def publish(self, df: DataFrame) -> None:
        """Idempotently write the initial version of every month in `df`.

        The data is not shuffled: each input partition produces one file for every month it contains.
        """
        writer = make_compressed_writer(df.select(*self._empty.columns)).partitionBy(
            "month_start"
        )
        initial_load_path = self._output.write_once(
            f"{self._folder}/_first", writer.parquet
        )
        for path in self._output.files.matching(f"{initial_load_path}/month_start=*"):
            self._output.files.move(
                path, f"{self._folder}/{path.rpartition('/')[2]}/edition=0"
            )

    def replace_month(self, df: DataFrame, month: date) -> None:
        """Write the rows of `df` for `month` as a new version of that partition."""
        partition_dir = f"month_start={month:%Y-%m}-01"
        next_version = self._latest_editions().get(partition_dir, -1) + 1
        month_df = (
            df.select(*self._empty.columns)
            .filter(f"month_start = '{month:%Y-%m}-01'")
            .drop("month_start")
        )
        self._output.write_once(
            f"{self._folder}/{partition_dir}/edition={next_version}",
            make_compressed_writer(month_df).parquet,
        )

    def read(self) -> DataFrame:
        """Read the latest version of each month. Filtering on `month_start` enables partition pruning."""
        paths = [
            f"{self._folder}/{partition_dir}/edition={version}"
            for partition_dir, version in self._latest_editions().items()
        ]
        if not paths:
            return self._empty
        reader = self._output.spark.read.schema(self._ddl).option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).drop("edition")

    def _latest_editions(self) -> dict[str, int]:
        latest_versions: dict[str, int] = {}
        for path in self._output.files.matching(
            f"{self._folder}/month_start=*/edition=*"
        ):
            *_, partition_dir, version_dir = path.split("/")
            latest_versions[partition_dir] = max(
                latest_versions.get(partition_dir, 0),
                int(version_dir.removeprefix("edition=")),
            )
        return latest_versions
