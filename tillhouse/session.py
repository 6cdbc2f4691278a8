"""Spark session setup and default configuration for the library's jobs."""

from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single product or customer can account for a large share of rows, so always split skewed
    # join partitions, even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job or micro-batch generates more classes than the default cache size of 100, forcing recompilation each run.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # With per-session class loaders, executors query the driver for every class that generated code references.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_distribution_lock = Lock()


def build_session(
    app_name: str = "tillhouse", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from `spark-submit` or `extra_conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Call this before sending functions to their Python workers."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "packages", f"{package_dir.name}.zip"
    )
    with _distribution_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributed.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
