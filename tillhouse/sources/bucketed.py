"""Tables bucketed and sorted by a join key, so that joins between them avoid a shuffle.

Spark stores the bucket spec only in a catalog. This module also saves it in the table's directory, so that
any later session can restore it by registering the directory as an external table.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.sources.files import HadoopFileSystem

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a new Parquet table bucketed by `key`, with one sorted file per bucket."""
    fs = HadoopFileSystem(rows.sparkSession, path)
    table_name = _make_catalog_name(path)
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=fs.qualified(path))
    # The table is external, so this drops only the catalog entry created above and keeps the data files.
    rows.sparkSession.sql(f"DROP TABLE {table_name}")
    fs.write_text(
        f"{path}/{_BUCKET_METADATA_FILE}", json.dumps({"key": key, "buckets": buckets})
    )


def read_bucketed(spark: SparkSession, path: str, table: Table) -> DataFrame | None:
    """Read a table with its bucket spec, or return None if it was not written by `write_bucketed`."""
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(f"{path}/{_BUCKET_METADATA_FILE}"):
        return None
    metadata_json = fs.read_text(f"{path}/{_BUCKET_METADATA_FILE}")
    bucket_spec = json.loads(metadata_json)
    table_name = _make_catalog_name(path + metadata_json)
    if bucket_spec["key"] not in table.columns:
        raise ValueError(
            f"{path} is bucketed by {bucket_spec['key']!r}, which is no column of {table.name}"
        )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet
            CLUSTERED BY ({bucket_spec["key"]}) SORTED BY ({bucket_spec["key"]}) INTO {bucket_spec["buckets"]:d} BUCKETS
            LOCATION :path""",
        {"path": fs.qualified(path)},
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _make_catalog_name(text: str) -> str:
    return f"tillhouse_{hashlib.sha256(text.encode()).hexdigest()[:24]}"
