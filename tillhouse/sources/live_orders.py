"""Read the orders that a running intake stream has committed to its output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillhouse.operators.ranking import latest_per_key
from tillhouse.schema import ORDER_DETAILS, PRODUCT_CHARACTERISTICS, SHOP_ORDERS, Table
from tillhouse.sources.batch_folders import (
    count_committed_batches,
    get_batch_paths,
    read_paths,
)
from tillhouse.sources.files import HadoopFileSystem

LIVE_TABLES = (SHOP_ORDERS, ORDER_DETAILS, PRODUCT_CHARACTERISTICS)

STATUS_UPDATES = "status_updates"
STATUS_UPDATE_DDL = "order_id string, new_status string, update_number bigint"


def last_statuses(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, ["order_id"], "update_number")


class LiveOrders:
    """A snapshot of an intake stream's order headers, lines and product characteristics, taken at construction.

    Each batch commits its headers last. Reading all three tables only up to the last committed header batch
    therefore returns complete orders, even if the stream stopped mid-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        fs = HadoopFileSystem(spark, folder)
        updates_dir = f"{folder}/{STATUS_UPDATES}"
        self._update_paths = get_batch_paths(
            updates_dir, count_committed_batches(fs, updates_dir)
        )
        self.batches = count_committed_batches(fs, f"{folder}/{SHOP_ORDERS.name}")

    def paths(self, table: Table) -> list[str]:
        """Return all directories that `read` scans for `table`."""
        return self._row_paths(table) + (
            self._update_paths if table == SHOP_ORDERS else []
        )

    def read(self, table: Table) -> DataFrame:
        df = read_paths(self._spark, self._row_paths(table), table.ddl)
        if table != SHOP_ORDERS:
            return df
        latest_statuses_df = last_statuses(
            read_paths(self._spark, self._update_paths, STATUS_UPDATE_DDL)
        )
        joined_df = df.join(latest_statuses_df, "order_id", "left")
        return joined_df.withColumn(
            "order_status", coalesce("new_status", "order_status")
        ).select(*table.columns)

    def _row_paths(self, table: Table) -> list[str]:
        return get_batch_paths(f"{self._folder}/{table.name}", self.batches)
