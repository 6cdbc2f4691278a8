"""Shared DataFrame helpers for corpus operators: adding columns without name collisions, and size-bounded lookups."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.texts import slice_by_size, byte_sizes
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import distribute_package

Columns = Mapping[str, np.ndarray | pa.Array]

WHITESPACE = " \t\n\v\f\r"
MAX_BROADCAST_BYTES = 32 << 20
FREQUENT_BUCKETS = 1 << 14
FREQUENT_PER_BUCKET = 16


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of `df` that are not in `names`, ignoring case. `names` must be lowercase."""
    excluded = set(names)
    return [name for name in df.columns if name.lower() not in excluded]


def pack_columns(names: Iterable[str]) -> Column:
    """Pack the given columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, names)).alias("row")


def with_batch_computed_columns(
    df: DataFrame, input_col: Column, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to `input_col` in batches of about 1 MB.

    Only `input_col` is serialized to Python. The result is unpacked with a generator expression, because
    predicate pushdown through a plain projection would evaluate the UDF twice.
    """
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def compute_struct(values: pa.Array) -> pa.Array:
        columns = compute(values)
        arrays = [pa.array(columns[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(_sizes(values)):
                yield compute_struct(values[chunk])

    return df.select(
        *map(quoted, columns_except(df, schema.names)),
        inline(array(compute_udf(input_col))),
    )


def _sizes(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's element count. Structs are sized by their first field."""
    if pa.types.is_struct(values.type):
        return _sizes(values.field(0))
    return (
        values.value_lengths().fill_null(0).to_numpy()
        if pa.types.is_list(values.type)
        else byte_sizes(values)
    )


def fits_broadcast(df: DataFrame, row_bytes_sql: str) -> bool:
    """Whether the SQL expression `row_bytes` sums to no more than `MAX_BROADCAST_BYTES`."""
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()
    return total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes_sql: str) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df, row_bytes_sql) else df


def sample_frequent_hashes(
    docs: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    fraction: float,
    min_count: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent hashes in a random `fraction` of the texts and their sample counts, sorted by hash.

    Like range partition bounds, these only affect how an operator distributes its work, never its result.
    The output size is bounded by keeping only the top hashes from each of a fixed number of buckets.
    """

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"])):
                hashes, counts = np.unique(
                    hash_fn(batch["text"][chunk]), return_counts=True
                )
                yield pa.record_batch({"hash": hashes, "n": counts})

    distribute_package(docs.sparkSession)
    counts_df = (
        docs.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_hashes, "hash bigint, n bigint")
    )
    bucketed_df = counts_df.withColumn(
        "bucket", pmod("hash", lit(FREQUENT_BUCKETS))
    ).repartition("bucket")
    frequent_df = (
        bucketed_df.groupBy("bucket", "hash")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_count)
    )
    top_hashes = (
        top_per_group(
            frequent_df, ["bucket"], "n DESC, hash", FREQUENT_PER_BUCKET, "place"
        )
        .toArrow()
        .sort_by("hash")
    )
    return top_hashes["hash"].to_numpy(), top_hashes["n"].to_numpy()
