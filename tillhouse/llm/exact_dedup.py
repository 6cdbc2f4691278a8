"""Sort-based exact deduplication. Runs entirely in the JVM.

Rows are range-partitioned on their normalized bytes using sampled boundaries. Spark's external sort then makes
equal texts adjacent, preferred row first. Adjacent rows are compared on their full content, so hash collisions
cannot cause false matches. A boundary may fall inside a large duplicate group, spreading it across tasks.
Only the first and last run of a partition can belong to a split group, and those runs are merged afterwards.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    replace,
    row_number,
)

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    WHITESPACE,
    columns_except,
    pack_columns,
    quoted,
    text_or_empty,
)
from tillhouse.operators.slices import MAX_SLICES, range_slice_id
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

# Sort by a prefix and a hash before the full content to keep the range boundary keys short.
_SORT_PREFIX = ("substring(content, 1, 64)", "xxhash64(content)")
_RANGE_PARTITION_KEYS = (*_SORT_PREFIX, "xxhash64(doc_id)")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document, without `text`, identifying the row to keep from its duplicate group.

    Texts are duplicates if they match after removing all whitespace, so null, empty and blank texts form one
    group. The row with the most code points in its original text is kept, with ties broken by smallest `doc_id`,
    nulls last. If rows still tie, as identical rows do, exactly one is marked `kept`.

    Adds `keep_id`, `group_size`, `kept` and `text_sha256`, the digest of the normalized text. Other columns pass
    through unless they have one of these names. Empty input produces an empty result.
    """
    passthrough_columns = columns_except(docs, ["text", *RESULT_COLUMNS])
    return _mark_duplicates(docs, passthrough_columns, keep_text=False).select(
        "row.*", *RESULT_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as `kept`, with their original columns unchanged."""
    deduplicated_df = _mark_duplicates(
        docs, columns_except(docs, ["text"]), keep_text=True
    ).filter("kept")
    return deduplicated_df.select("row.*", "text").select(*map(quoted, docs.columns))


def normalised_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes with all whitespace removed."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, text_or_empty()
    ).cast("binary")


def _mark_duplicates(
    docs: DataFrame, passthrough_columns: Sequence[str], keep_text: bool
) -> DataFrame:
    runs_df = materialize(
        _sorted_runs(
            docs.select(pack_columns(passthrough_columns), "doc_id", "text"), keep_text
        )
    )
    # Safe to broadcast: at most two rows per partition, and the partition count is capped.
    joined_df = runs_df.drop("edge_content").join(
        broadcast(_merge_boundary_runs(runs_df)), ["range", "run"], "left"
    )
    best_row = coalesce("merged_best", "best")
    return joined_df.select(
        "row",
        "text",
        best_row["doc_id"].alias("keep_id"),
        coalesce("merged_size", "run_size").alias("group_size"),
        (
            (best_row["range"] == col("range")) & (best_row["place"] == col("place"))
        ).alias("kept"),
        "text_sha256",
    )


def _sorted_runs(df: DataFrame, keep_text: bool) -> DataFrame:
    """Sort by content and tag each row with its `run` of adjacent duplicates, and that run's size and `best` row."""
    num_partitions = min(shuffle_partitions(df.sparkSession), MAX_SLICES)
    normalized_df = df.withColumn("content", normalised_bytes())
    ranged_df = normalized_df.withColumn(
        "range", range_slice_id(normalized_df, _RANGE_PARTITION_KEYS, num_partitions)
    )
    # Normalizing again after the shuffle is cheaper than shuffling both the original and the normalized text.
    partitioned_df = (
        ranged_df.drop("content")
        .repartitionById(num_partitions, "range")
        .withColumn("content", normalised_bytes())
    )
    keyed_df = partitioned_df.withColumns(
        {"shortness": -length(text_or_empty()), "no_id": isnull("doc_id")}
    )

    sort_window = Window.partitionBy("range").orderBy(
        *exprs(*_SORT_PREFIX), "content", "shortness", "no_id", "doc_id"
    )
    flagged_df = keyed_df.withColumns(
        {
            "place": row_number().over(sort_window),
            "leads": ~col("content").eqNullSafe(lag("content").over(sort_window)),
            "is_last": lead("range").over(sort_window).isNull(),
        }
    ).selectExpr(
        "row",
        f"if(leads AND {keep_text}, text, NULL) AS text",
        "range",
        "place",
        "if(leads, struct(shortness, no_id, doc_id, range, place), NULL) AS best",
        "if(leads, sha2(content, 256), NULL) AS text_sha256",
        "if(place = 1 OR is_last, content, NULL) AS edge_content",
    )
    ffill_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = flagged_df.withColumns(
        {
            name: last(name, ignorenulls=True).over(ffill_window)
            for name in ("best", "text_sha256")
        }
    )
    runs_df = filled_df.withColumn("run", col("best.place"))
    return runs_df.withColumn(
        "run_size", count("*").over(Window.partitionBy("range", "run"))
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Merge the partitions' first and last runs by content, returning each run's combined size and best row."""
    boundary_runs_df = runs_df.filter(
        "edge_content IS NOT NULL AND (place = 1 OR run > 1)"
    )
    content_window = Window.partitionBy("edge_content")
    return boundary_runs_df.select(
        "range",
        "run",
        F.sum("run_size").over(content_window).alias("merged_size"),
        F.min("best").over(content_window).alias("merged_best"),
    )
