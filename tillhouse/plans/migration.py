"""Migrate the stored tables through a database-style text dump, and profile the restored data."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import map_concurrently
from tillhouse.schema import (
    CATEGORIES,
    CATEGORY_CHARACTERISTICS,
    BASE_TABLES,
    Field,
    Kind,
    Table,
)
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.sources.text_dump import read_dump, write_dump

# Text dumps do not support arrays, so category links are exploded into rows with their array position.
_LINK_DUMP_TABLE = replace(
    CATEGORY_CHARACTERISTICS,
    fields=(*CATEGORY_CHARACTERISTICS.fields, Field("list_position", Kind.INT)),
)


def _without_list_columns(table: Table) -> Table:
    return replace(
        table,
        fields=tuple(field for field in table.fields if field.kind is not Kind.ID_LIST),
    )


def dump_table(df: DataFrame, table: Table, dump_output: Output) -> None:
    """Write a stored table as text files to a directory named after the table."""
    flat_tables = {_without_list_columns(table): df}
    if table == CATEGORIES:
        flat_tables[_LINK_DUMP_TABLE] = df.selectExpr(
            "category_id",
            "posexplode(characteristic_ids) AS (list_position, characteristic_id)",
        )
    for flat_table, flat_df in flat_tables.items():
        dump_output.write_once(
            f"{dump_output.folder}/{flat_table.name}",
            partial(write_dump, flat_df.select(*flat_table.columns)),
        )


def restore_table(spark: SparkSession, dump_dir: str, table: Table) -> DataFrame:
    """Restore a table from the text files written by `dump_table`."""
    df = read_dump(spark, f"{dump_dir}/{table.name}", _without_list_columns(table))
    if table != CATEGORIES:
        return df
    links_by_category = (
        read_dump(spark, f"{dump_dir}/{_LINK_DUMP_TABLE.name}", _LINK_DUMP_TABLE)
        .groupBy("category_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(list_position, characteristic_id))) AS entries"
            )
        )
    )
    return df.join(links_by_category, "category_id", "left").selectExpr(
        *df.columns,
        "coalesce(entries.characteristic_id, array()) AS characteristic_ids",
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return exact row, null and distinct counts for each scalar column, for reconciling two copies of a table."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS row_count,
                   count_if({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count)"""
        for name in _without_list_columns(table).columns
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
        f"'{table.name}' AS table_name", "inline(columns)"
    )


def restore_from_text_dump(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Dump the stored tables as text to `dump/`, restore them, and return a profile of the restored columns.

    If `dump_dir` is given, restore the existing dump in that directory instead.
    """
    shop = Shop(spark, data_dir)
    inputs = () if dump_dir else BASE_TABLES
    output = Output.for_job(
        "restore_from_text_dump", shop, inputs, out_dir, dump_dir=dump_dir
    )
    dump_output = output.subfolder("dump")

    def migrate_table(table: Table) -> DataFrame:
        if dump_dir is None:
            dump_table(shop.read(table), table, dump_output)
        restored = output.publish(
            table.name, restore_table(spark, dump_dir or dump_output.folder, table)
        )
        return profile_columns(restored, table)

    return reduce(DataFrame.union, map_concurrently(spark, migrate_table, BASE_TABLES))
