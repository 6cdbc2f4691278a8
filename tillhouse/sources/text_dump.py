"""Lossless export and import of tables as CSV files with a header.

Nulls are written as `\\N` to distinguish them from empty strings. Characters that would break a line or mimic
the null marker are percent-encoded. Each record is therefore a single line, so large files remain splittable.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The percent sign comes first, so that it is encoded before, and decoded after, all the others.
_PERCENT_ENCODINGS = [
    (f"chr({ord(character)})", f"'%{ord(character):02X}'") for character in "%\\\n\r\0"
]


def write_dump(rows: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema as CSV files."""
    _replace_in_string_columns(rows, _PERCENT_ENCODINGS).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_dump(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with the table's declared schema. A header mismatch or malformed record fails the query."""
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return _replace_in_string_columns(
        reader.csv(path),
        [(encoded, decoded) for decoded, encoded in reversed(_PERCENT_ENCODINGS)],
    )


def _replace_in_string_columns(
    rows: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    template = "{}"
    for old, new in replacements:
        template = f"replace({template}, {old}, {new})"
    return rows.selectExpr(
        *(
            f"{template.format(name)} AS {name}" if dtype == "string" else name
            for name, dtype in rows.dtypes
        )
    )
