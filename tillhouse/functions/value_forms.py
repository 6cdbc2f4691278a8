"""SQL expressions that validate the format of string values and cast them to their column types.

Spark's built-in casts are too lenient for a load: they trim spaces, and accept exponents, bare years and
words such as "yes". A value must therefore match its format pattern before its cast is trusted.
"""

from tillhouse.schema import Default, Field, Kind

_VALUE_PATTERNS = {
    Kind.ID: r"-?[0-9]+",
    Kind.INT: r"-?[0-9]+",
    Kind.MONEY: r"-?[0-9]+(\.[0-9]+)?",
    Kind.TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
    Kind.FLAG: r"[01]",
    Kind.UUID: r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}
_NUMERIC_KINDS = (Kind.ID, Kind.INT, Kind.MONEY)


def type_violation_sql(
    value_sql: str, kind: Kind, max_length: str | int | None = None
) -> str:
    """Build SQL that yields `too_long`, `out_of_range` or `bad_form` for an invalid value.

    Valid and null values yield null. Trailing spaces do not count toward a string's length.
    """
    if kind is Kind.TEXT:
        return (
            f"if(length(rtrim({value_sql})) > {max_length or 'NULL'}, 'too_long', NULL)"
        )
    cast_failure_reason = "out_of_range" if kind in _NUMERIC_KINDS else "bad_form"
    return rf"""CASE WHEN {value_sql} IS NULL THEN NULL
                     WHEN {value_sql} NOT RLIKE r'\A{_VALUE_PATTERNS[kind]}\z' THEN 'bad_form'
                     WHEN {cast_value_sql(value_sql, kind)} IS NULL THEN '{cast_failure_reason}' END"""


def cast_value_sql(value_sql: str, kind: Kind) -> str:
    """Build SQL that casts a validated string. Prices are rounded to the nearest cent, half away from zero."""
    return (
        f"lower({value_sql})"
        if kind is Kind.UUID
        else f"try_cast({value_sql} AS {kind.spark_type})"
    )


def default_sql(field: Field, now_sql: str) -> str:
    """Build SQL for the default of a column omitted from an insert. `now_sql` is the insert timestamp expression."""
    value_sql = {Default.NOW: now_sql, Default.FALSE: "false", None: "NULL"}[
        field.default
    ]
    return f"CAST({value_sql} AS {field.spark_type})"
