"""String comparison matching the shop database's collation, which ignores case and trailing spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim, trim


def normalize_text(column: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces."""
    return lower(rtrim(column))


def normalize_user_text(column: Column | str) -> Column:
    """Lowercase user-entered text and trim leading and trailing spaces."""
    return lower(trim(column))


def is_one_of(column: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of `values`, ignoring case and trailing spaces."""
    return normalize_text(column).isin([value.rstrip(" ").lower() for value in values])


def has_status(*statuses: str) -> Column:
    """Check whether `order_status` is one of `statuses`."""
    return is_one_of("order_status", statuses)
