"""Date and time helpers. Shop timestamps are timezone-naive, so results never depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

TimeLike = str | date | datetime


def to_datetime(timestamp: TimeLike) -> datetime:
    """Parse a time parameter, treating a date as midnight. Raise ValueError if it is invalid or timezone-aware."""
    try:
        parsed = datetime.fromisoformat(str(timestamp))
    except ValueError:
        raise ValueError(
            f"{timestamp!r} is not a valid time; write YYYY-MM-DD[ HH:MM:SS]"
        ) from None
    if parsed.tzinfo is not None:
        raise ValueError(f"{timestamp!r} has a time zone, but shop times have none")
    return parsed


def days_before(timestamp: TimeLike, days: int) -> datetime:
    """Subtract `days` days from a timestamp, preserving the time of day."""
    return to_datetime(timestamp) - timedelta(days=days)


def time_sql(timestamp: TimeLike) -> str:
    """Validate a time parameter and format it as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{to_datetime(timestamp).isoformat(' ')}'"


def date_sql(timestamp: TimeLike) -> str:
    """Validate a time parameter and format its date as a SQL DATE literal."""
    return f"DATE '{to_datetime(timestamp).date().isoformat()}'"


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month, aliased as `month_start`."""
    return expr(f"trunc(to_date({column}), 'month') AS month_start")


def microseconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the microseconds from `start` to `end`. Avoids `timestampdiff`, which uses the session time zone."""
    return f"(({end}) - ({start})) DIV INTERVAL '0.000001' SECOND"
