"""Date and time arithmetic on timezone-naive (wall-clock) timestamps.

``date_trunc`` and ``timestampdiff`` convert ``TIMESTAMP_NTZ`` values through the session time zone,
which shifts them around daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, month, window, year

# The operating day runs from 06:00 to 06:00, aligned with the daily ingest schedule.
OPERATING_DAY_OFFSET = timedelta(hours=6)


def timestamp_sql(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"


def minute_index_sql(time_col: str) -> str:
    """Return SQL for the number of whole minutes from the start of year 1 to ``time_col``."""
    return f"(bigint({time_col} - {timestamp_sql(datetime.min)}) DIV 60)"


def minute_diff_sql(start: str, end: str) -> str:
    """Count the minute boundaries crossed: 00:00:59 to 00:01:01 is 1, and the reverse is -1."""
    return f"try_cast({minute_index_sql(end)} - {minute_index_sql(start)} AS INT)"


def elapsed(start: str, end: str, unit: str) -> Column:
    """Return the whole ``unit``s (``SECOND``, ``MINUTE``, ...) from ``start`` to ``end``."""
    return expr(f"({end} - {start}) DIV INTERVAL 1 {unit}")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return elapsed(start, end, "MICROSECOND") / 1e6


def day_of(time_col: str) -> Column:
    return expr(f"date({time_col})")


def month_of(time_col: str) -> Column:
    """Truncate ``time_col`` to the first day of its calendar month."""
    return expr(f"trunc(date({time_col}), 'month')")


def month_index(date_col: str | Column) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def dates_until_next_row(date_col: str) -> Column:
    """Return the dates from ``date_col`` up to, but excluding, the next row's date.

    Fills gaps in a DataFrame with one row per day, whose size is bounded by the date range.
    """
    end_date = f"coalesce(date_sub(lead({date_col}) OVER (ORDER BY {date_col}), 1), {date_col})"
    return expr(f"sequence({date_col}, {end_date})")


def operating_day_window(time_col: str) -> Column:
    """Return the 24-hour tumbling window starting at 06:00. Drops rows with a null timestamp."""
    return window(
        time_col, "24 hours", startTime=f"{OPERATING_DAY_OFFSET.seconds} seconds"
    )


def window_bounds(window_col: str = "window") -> list[Column]:
    """Return the start and exclusive end of a time window as two columns."""
    return [
        col(f"{window_col}.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def run_parameters(time_col: str) -> dict[str, Column]:
    """Derive an ingest run's zero-padded year, month and day parameters from ``time_col``."""
    return {
        f"p_{part}": expr(f"lpad(string({part}({time_col})), {width}, '0')")
        for part, width in (("year", 4), ("month", 2), ("day", 2))
    }
