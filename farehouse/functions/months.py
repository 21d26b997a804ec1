"""Derive a file's month from its name, never from the trip dates it contains.

Within a lake the partition path determines the month, and bronze derives ``source_file`` from it.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FILE_PREFIX = "tripdata_"
FILE_SUFFIX = ".parquet"
_FILE_NAME_PATTERN = (
    rf"{FILE_PREFIX}([0-9]{{4}})-(0[1-9]|1[0-2]){re.escape(FILE_SUFFIX)}"
)
_IS_MONTHLY_FILE_SQL = rf"source_file RLIKE r'\A{_FILE_NAME_PATTERN}\z'"

# Columns that identify a month in run parameters and in rows read from the lake.
RUN_MONTH_COLUMNS = ["p_year", "p_month"]
FILE_MONTH_COLUMNS = ["file_year", "file_month"]

FILE_MONTH_SQL = {
    "file_year": f"IF({_IS_MONTHLY_FILE_SQL}, substr(source_file, {len(FILE_PREFIX) + 1}, 4), NULL)",
    "file_month": f"IF({_IS_MONTHLY_FILE_SQL}, substr(source_file, {len(FILE_PREFIX) + 6}, 2), NULL)",
}

# Extracts the year, assuming a valid monthly file name. Cheap enough to evaluate on every row.
FILE_YEAR_SQL = f"try_cast(substr(source_file, {len(FILE_PREFIX) + 1}, 4) AS INT)"


class Month(NamedTuple):
    """A year and month stored and compared as strings, so '7' does not equal '07'."""

    year: str
    month: str

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        year, month = text.split("-")
        return cls(year, month)

    def __str__(self) -> str:
        return f"{self.year}-{self.month}"

    @property
    def file_name(self) -> str:
        return f"{FILE_PREFIX}{self}{FILE_SUFFIX}"


def requested_file_name() -> Column:
    """Build the source file name from a run's ``p_year`` and ``p_month``."""
    return expr(f"concat('{FILE_PREFIX}', p_year, '-', p_month, '{FILE_SUFFIX}')")


def with_file_month(df: DataFrame) -> DataFrame:
    """Add ``file_year`` and ``file_month``; both are null if ``source_file`` isn't a monthly file.

    This evaluates a regex on every row, so apply it after aggregating by file.
    """
    return df.withColumns({name: expr(sql) for name, sql in FILE_MONTH_SQL.items()})


def rename_to_run_month(df: DataFrame) -> DataFrame:
    """Rename ``file_year`` and ``file_month`` to the run parameters ``p_year`` and ``p_month``."""
    return df.withColumnsRenamed(
        dict(zip(FILE_MONTH_COLUMNS, RUN_MONTH_COLUMNS, strict=True))
    )


def file_month_start() -> Column:
    """Return the first day of the month given by ``file_year`` and ``file_month``."""
    return expr("make_date(int(file_year), int(file_month), 1)")
