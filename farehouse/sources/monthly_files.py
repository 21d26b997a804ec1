"""Sources of monthly trip files, backed by either a directory or a single table."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.errors import require
from farehouse.functions.months import (
    FILE_PREFIX,
    FILE_SUFFIX,
    RUN_MONTH_COLUMNS,
    Month,
    requested_file_name,
)
from farehouse.operators.dimensions import dim_location
from farehouse.operators.filing import (
    count_months,
    count_rows_by_month,
    list_file_months,
    filter_by_file_months,
)
from farehouse.operators.frames import (
    collect_if_small,
    create_local_df,
    run_concurrently,
    union_all,
)
from farehouse.operators.joins import MAX_IN_LIST_KEYS
from farehouse.schemas import TRIP
from farehouse.sources.arrivals import TripStream, read_file_stream, read_path_stream
from farehouse.sources.layouts import read_any_layout
from farehouse.sources.tables import Tables
from farehouse.sources.zones import read_zone_csv
from farehouse.storage import Location

ZONE_FILE = "zone_lookup.csv"

# Extract the monthly file name from the path of either a single file or one of its part files.
_MONTHLY_FILE_SQL = rf"regexp_extract(_metadata.file_path, r'({FILE_PREFIX}[^/]*\Q{FILE_SUFFIX}\E)(/[^/]*)?$', 1)"


class Source(ABC):
    """A source of ``tripdata_YYYY-MM.parquet`` files and the zone lookup."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the available ``source_file`` names, possibly with duplicates."""

    @abstractmethod
    def read(self, months: Sequence[Month]) -> list[DataFrame]:
        """Read the raw rows of the ``months`` that have a file, as one DataFrame per schema.

        Each row also includes ``source_file``, ``file_year`` and ``file_month``.
        """

    @abstractmethod
    def arriving_files(self, **options: str) -> DataFrame:
        """Stream the ``source_file`` of each incoming trip."""

    @abstractmethod
    def trip_stream(self, **options: str) -> TripStream:
        """Stream incoming trips with their ``source_file``, from files of any schema version."""

    @abstractmethod
    def zone_lookup(self) -> DataFrame:
        """Read the zone lookup."""

    def zones(self) -> DataFrame:
        """Build the location dimension."""
        return dim_location(self.zone_lookup())

    def months(self) -> list[Month]:
        """List the months that have a file, oldest first."""
        return list_file_months(self.files())

    def sizes(self) -> dict[Month, int]:
        """Return the row count of each non-empty monthly file."""
        return count_months(self.read(self.months()))

    def worth_reading(
        self, requests_df: DataFrame, max_listed: int = MAX_IN_LIST_KEYS
    ) -> list[Month]:
        """Return the requested months, or only those with a file if they exceed ``max_listed``."""
        months_df = requests_df.select(*RUN_MONTH_COLUMNS)
        months_table = collect_if_small(months_df, max_listed)
        if months_table is None:
            join_condition = requested_file_name() == col("source_file")
            months_table = months_df.join(
                self.files().distinct(), join_condition, "left_semi"
            ).toArrow()
        return sorted(Month(*row.values()) for row in months_table.to_pylist())


class TableSource(Source):
    """Monthly files stored as rows of a single table, identified by ``source_file``."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def files(self) -> DataFrame:
        return self._tables.trips.select("source_file")

    def read(self, months: Sequence[Month]) -> list[DataFrame]:
        return [filter_by_file_months(self._tables.trips, months)]

    def sizes(self) -> dict[Month, int]:
        return count_rows_by_month(self.files())

    def arriving_files(self, **options: str) -> DataFrame:
        return self._tables.stream("trip_records", **options).select("source_file")

    def trip_stream(self, **options: str) -> TripStream:
        return self._tables.trip_stream(**options)

    def zone_lookup(self) -> DataFrame:
        return self._tables.read("zone_lookup")


class FolderSource(Source):
    """Monthly files stored in one directory. A large month may be a subdirectory of part files.

    ``prefix`` is the part of the file name before ``tripdata_``, such as the taxi type.
    """

    def __init__(self, folder: Location, prefix: str = ""):
        self._spark = folder.spark
        self._folder = folder
        self._prefix = prefix
        self._pattern = f"{folder}/{prefix}{FILE_PREFIX}*{FILE_SUFFIX}"

    def files(self) -> DataFrame:
        return create_local_df(self._spark, zip(self._names()), "source_file string")

    def read(self, months: Sequence[Month]) -> list[DataFrame]:
        file_names = self._names()
        available_months = [month for month in months if month.file_name in file_names]
        dfs_by_schema = defaultdict(list)
        for df in run_concurrently(self._spark, self._read_month, available_months):
            dfs_by_schema[df.schema].append(df)
        return [union_all(dfs) for dfs in dfs_by_schema.values()]

    def arriving_files(self, **options: str) -> DataFrame:
        stream_df = read_file_stream(self._spark, self._pattern, TRIP, options)
        return stream_df.selectExpr(f"{_MONTHLY_FILE_SQL} AS source_file")

    def trip_stream(self, **options: str) -> TripStream:
        read_files = partial(
            read_any_layout, self._spark, source_file=_MONTHLY_FILE_SQL
        )
        return TripStream.of_paths(
            read_path_stream(self._spark, self._pattern, options), read_files
        )

    def zone_lookup(self) -> DataFrame:
        paths = self._folder.matches(f"*{ZONE_FILE}")
        require(
            len(paths) == 1,
            f"{self._folder} must hold one {ZONE_FILE}, not {len(paths)}",
        )
        return read_zone_csv(self._spark, paths[0])

    def _names(self) -> set[str]:
        return {
            name.removeprefix(self._prefix)
            for name in self._folder.children()
            if name.startswith(self._prefix + FILE_PREFIX)
            and name.endswith(FILE_SUFFIX)
        }

    def _read_month(self, month: Month) -> DataFrame:
        df = self._spark.read.parquet(f"{self._folder}/{self._prefix}{month.file_name}")
        return df.withColumns(
            {
                "source_file": lit(month.file_name),
                "file_year": lit(month.year),
                "file_month": lit(month.month),
            }
        )


def open_source(spark: SparkSession, location: str, prefix: str = "") -> Source:
    """Return a ``TableSource`` if ``location`` contains ``trip_records``, else a ``FolderSource``."""
    tables = Tables(spark, location)
    if Location(spark, tables.path("trip_records")).exists():
        return TableSource(tables)
    return FolderSource(Location(spark, location), prefix)
