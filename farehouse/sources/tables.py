"""Read a directory of raw tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.functions.months import FILE_MONTH_SQL, Month
from farehouse.functions.quoting import alias_expressions, literal_glob, parquet_sql
from farehouse.operators.dimensions import dim_location
from farehouse.operators.editions import with_edition
from farehouse.operators.frames import cache_eagerly
from farehouse.operators.joins import filter_by_keys
from farehouse.operators.rules import RULES, Rule
from farehouse.sources.arrivals import TripStream, read_file_stream, read_path_stream
from farehouse.sources.layouts import read_any_layout
from farehouse.storage import Location

SCHEMAS = {
    "trip_records": schemas.TRIP_RECORDS,
    "trip_reissues": schemas.TRIP_REISSUES,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "run_log": schemas.RUN_LOG,
    "run_calls": schemas.RUN_CALLS,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
    "lake_files": schemas.LAKE_FILES,
}

# The current trip table, and an optional archive whose schema must be inferred from its files.
TRIP_TABLES = ("trip_records", "trip_records_old")

_ALL_FILES_OPTIONS = {"pathGlobFilter": "*"}


class Tables:
    """Reads the tables in ``folder`` with their declared schemas."""

    # Whether each ingested month appears as a single file in the ``lake_files`` table.
    one_file_per_month = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a stream, passing ``options`` to Spark's file source."""
        return read_file_stream(self.spark, self._pattern(name), SCHEMAS[name], options)

    def _pattern(self, name: str) -> str:
        # A streaming source requires a directory or a glob, but the table may be a single file.
        return f"{self.folder}/{{{name}.parquet}}"

    @property
    def trips(self) -> DataFrame:
        """The rows of all monthly files, each with the name of its ``source_file``."""
        return self.read("trip_records")

    @property
    def zones(self) -> DataFrame:
        """The location dimension."""
        return dim_location(self.read("zone_lookup"))

    @property
    def run_log(self) -> DataFrame:
        return self.read("run_log")

    def trip_stream(self, **options: str) -> TripStream:
        """Stream each incoming trip once."""

        def read_files(paths: list[str]) -> DataFrame:
            return self.spark.read.schema(schemas.TRIP_RECORDS).parquet(
                *map(literal_glob, paths)
            )

        paths_df = read_path_stream(
            self.spark, self._pattern("trip_records"), _ALL_FILES_OPTIONS | options
        )
        return TripStream.of_paths(paths_df, read_files)

    def changed_files(self, **options: str) -> TripStream:
        """Stream all stored trips, with their edition, for each source file that has new rows."""

        def reload_files(batch_df: DataFrame) -> DataFrame:
            return with_edition(
                filter_by_keys(
                    self.trips, cache_eagerly(batch_df.distinct(), "arrivals")
                )
            )

        return TripStream(
            self.stream("trip_records", **options).select("source_file"), reload_files
        )

    def trips_as_stored(self, month: Month | None = None) -> DataFrame:
        """Read trips with the schema inferred from the files, optionally for one month's file."""
        df = self.spark.read.parquet(self.path("trip_records"))
        return df.filter(df["source_file"] == month.file_name) if month else df

    def all_trips(self) -> DataFrame:
        """Read current and archived trips, converted to the current schema."""
        return read_any_layout(self.spark, self.trip_paths())

    def rules(self) -> tuple[Rule, ...]:
        """Return the active cleaning rules for these tables."""
        return RULES

    def trip_paths(self) -> list[str]:
        """Return the paths of the existing trip tables, across all schema versions."""
        return [
            path
            for path in map(self.path, TRIP_TABLES)
            if Location(self.spark, path).exists()
        ]

    def bronze_sql(self) -> str:
        """Return a query that exposes the trips as a bronze layer, for use in view definitions."""
        columns = ", ".join(
            [*schemas.TRIP_RECORDS.names, *alias_expressions(FILE_MONTH_SQL)]
        )
        return f"SELECT {columns} FROM {parquet_sql(self.path('trip_records'))}"
