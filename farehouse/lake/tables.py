"""Adapters that let reports and streams read from a lake instead of a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import CheckFailed
from farehouse.functions.months import Month
from farehouse.lake.bronze import Bronze
from farehouse.lake.folders import RECORDS_FOLDER, TRIPS_FOLDER, Lake
from farehouse.operators.filing import filed_rows
from farehouse.operators.rules import Rule
from farehouse.sources.arrivals import TripStream
from farehouse.sources.monthly_files import Source, open_source
from farehouse.sources.tables import SCHEMAS, Tables
from farehouse.storage import Location


class LakeTables(Tables):
    """Exposes bronze, the zone file, the run log and the bronze listing under raw table names."""

    one_file_per_month = False

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, str(lake.root))
        self.lake = lake

    def read(self, name: str) -> DataFrame:
        match name:
            case "trip_records":
                df = self.trips_as_stored()
            case "zone_lookup":
                df = self.lake.zone_file.read()
            case "run_log":
                df = self.lake.run_log.read()
            case "lake_files":
                df = self.lake.bronze.listing(shown_as=TRIPS_FOLDER)
            case _ if Location(self.spark, self.path(name)).exists():
                df = super().read(name)
            case _:
                raise CheckFailed(f"{self.folder} is a lake, and holds no table {name}")
        return df.select(*SCHEMAS[name].names)

    def trip_stream(self, **options: str) -> TripStream:
        def read_files(paths: list[str]) -> DataFrame:
            return self.lake.under_rules(self.lake.bronze.read_files(paths))

        return TripStream.of_paths(self.lake.bronze.arrivals(**options), read_files)

    def changed_files(self, **options: str) -> TripStream:
        def read_affected_months(files: DataFrame) -> DataFrame:
            return self.lake.under_rules(
                self.lake.bronze.read(self.lake.bronze.months_of(files))
            )

        return TripStream(self.lake.bronze.arrivals(**options), read_affected_months)

    def all_trips(self) -> DataFrame:
        return self.trips

    def rules(self) -> tuple[Rule, ...]:
        return self.lake.limits().rules

    def trips_as_stored(self, month: Month | None = None) -> DataFrame:
        return self.lake.under_rules(self.lake.bronze.read([month] if month else None))

    def trip_paths(self) -> list[str]:
        return self.lake.bronze.folders()

    def bronze_sql(self) -> str:
        return self.lake.bronze.select_sql()


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Return a reader for ``folder``, which is either a lake root or a folder of raw tables."""
    if any(
        Location(spark, f"{folder}/{subdir}").exists()
        for subdir in (TRIPS_FOLDER, RECORDS_FOLDER)
    ):
        return LakeTables(Lake(spark, folder))
    return Tables(spark, folder)


def open_raw_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the raw tables in ``folder`` for a job that ingests source files. Rejects a lake."""
    tables = open_tables(spark, folder)
    if isinstance(tables, LakeTables):
        raise CheckFailed(
            f"{folder} is a lake, and this job starts from delivered files"
        )
    return tables


def open_raw_source(spark: SparkSession, folder: str) -> Source:
    """Open the monthly source files in a folder validated by :func:`open_raw_tables`."""
    return open_source(spark, open_raw_tables(spark, folder).folder)


def open_bronze(spark: SparkSession, folder: str) -> Bronze:
    """Return the lake's bronze layer or, for raw tables, a scratch layer loaded with all trips."""
    tables = open_tables(spark, folder)
    if isinstance(tables, LakeTables):
        return tables.lake.bronze
    bronze = Lake.scratch(spark).bronze
    bronze.add(filed_rows(tables.trips))
    return bronze
