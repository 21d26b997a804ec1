"""Directory layout of a lake."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import require
from farehouse.lake.bronze import Bronze
from farehouse.lake.locking import exclusive
from farehouse.lake.run_log import RunLog
from farehouse.lake.silver import SilverTable
from farehouse.lake.versions import VersionedRecord, Release, VersionedTable
from farehouse.lake.zone_file import ZoneFile
from farehouse.operators.dimensions import dim_location
from farehouse.operators.rules import Limits
from farehouse.storage import Location, scratch_folder

TRIPS_FOLDER = "bronze/trips"
RECORDS_FOLDER = "control/records"


class Lake:
    """The tables and metadata stored under ``root``. Opening a lake does not create any files."""

    def __init__(self, spark: SparkSession, root: str | Location):
        self.spark = spark
        self.root = Location(spark, root)
        external_root = self.record("bronze").read().get("root")
        self.bronze = Bronze(
            Location(spark, external_root)
            if external_root
            else self.root / TRIPS_FOLDER
        )
        self.zone_file = ZoneFile(self.root / "bronze/zones")
        self.silver = SilverTable(self.root / "silver/trips")
        self.run_log = RunLog(self.root / "control/run_log")

    @classmethod
    def scratch(cls, spark: SparkSession, history: str | None = None) -> Lake:
        """Create an empty temporary lake for a trial run. It lasts until the application exits.

        If ``history`` is given, the run log is seeded from the Parquet table at that path.
        """
        lake = cls(spark, scratch_folder(spark, "lake"))
        if history:
            lake.run_log.create(history)
        return lake

    @classmethod
    def adopting(
        cls, spark: SparkSession, root: str | Location, bronze_root: str
    ) -> Lake:
        """Open the lake at ``root`` and persist ``bronze_root`` as its bronze location."""
        lake = cls(spark, root)
        bronze_location = Location(spark, bronze_root)
        if str(bronze_location) != str(lake.bronze.root):
            is_empty = lake.bronze.lineage().isEmpty()
            require(is_empty, f"the lake already has trips at {lake.bronze.root}")
            lake.record("bronze").write({"root": str(bronze_location)})
        return cls(spark, root)

    def limits(self) -> Limits:
        """Return the lake's cleaning rule config, or the defaults if none has been saved."""
        return Limits(**self.record("limits").read())

    def limits_version(self) -> int:
        """Return the rule config version, which increases with every change."""
        return len(self.record("limits").numbers())

    def set_limits(self, config: Limits) -> None:
        if config != self.limits():
            self.record("limits").write(asdict(config))

    def under_rules(self, raw_df: DataFrame) -> DataFrame:
        """Apply the lake's rule config to ``raw_df``, if one has ever been saved."""
        return self.limits().govern(raw_df) if self.limits_version() else raw_df

    def zones(self) -> DataFrame:
        """Return the location dimension."""
        return dim_location(self.zone_file.read())

    def gold(self, name: str) -> VersionedTable:
        return VersionedTable(self.root / f"gold/{name}")

    def release(self, name: str) -> Release:
        return Release(self.root / f"gold/{name}")

    def superseded(self) -> list[str]:
        """List the directories of gold and control table versions that are no longer read."""
        tables = [
            *map(self.gold, sorted((self.root / "gold").children())),
            *map(self.control, sorted((self.root / "control").children())),
            self.run_log,
        ]
        return [folder for table in tables for folder in table.superseded()]

    def record(self, name: str) -> VersionedRecord:
        return VersionedRecord(self.root / f"{RECORDS_FOLDER}/{name}")

    def control(self, name: str) -> VersionedTable:
        return VersionedTable(self.root / f"control/{name}")

    def stream_state(self, name: str) -> Location:
        """Return the checkpoint location for the stream ``name``."""
        return self.root / f"control/streams/{name}"

    def lock(self, name: str) -> AbstractContextManager[None]:
        """Return an exclusive lock that serializes read-modify-write operations on a table."""
        return exclusive(self.root / f"control/locks/{name}")
