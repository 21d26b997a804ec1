"""Test helpers that simulate the upstream publisher of monthly files."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from farehouse import schemas
from farehouse.sources.monthly_files import FolderSource
from farehouse.storage import Location
from tests.building import LEGACY_TRIP_SCHEMA, file_of, table

_SOURCE_COLUMN_NAMES = {
    name.lower(): name for name in ("VendorID", "PULocationID", "Airport_fee")
}


class SourceFileWriter:
    """Writes files in the upstream schema: mixed-case column names and no ``source_file``."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.source = FolderSource(Location(spark, str(folder)))

    def publish(self, month: str, trips: list[dict], old_layout: bool = False) -> None:
        trips_table = table(
            trips, LEGACY_TRIP_SCHEMA if old_layout else schemas.TRIP_RECORDS
        )
        trips_table = trips_table.select(
            sorted(set(trips_table.column_names) - {"source_file"})
        )
        source_columns = [
            _SOURCE_COLUMN_NAMES.get(name, name) for name in trips_table.column_names
        ]
        pq.write_table(
            trips_table.rename_columns(source_columns), self.folder / ".draft"
        )
        (self.folder / ".draft").replace(self.folder / file_of(month))

    def publish_garbage(self, month: str) -> None:
        """Write a deliberately corrupt file for ``month``."""
        (self.folder / file_of(month)).write_text("not Parquet")

    def publish_zones(self) -> None:
        header = '"LocationID","Borough","Zone","service_zone"'
        lines = [header, "1,North,Pier,Core", "2,South,Hill,Core"]
        (self.folder / "zone_lookup.csv").write_text("\n".join(lines))


def list_parquet_files(folder: Location) -> set[Path]:
    """Recursively list the Parquet files under a local ``folder``."""
    local_path = Path(str(folder).removeprefix("file:"))
    return {path for path in local_path.rglob("*.parquet") if path.is_file()}


def get_modification_times(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every path under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}
