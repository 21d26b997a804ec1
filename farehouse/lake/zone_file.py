"""The lake's copy of the zone lookup, stored in its original CSV format."""

from pyspark.sql import DataFrame

from farehouse.errors import require
from farehouse.lake.versions import VersionLog
from farehouse.sources.zones import read_zone_csv, write_zone_csv


class ZoneFile(VersionLog):
    """A versioned zone lookup, with one version per delivered file."""

    def read(self) -> DataFrame:
        """Read the latest version of the zone lookup."""
        return read_zone_csv(self.spark, self.current().folder)

    def land(self, zone_lookup: DataFrame) -> str:
        """Write a new version and return its path. Rejects duplicate IDs to avoid join fan-out."""
        duplicate = (
            zone_lookup.groupBy("locationid").count().filter("count > 1").first()
        )
        require(duplicate is None, f"the zone lookup repeats an id: {duplicate}")
        return self.add(lambda folder: write_zone_csv(zone_lookup, folder)).folder
