"""Materialized silver table, for lakes that are read too often to clean on every query."""

from pyspark.sql import DataFrame

from farehouse.lake.writing import write_partitioned
from farehouse.operators.cleaning import to_silver
from farehouse.operators.editions import EDITION_KEY
from farehouse.operators.frames import create_local_df
from farehouse.schemas import TRIP_REISSUES
from farehouse.storage import Location


class SilverTable:
    """Silver rows for one edition of each source file, partitioned by ``source_file``."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root

    def read(self) -> DataFrame:
        """Read the silver columns plus ``source_file`` and ``published_at``."""
        empty_df = to_silver(
            create_local_df(self.spark, [], TRIP_REISSUES), keep=EDITION_KEY
        )
        if not self.root.exists():
            return empty_df
        stored_df = self.spark.read.schema(empty_df.schema).parquet(str(self.root))
        # Spark reads an empty-string partition value back as null.
        return stored_df.fillna({"source_file": ""}).select(*empty_df.columns)

    def replace_files(self, raw_df: DataFrame) -> None:
        """Clean complete source files with a ``published_at`` and overwrite their partitions."""
        trips = to_silver(raw_df, keep=EDITION_KEY)
        write_partitioned(
            trips,
            str(self.root),
            ["source_file"],
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
