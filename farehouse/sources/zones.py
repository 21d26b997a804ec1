"""Read and write the zone lookup CSV: UTF-8, one header row, quotes escaped per RFC 4180."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.schemas import ZONE_LOOKUP

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = WRITE_OPTIONS | {
    "multiLine": "true",
    "mode": "FAILFAST",
    # An empty field is always null. A sentinel absent from the data keeps "" as an empty string.
    "nullValue": "\uffff",
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV, matching columns by position and failing on malformed records."""
    return spark.read.schema(ZONE_LOOKUP).options(**READ_OPTIONS).csv(path)


def write_zone_csv(zone_lookup_df: DataFrame, path: str) -> None:
    """Write a new zone CSV that round-trips through :func:`read_zone_csv`."""
    zone_lookup_df.select(*ZONE_LOOKUP.names).write.options(**WRITE_OPTIONS).csv(path)
