"""Structured Streaming sources for Parquet files."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.sources.layouts import RECURSIVE_READ_OPTIONS

FILES_PER_BATCH = 10_000

# By default Spark ignores files more than a week older than the latest one it has seen. A
# late-arriving monthly file may keep its original modification time when copied in.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class TripStream(NamedTuple):
    """A stream of ``arrivals`` and a function that loads the raw trips for each micro-batch."""

    arrivals: DataFrame
    trips_of: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_paths(
        cls, paths_df: DataFrame, read_files: Callable[[list[str]], DataFrame]
    ) -> "TripStream":
        """Wrap a :func:`read_path_stream`, scanning batches with filter and projection pushdown."""
        return cls(
            paths_df,
            lambda batch_df: read_files([path for (path,) in batch_df.collect()]),
        )


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Stream rows from the Parquet files at ``path`` using an explicit ``schema``."""
    return (
        spark.readStream.schema(schema)
        .options(**{**_NO_AGE_LIMIT_OPTIONS, **options})
        .parquet(path)
    )


def read_path_stream(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the paths of new files under ``path``, at most ``FILES_PER_BATCH`` per micro-batch.

    Files are not opened, so their schemas may differ. Files deleted since listing are skipped.
    """
    defaults = {
        "ignoreMissingFiles": "true",
        "maxFilesPerTrigger": str(FILES_PER_BATCH),
    }
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(
            **(_NO_AGE_LIMIT_OPTIONS | RECURSIVE_READ_OPTIONS | defaults | options)
        )
        .load(path)
        .select("path")
    )
