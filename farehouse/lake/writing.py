"""Write tables partitioned by month or source file without buffering a task's rows in memory.

By default, Spark sorts each task's rows by the partition columns before writing, and uncompressed
trips take about ten times their Parquet size. With one concurrent writer per partition, rows are
streamed to the output, and the task buffers only each file's compressed row group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.session import SharedSetting

# Each open file has its own buffers. A task that reaches this many output partitions falls back to
# sorting the rest of its input split, and that sort can spill to disk.
MAX_OPEN_FILES = 64

_max_writers_setting = SharedSetting(
    "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "error",
    **options: str
) -> None:
    """Write ``rows`` as Parquet partitioned by the given columns, without a shuffle."""
    with _max_writers_setting.held_in(rows.sparkSession):
        rows.write.options(**options).parquet(
            path, mode=mode, partitionBy=list(partition_by)
        )
