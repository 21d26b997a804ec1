"""Generate ingest schedule windows and month ranges as DataFrames."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.months import RUN_MONTH_COLUMNS
from farehouse.functions.times import run_parameters, timestamp_sql

_WINDOWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Tumbling windows from ``start``, in UTC. Only windows complete by ``end`` are included."""

    start: datetime
    end: datetime
    interval: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0):
            raise ValueError("the interval of a schedule must be positive")

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return ``window_start``, ``window_end`` and the run parameters for each start date."""
        window_count = max((self.end - self.start) // self.interval, 0)
        step = f"INTERVAL {self.interval // timedelta(microseconds=1)} MICROSECONDS"
        return (
            spark.range(
                window_count, numPartitions=window_count // _WINDOWS_PER_TASK + 1
            )
            .selectExpr(f"{timestamp_sql(self.start)} + id * {step} AS window_start")
            .selectExpr("window_start", f"window_start + {step} AS window_end")
            .withColumns(run_parameters("window_start"))
        )


DAILY_SCHEDULE = Schedule(start=datetime(2024, 1, 1, 6), end=datetime(2025, 12, 31, 6))


def generate_months(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return ``p_year`` and ``p_month`` for every month in the inclusive year range."""
    return (
        spark.range(first_year * 12, (last_year + 1) * 12, numPartitions=1)
        .selectExpr("make_date(int(id DIV 12), int(id % 12) + 1, 1) AS first_day")
        .withColumns(run_parameters("first_day"))
        .select(*RUN_MONTH_COLUMNS)
    )
