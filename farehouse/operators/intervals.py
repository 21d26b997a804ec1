"""Count concurrent half-open intervals, ``[start, end)``.

A sweep line avoids a self-join: each interval emits +1 at its start and -1 at its end. The deltas
are summed per timestamp before the shuffle, and running totals are computed within short time
buckets, so neither a hot timestamp nor a long history ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, when

from farehouse.functions.aggregates import sum_columns
from farehouse.functions.times import minute_index_sql
from farehouse.operators.cumulative import cumulative_aggregate

# Select the maximum level, breaking ties by the earliest instant.
_PEAK_SQL = "min(struct(-level AS depth, instant))"


def changes(
    df: DataFrame, start_col: str, end_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the net ``change`` in the number of open intervals per key and ``instant``."""
    return (
        df.filter(f"{start_col} < {end_col}")
        .selectExpr(
            *keys, f"stack(2, {start_col}, 1, {end_col}, -1) AS (instant, change)"
        )
        .groupBy(*keys, "instant")
        .agg(*sum_columns("change"))
    )


def count_open_intervals(
    df: DataFrame, start_col: str, end_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the open interval count (``level``) per key as of each start or end ``instant``."""
    deltas = changes(df, start_col, end_col, keys).withColumnRenamed("change", "level")
    minute = expr(minute_index_sql("instant"))
    return cumulative_aggregate(
        deltas, "level", F.sum, keys, order=["instant"], section=minute
    )


def compute_daily_peaks(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the ``peak`` concurrency and its first ``instant`` per ``day`` with open intervals."""
    hour_keys = ["day", "hour"]
    minute_keys = ["day", "hour", "minute"]
    deltas = changes(df, start_col, end_col).selectExpr(
        "date(instant) AS day",
        "hour(instant) AS hour",
        "minute(instant) AS minute",
        "change",
        "instant AS first",
        "struct(-change AS depth, instant) AS peak",
    )
    hourly_segments = _merge_segments(_merge_segments(deltas, minute_keys), hour_keys)

    # Forward-fill each hour's closing level to every midnight before the next change.
    hour_window = Window.orderBy(*hour_keys)
    valid_until = lead("first").over(hour_window) - expr("INTERVAL 1 MICROSECOND")
    candidates = (
        hourly_segments.withColumn("level", F.sum("change").over(hour_window))
        .withColumn("last_day", when(col("level") > 0, valid_until.cast("date")))
        .withColumn("covered", expr("explode(sequence(day, coalesce(last_day, day)))"))
        .selectExpr(
            "IF(covered = day, level - change - peak.depth, level) AS level",
            "IF(covered = day, peak.instant, CAST(covered AS TIMESTAMP_NTZ)) AS instant",
        )
    )
    return (
        candidates.filter("level > 0")
        .groupBy(expr("date(instant) AS day"))
        .agg(expr(_PEAK_SQL).alias("best"))
        .selectExpr("day", "-best.depth AS peak", "best.instant")
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive time segments into one segment per key.

    Each has a net ``change``, a ``first`` instant, and a ``peak`` relative to the preceding level.
    """
    prior_level = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("first")
    ) - col("change")
    return (
        segments.withColumns(
            {"level": prior_level - col("peak.depth"), "instant": col("peak.instant")}
        )
        .groupBy(*keys)
        .agg(
            *sum_columns("change"),
            F.min("first").alias("first"),
            expr(_PEAK_SQL).alias("peak"),
        )
    )
