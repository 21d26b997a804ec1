"""Data profiling of raw trips before cleaning. Each profile runs in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from farehouse.functions.aggregates import (
    count_where,
    row_count,
    fraction_of_total,
    sum_columns,
)
from farehouse.functions.predicates import finite_or_null_sql
from farehouse.operators.cleaning import AMOUNTS
from farehouse.operators.columns import aggregate_columns
from farehouse.operators.frames import create_local_df, union_all
from farehouse.operators.rules import RULES_BY_NAME
from farehouse.operators.sketches import estimate_distinct, estimate_quantiles
from farehouse.schemas import PICKUP, TRIP, TRIP_COLUMNS
from farehouse.sources.layouts import Layout, find_layouts

MEASURES = ("passenger_count", "trip_distance", *AMOUNTS)

_NULL_COUNTS = {
    "null_vendor": "vendorid",
    "null_passengers": "passenger_count",
    "null_distance": "trip_distance",
    "null_pickup_loc": "pulocationid",
    "null_dropoff_loc": "dolocationid",
    "null_fare": "fare_amount",
    "null_tip": "tip_amount",
    "null_total": "total_amount",
    "null_payment": "payment_type",
    "null_airport_fee": "airport_fee",
}
_BAD_PATTERNS = {
    "zero_distance": RULES_BY_NAME["bad_distance"].test,
    "zero_or_neg_fare": RULES_BY_NAME["bad_fare"].test,
    "zero_passengers": "passenger_count <= 0",
    "negative_tip": RULES_BY_NAME["negative_tip"].test,
    "zero_or_neg_total": RULES_BY_NAME["bad_total"].test,
    "dropoff_before_pickup": RULES_BY_NAME["bad_times"].test,
}
_RANGE_COLUMNS = {"fare": "fare_amount", "distance": "trip_distance"}

FARE_EDGES = (0, 5, 10, 20, 50, 100, 500)
DISTANCE_EDGES = (0, 1, 2, 5, 10, 25, 100)

QUANTILE_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
QUANTILES_PER_MILLE = (10, 250, 500, 750, 950, 990, 999)

_SCHEMA_REPORT_DDL = (
    "layout string, source_file string, column_name string, expected_type string, "
    "found_type string, verdict string, file_rows bigint"
)


def file_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each file's row count, key column nulls, known quality issues and value ranges."""
    return raw_df.groupBy("source_file").agg(
        row_count("total_rows"),
        *(
            count_where(f"{column} IS NULL", name)
            for name, column in _NULL_COUNTS.items()
        ),
        *(count_where(condition, name) for name, condition in _BAD_PATTERNS.items()),
        F.min(PICKUP).alias("earliest_trip"),
        F.max(PICKUP).alias("latest_trip"),
        *(
            expr(f"{statistic}({column}) AS {statistic}_{name}")
            for name, column in _RANGE_COLUMNS.items()
            for statistic in ("min", "max", "avg")
        ),
    )


def null_profile(raw_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Count nulls per file and column. NaN and empty strings do not count as null."""
    return aggregate_columns(
        raw_df,
        columns,
        by=["source_file"],
        total_rows="count(1)",
        null_count="count(1) - count({column})",
    ).withColumn("null_share", expr("null_count / total_rows"))


def null_patterns(raw_df: DataFrame) -> DataFrame:
    """Count rows per combination of null columns, by raw vendor and payment type.

    Rows are grouped by a null bitmask, which is decoded into column names only after aggregation.
    """
    columns = sorted(TRIP_COLUMNS)
    mask_sql = " | ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    name_exprs = (
        f"IF(getbit(mask, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(columns)
    )
    return (
        raw_df.groupBy("vendorid", "payment_type", expr(mask_sql).alias("mask"))
        .agg(row_count("row_count"))
        .select(
            "vendorid",
            "payment_type",
            expr(f"concat_ws(',', {', '.join(name_exprs)}) AS null_columns"),
            "row_count",
            fraction_of_total("row_count", "vendorid").alias("vendor_share"),
        )
    )


def range_profile(raw_df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the range, mean and standard deviation of each measure's finite values."""
    return aggregate_columns(
        raw_df.selectExpr(
            *(f"{finite_or_null_sql(name)} AS {name}" for name in columns)
        ),
        columns,
        value_count="count({column})",
        negative_count="count_if({column} < 0)",
        zero_count="count_if({column} = 0)",
        min_value="min({column})",
        max_value="max({column})",
        # Reuse the count to stay within Spark's 100-field limit for whole-stage codegen.
        mean_value="try_divide(sum({column}), count({column}))",
        stddev_value="stddev_samp({column})",
    )


def fare_distance_histogram(
    raw_df: DataFrame,
    fare_edges: Sequence[int] = FARE_EDGES,
    distance_edges: Sequence[int] = DISTANCE_EDGES,
) -> DataFrame:
    """Count trips per fare and distance bucket, labeled by upper edge, 'over' or 'missing'."""
    return (
        raw_df.groupBy(
            _bucketize("fare_amount", fare_edges).alias("fare_band"),
            _bucketize("trip_distance", distance_edges).alias("distance_band"),
        )
        .agg(row_count("trip_count"))
        .withColumn("trip_share", fraction_of_total("trip_count"))
    )


def _bucketize(column: str, edges: Sequence[int]) -> Column:
    cases = " ".join(f"WHEN {column} <= {edge} THEN '{edge}'" for edge in sorted(edges))
    return expr(f"CASE WHEN {column} IS NULL THEN 'missing' {cases} ELSE 'over' END")


def column_quantiles(
    raw_df: DataFrame,
    columns: Sequence[str] = QUANTILE_COLUMNS,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Estimate quantiles of each column's finite values. Every estimate is an observed value."""
    return (
        estimate_quantiles(raw_df, columns, [rank / 1000 for rank in per_mille])
        .select("*", posexplode(lit(list(per_mille))).alias("position", "per_mille"))
        .selectExpr(
            "column_name", "per_mille", "value_count", "estimates[position] AS estimate"
        )
    )


def distinct_profile(
    raw_df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Estimate distinct counts per file and column. A null ``source_file`` means all files."""
    return estimate_distinct(raw_df, columns, by="source_file")


def schema_report(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compare the schema of each file under ``paths`` with the expected trip schema.

    The ``verdict`` is 'ok', 'type_differs' or 'missing'. An unreadable file does not fail the
    report; it produces a single row with its path and the verdict 'unreadable'.
    """
    empty_df = create_local_df(spark, [], _SCHEMA_REPORT_DDL)
    report_dfs = (
        _profile_layout(spark, layout) for layout in find_layouts(spark, paths)
    )
    return (
        union_all([empty_df, *report_dfs])
        .groupBy(*empty_df.columns[:-1])
        .agg(*sum_columns("file_rows"))
    )


def _profile_layout(spark: SparkSession, layout: Layout) -> DataFrame:
    if layout.schema is None:
        unreadable_rows = ((path, "unreadable") for path in layout.patterns)
        return create_local_df(
            spark, unreadable_rows, "source_file string, verdict string"
        )

    def build_type_check(name: str, found_type: str | None, num_rows: Column) -> Column:
        expected_type = TRIP[name].dataType.simpleString()
        verdict = (
            "missing"
            if found_type is None
            else "ok" if found_type == expected_type else "type_differs"
        )
        fields = (
            lit(value).cast("string")
            for value in (name, expected_type, found_type, verdict)
        )
        return struct(*fields, num_rows.alias("file_rows"))

    checks = []
    for name in TRIP_COLUMNS:
        checks.append(
            build_type_check(name, layout.stored_type(name), col("size") - col(name))
        )
        checks.append(build_type_check(name, None, col(name)))
    is_current = lit(layout.is_current) & (greatest(*TRIP_COLUMNS) == 0)
    output_columns = (
        "column_name",
        "expected_type",
        "found_type",
        "verdict",
        "file_rows",
    )
    return (
        layout.read(spark)
        .groupBy("source_file")
        .agg(row_count("size"))
        .join(layout.count_lacking(spark), "source_file", "left")
        .fillna(0)
        .select(
            "source_file",
            when(is_current, "current").otherwise("old").alias("layout"),
            inline(array(*checks)).alias(*output_columns),
        )
        .filter("file_rows > 0")
    )
