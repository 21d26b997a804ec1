"""Data quality reports on the results of the trip cleaning rules."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from farehouse.functions.aggregates import count_where, row_count, fraction_of_total
from farehouse.functions.amounts import mean_amount, money_sum_or_zero
from farehouse.functions.months import with_file_month
from farehouse.functions.quoting import alias_expressions
from farehouse.functions.times import month_of
from farehouse.operators.cleaning import (
    IS_CLEAN_TRIP,
    flag_counts,
    filter_valid,
    silver_sql,
    to_measures,
    to_silver,
)
from farehouse.operators.clipping import clip_columns
from farehouse.operators.dimensions import VENDOR
from farehouse.operators.frames import create_local_df
from farehouse.operators.rules import (
    FILE_YEAR_RULES,
    INVALID,
    OUTLIER,
    RULES,
    Rule,
    meets_any_sql,
    resolve_rules,
    filter_by_effect,
)
from farehouse.operators.sampling import stratified_sample
from farehouse.operators.star import ROUTE_KEYS, with_code_labels
from farehouse.schemas import DROPOFF, PICKUP

FLAG_COLUMNS = ["is_valid_trip", "is_outlier"]

# Maps each sigma-clipped measure to its integer column and scale factor.
_SIGMA_CLIP_COLUMNS = {
    "fare_amount": ("fare_cents", 100),
    "trip_distance_miles": ("distance_hundredths", 100),
    "trip_duration_mins": ("trip_duration_mins", 1),
}


def quality_breakdown(raw_df: DataFrame) -> DataFrame:
    """Summarize trips by quality flags, sorted with valid trips first, then non-outliers first."""
    return (
        to_measures(raw_df)
        .groupBy(*FLAG_COLUMNS)
        .agg(
            row_count("trip_count"),
            mean_amount("fare_cents").alias("avg_fare"),
            mean_amount("distance_hundredths").alias("avg_distance"),
        )
        .orderBy(desc("is_valid_trip"), "is_outlier")
    )


def rule_counts(
    raw_df: DataFrame,
    rules: Sequence[Rule] | None = None,
    by: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Count the rows matching each rule, and how many match no other rule with the same effect.

    Rows are aggregated by a bitmask with one bit per rule (at most 63 rules), so only the groups
    are exploded per rule. ``rules`` defaults to the active rules for ``raw_df``.
    """
    rules = resolve_rules(raw_df, rules)

    def build_mask_sql(selected_rules: Sequence[Rule]) -> str:
        return f"{sum(1 << rules.index(rule) for rule in selected_rules)}L"

    def build_struct_sql(rule: Rule) -> str:
        effect_mask = build_mask_sql(filter_by_effect(rules, rule.effect))
        return f"struct({rule.number}, '{rule.effect}', {build_mask_sql([rule])}, {effect_mask})"

    hit_mask_sql = " | ".join(
        f"IF({rule.test}, {build_mask_sql([rule])}, 0L)" for rule in rules
    )
    structs_sql = ", ".join(map(build_struct_sql, rules))
    return (
        raw_df.groupBy(*by, expr(hit_mask_sql).alias("hits"))
        .count()
        .selectExpr(
            "*", f"inline(array({structs_sql})) AS (rule_no, effect, own, rivals)"
        )
        .groupBy(*by, "rule_no", "effect")
        .agg(
            expr("sum(IF(hits & own = own, count, 0)) AS hit_count"),
            expr("sum(IF(hits & rivals = own, count, 0)) AS sole_hit_count"),
            F.sum("count").alias("total_rows"),
        )
    )


def flagged_reasons(
    raw_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the raw trips excluded from gold, with the names of all matching exclusion rules."""
    rules = resolve_rules(raw_df, rules)
    exclusion_rules = filter_by_effect(rules, INVALID, OUTLIER)
    reasons_sql = ", ".join(
        f"IF({rule.test}, '{rule.name}', NULL)" for rule in exclusion_rules
    )
    silver_exprs = silver_sql(rules)
    return raw_df.filter(meets_any_sql(exclusion_rules)).selectExpr(
        "source_file",
        "vendorid",
        PICKUP,
        DROPOFF,
        "trip_distance",
        "fare_amount",
        "total_amount",
        f"concat_ws(',', {reasons_sql}) AS reasons",
        *alias_expressions({flag: silver_exprs[flag] for flag in FLAG_COLUMNS}),
    )


def file_year_validity(raw_df: DataFrame) -> DataFrame:
    """Compare valid trips per file under a fixed minimum pickup year and the file-year rule."""
    shared_rules = [
        rule for rule in filter_by_effect(RULES, INVALID) if rule in FILE_YEAR_RULES
    ]

    def is_valid(rules: Sequence[Rule]) -> Column:
        year_rules = [
            rule
            for rule in filter_by_effect(rules, INVALID)
            if rule not in shared_rules
        ]
        return expr(f"NOT (broken OR {meets_any_sql(year_rules)})")

    def sum_counts_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0)).alias(name)

    # Each year rule's result is constant within a file and pickup month, so aggregate first.
    grouped_df = raw_df.groupBy(
        "source_file",
        month_of(PICKUP).alias(PICKUP),
        expr(meets_any_sql(shared_rules)).alias("broken"),
    ).count()
    valid_fixed_year = is_valid(RULES)
    valid_file_year = is_valid(FILE_YEAR_RULES)
    return (
        with_file_month(grouped_df)
        .groupBy("source_file", expr("int(file_year) AS file_year"))
        .agg(
            F.sum("count").alias("total_rows"),
            sum_counts_where(valid_fixed_year, "valid_fixed_rule"),
            sum_counts_where(valid_file_year, "valid_file_rule"),
            sum_counts_where(valid_fixed_year & ~valid_file_year, "newly_invalid"),
            sum_counts_where(valid_file_year & ~valid_fixed_year, "newly_valid"),
        )
    )


def quality_drift(
    raw_df: DataFrame, baseline_files: int = 3, alert_ratio: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Compute flag rates per file, alerting when the invalid rate spikes against prior files."""
    baseline_window = Window.orderBy("source_file").rowsBetween(-baseline_files, -1)
    baseline_invalid, baseline_rows = (
        F.sum(name).over(baseline_window) for name in ("invalid_trips", "total_rows")
    )
    # Cast to decimal because products of row counts can overflow bigint.
    observed = (
        col("invalid_trips").cast("decimal(38,0)")
        * baseline_rows
        * alert_ratio.denominator
    )
    threshold = (
        col("total_rows").cast("decimal(38,0)")
        * baseline_invalid
        * alert_ratio.numerator
    )
    return (
        to_silver(raw_df, keep=["source_file"])
        .groupBy("source_file")
        .agg(row_count("total_rows"), *flag_counts())
        .select(
            "source_file",
            "total_rows",
            expr("invalid_trips / total_rows AS invalid_share"),
            expr("outlier_trips / total_rows AS outlier_share"),
            expr("unknown_passenger / total_rows AS unknown_passenger_share"),
            (baseline_invalid / baseline_rows).alias("baseline_invalid_share"),
            coalesce(observed > threshold, lit(False)).alias("alert"),
        )
    )


def vendor_scorecard(raw_df: DataFrame) -> DataFrame:
    """Summarize volume, flagged trips, store-and-forward trips and clean revenue per vendor."""
    totals_df = (
        to_measures(raw_df)
        .groupBy(VENDOR.key)
        .agg(
            row_count("trip_count"),
            *flag_counts(),
            count_where("store_and_fwd_flag = 'Y'", "stored_trips"),
            money_sum_or_zero(f"IF({IS_CLEAN_TRIP}, total_cents, 0)").alias(
                "clean_revenue"
            ),
        )
    )
    return with_code_labels(totals_df, VENDOR).select(
        VENDOR.key,
        VENDOR.code,
        *totals_df.columns[1:-1],
        fraction_of_total("trip_count").alias("trip_share"),
        "clean_revenue",
    )


def outlier_limits(raw_df: DataFrame, sigmas: int = 4) -> DataFrame:
    """Compute upper limits for fare, distance and duration by sigma clipping the valid trips."""
    columns = [column for column, _ in _SIGMA_CLIP_COLUMNS.values()]
    clip_results = clip_columns(to_measures(filter_valid(raw_df)), columns, sigmas)
    rows = []
    for name, (column, scale) in _SIGMA_CLIP_COLUMNS.items():
        if column in clip_results:
            rounds, stats, dropped_count = clip_results[column]
            mean = stats.mean / scale
            stddev = stats.stddev / scale
            rows.append(
                (
                    name,
                    rounds,
                    stats.size,
                    dropped_count,
                    mean,
                    stddev,
                    mean + sigmas * stddev,
                )
            )
    return create_local_df(
        raw_df.sparkSession,
        rows,
        "measure_name string, rounds int, kept_count bigint, dropped_count bigint, "
        "mean_value double, stddev_value double, upper_limit double",
    )


def inspection_sample(
    raw_df: DataFrame, downsample_factor: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of silver trips, stratified by file and quality flags."""
    strata = ["source_file", *FLAG_COLUMNS]
    output_columns = [
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_distance_miles",
        "fare_amount",
        "total_amount",
    ]
    trips_df = to_silver(raw_df, keep=["source_file"]).select(*strata, *output_columns)
    return stratified_sample(trips_df, strata, downsample_factor, seed).select(
        *strata, "weight", *output_columns
    )
