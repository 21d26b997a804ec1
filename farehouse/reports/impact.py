"""Impact analysis: preview how cleaning rules, outlier limits and reissues affect gold metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from farehouse.functions.aggregates import (
    count_where,
    row_count,
    fraction_of_total,
    sum_columns,
)
from farehouse.functions.amounts import money_sum_or_zero
from farehouse.operators.cleaning import dated_trips, filter_valid, to_measures
from farehouse.operators.editions import get_latest_editions
from farehouse.operators.frames import union_all
from farehouse.operators.joins import filter_by_keys
from farehouse.operators.rules import (
    INVALID,
    OUTLIER,
    Rule,
    resolve_rules,
    filter_by_effect,
)

MILE_LIMITS = (25, 50, 100, 200)
FARE_LIMITS = (100, 250, 500, 1000)


def gold_bridge(raw_df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Reconcile each file's silver totals to gold, showing trips and revenue excluded per rule.

    A trip's ``outcome`` is the first rule that excludes it, or 'kept'. Each trip is counted once,
    so a file's rows sum to its total trip count and revenue.
    """
    exclusion_rules = filter_by_effect(resolve_rules(raw_df, rules), INVALID, OUTLIER)
    cases = " ".join(f"WHEN {rule.test} THEN '{rule.name}'" for rule in exclusion_rules)
    group_keys = ["source_file", "outcome"]
    return (
        to_measures(
            raw_df.selectExpr("*", f"CASE {cases} ELSE 'kept' END AS outcome"),
            keep=group_keys,
        )
        .groupBy(*group_keys)
        .agg(row_count("trip_count"), money_sum_or_zero("total_cents").alias("revenue"))
        .withColumn("trip_share", fraction_of_total("trip_count", "source_file"))
    )


def limit_sensitivity(
    raw_df: DataFrame,
    mile_limits: Sequence[int] = MILE_LIMITS,
    fare_limits: Sequence[int] = FARE_LIMITS,
) -> DataFrame:
    """Compute gold trip count, revenue and mean fare under each pair of distance and fare limits.

    Valid trips are pre-aggregated by the lowest limits they satisfy, and those groups are then
    rolled up to the higher limits, so additional candidates need no extra scans.
    """
    limits = {
        "max_miles": ("trip_distance", mile_limits),
        "max_fare": ("fare_amount", fare_limits),
    }

    def build_bucket_sql(column: str, candidates: Sequence[int]) -> str:
        cases = (
            f"WHEN coalesce({column}, 0) <= {n} THEN {n}" for n in sorted(candidates)
        )
        return f"CASE {' '.join(cases)} END"

    bucket_columns = {
        name: expr(build_bucket_sql(*limit)) for name, limit in limits.items()
    }
    grouped_df = (
        to_measures(filter_valid(raw_df).withColumns(bucket_columns), keep=list(limits))
        .groupBy(*limits)
        .agg(
            row_count("trip_count"),
            *sum_columns("total_cents", "fare_cents"),
            count("fare_cents").alias("fares"),
        )
    )
    for name, (_, candidates) in limits.items():
        satisfied_limits_sql = (
            f"filter(array({', '.join(map(str, candidates))}), n -> n >= {name})"
        )
        grouped_df = grouped_df.withColumn(name, explode(expr(satisfied_limits_sql)))
    return grouped_df.groupBy(*limits).agg(
        *sum_columns("trip_count"),
        money_sum_or_zero("total_cents").alias("revenue"),
        expr("try_divide(sum(fare_cents), sum(fares)) / 100 AS avg_fare"),
    )


def reissue_impact(raw_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Compute how each reissued file's latest edition changes trips and revenue per pickup month.

    Only the reissued files are read from ``raw_df``.
    """
    editions_df = get_latest_editions(reissues_df)
    old_df = filter_by_keys(raw_df, editions_df.select("source_file")).withColumn(
        "sign", lit(-1)
    )
    new_df = filter_by_keys(reissues_df, editions_df).withColumn("sign", lit(1))
    return (
        dated_trips(union_all([old_df, new_df]), keep=["source_file", "sign"])
        .groupBy("source_file", "pickup_month")
        .agg(
            count_where("sign < 0", "trips_before"),
            count_where("sign > 0", "trips_after"),
            money_sum_or_zero("sign * total_cents").alias("revenue_change"),
        )
    )
