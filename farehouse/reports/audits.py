"""Data quality audits for out-of-month, missing, duplicate, reversed and inconsistent trips."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    date_diff,
    explode,
    expr,
    least,
    lit,
    sequence,
    weekday,
    xxhash64,
)

from farehouse.functions.aggregates import (
    count_where,
    row_count,
    fraction_of_total,
    sum_columns,
)
from farehouse.functions.amounts import cents_to_decimal, money_sum, money_sum_or_zero
from farehouse.functions.months import file_month_start, with_file_month
from farehouse.functions.times import day_of, month_index, month_of
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.cleaning import CHARGES, cents_column, clean_trips, to_measures
from farehouse.operators.dimensions import IS_AIRPORT, zone_ids
from farehouse.operators.editions import get_latest_editions
from farehouse.operators.filing import list_file_months
from farehouse.operators.frames import create_local_df, materialize, union_all
from farehouse.operators.joins import filter_by_keys
from farehouse.operators.star import ROUTE_KEYS
from farehouse.schemas import DROPOFF, PICKUP, TRIP_COLUMNS

FIRST_DAY = date(2024, 1, 1)

# Distinct trips rarely match on all of these columns.
_FINGERPRINT_COLUMNS = (
    PICKUP,
    DROPOFF,
    "pulocationid",
    "trip_distance",
    "total_amount",
)


def month_spill(raw_df: DataFrame) -> DataFrame:
    """Count rows per file and pickup month, with the offset in months from the file's month."""
    counts_df = raw_df.groupBy(
        "source_file", month_of(PICKUP).alias("pickup_month")
    ).agg(row_count("row_count"))
    return with_file_month(counts_df).select(
        "source_file",
        "pickup_month",
        (month_index("pickup_month") - month_index(file_month_start())).alias(
            "month_offset"
        ),
        "row_count",
        fraction_of_total("row_count", "source_file").alias("file_share"),
    )


def volume_alerts(
    raw_df: DataFrame, first_day: date = FIRST_DAY, weeks: int = 4
) -> DataFrame:
    """Compare daily trip counts with the same weekday's mean over the preceding ``weeks`` weeks.

    The output runs from ``weeks`` weeks after ``first_day`` to the end of the latest file's month.
    """
    last_month = list_file_months(raw_df)[-1:]
    latest_df = create_local_df(
        raw_df.sparkSession, last_month, "file_year string, file_month string"
    )
    last_day = F.last_day(file_month_start())
    calendar_df = latest_df.filter(last_day >= first_day).select(
        explode(sequence(lit(first_day), last_day)).alias("pickup_date")
    )
    counts_df = raw_df.groupBy(day_of(PICKUP).alias("pickup_date")).agg(
        row_count("trip_count")
    )

    weekday_window = Window.partitionBy(weekday("pickup_date")).orderBy("pickup_date")
    volume_sql = (
        "CASE WHEN trip_count < 0.5D * baseline THEN 'low' "
        "WHEN trip_count > 1.5D * baseline THEN 'high' ELSE 'normal' END"
    )
    return (
        calendar_df.join(counts_df, "pickup_date", "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "baseline", avg("trip_count").over(weekday_window.rowsBetween(-weeks, -1))
        )
        .filter(date_diff("pickup_date", lit(first_day)) >= 7 * weeks)
        .withColumn("volume", expr(volume_sql))
    )


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Find groups of rows that match on all trip columns, with their row and file counts.

    Duplicates are rare, so counting hashes finds candidates far more cheaply than shuffling full
    rows. A Bloom filter of those hashes prefilters the scan before a single aggregation compares
    the columns. No row is shuffled twice, regardless of the number of candidates.
    """
    hashed_df = raw_df.withColumn("digest", xxhash64(*_FINGERPRINT_COLUMNS))
    candidates_df = (
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        hashed_df.filter(
            BloomFilter.of(materialize(candidates_df, "suspects")).might_contain(
                "digest"
            )
        )
        .groupBy("digest", *TRIP_COLUMNS)
        .agg(row_count("copies"), collect_set("source_file").alias("files"))
        .filter("copies > 1")
        .selectExpr(
            *TRIP_COLUMNS,
            "copies",
            "bigint(size(files)) AS file_count",
            "array_min(files) AS first_file",
        )
    )


def fare_reversals(raw_df: DataFrame) -> DataFrame:
    """Count negative fares per file and how many of them reverse a matching positive fare.

    No self-join is needed: a trip's pair count is the smaller of its negative and positive row
    counts. The first scan finds all files and the trips with a negative fare. The second applies a
    Bloom filter of those trips to drop nearly all other rows before the shuffle.
    """
    trip_keys = ["vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEYS]
    hashed_df = to_measures(raw_df, keep=["source_file"]).withColumn(
        "digest", xxhash64(*trip_keys)
    )
    digests_df = hashed_df.selectExpr(
        "source_file", "IF(fare_cents < 0, digest, NULL) AS digest"
    )
    digests_df = materialize(digests_df.distinct(), "reversed-rides")
    pair_counts_df = (
        hashed_df.filter(
            BloomFilter.of(digests_df.select("digest")).might_contain("digest")
        )
        .groupBy("source_file", *trip_keys, F.abs("fare_cents").alias("size"))
        .agg(
            count_where("fare_cents < 0", "negative"),
            count_where("fare_cents > 0", "positive"),
        )
        .selectExpr(
            "source_file", "size", "negative", "least(negative, positive) AS pairs"
        )
    )
    return (
        union_all([pair_counts_df, digests_df.select("source_file")])
        .fillna(0)
        .groupBy("source_file")
        .agg(
            F.sum("negative").alias("negative_rows"),
            F.sum("pairs").alias("matched_pairs"),
            expr("sum(negative - pairs) AS unmatched_rows"),
            money_sum("pairs * size").alias("reversed_fare"),
        )
    )


def total_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Reconcile clean trip totals against the sum of their charges, per file and vendor."""
    charges_sql = " + ".join(f"coalesce({cents_column(name)}, 0)" for name in CHARGES)
    return (
        clean_trips(raw_df, keep=["source_file"])
        .withColumn("gap", expr(f"total_cents - ({charges_sql})"))
        .groupBy("source_file", "vendor_id")
        .agg(
            count("gap").alias("trip_count"),
            count_where("gap > 0", "over_count"),
            count_where("gap < 0", "under_count"),
            money_sum("gap").alias("net_gap"),
            cents_to_decimal("max(abs(gap))").alias("max_abs_gap"),
        )
        .filter("trip_count > 0")
    )


def airport_fee_audit(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count clean airport pickups with no fee and other pickups with one, per file and vendor.

    Silver defaults a null airport fee to 0, so ``without_fee`` also includes those rows.
    """
    airports_df = zone_ids(zones_df.filter(IS_AIRPORT), "airport_id")
    unexpected_fee_sql = "airport_id IS NULL AND airport_fee_cents > 0"
    return (
        clean_trips(raw_df, keep=["source_file"])
        .join(airports_df, expr("pickup_location_id = airport_id"), "left")
        .groupBy("source_file", "vendor_id")
        .agg(
            count("airport_id").alias("airport_pickups"),
            count_where(
                "airport_id IS NOT NULL AND airport_fee_cents <= 0", "without_fee"
            ),
            count_where(unexpected_fee_sql, "charged_elsewhere"),
            money_sum_or_zero(f"IF({unexpected_fee_sql}, airport_fee_cents, 0)").alias(
                "fees_elsewhere"
            ),
        )
    )


def reissue_diff(raw_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Diff each reissued file's latest edition against the landed file, counting duplicate rows.

    Only the reissued files are read from ``raw_df``.
    """
    editions_df = get_latest_editions(reissues_df)
    old_df = filter_by_keys(raw_df, editions_df.select("source_file"))
    count_columns = ["old_rows", "new_rows", "unchanged_rows"]
    return (
        union_all([old_df, filter_by_keys(reissues_df, editions_df)])
        .groupBy("source_file", *TRIP_COLUMNS)
        .agg(
            count_where("published_at IS NULL", "old_rows"),
            count_where("published_at IS NOT NULL", "new_rows"),
        )
        .withColumn("unchanged_rows", least("old_rows", "new_rows"))
        .groupBy("source_file")
        .agg(*sum_columns(*count_columns))
        .join(editions_df, "source_file")
        .selectExpr(
            *editions_df.columns,
            *count_columns,
            "old_rows - unchanged_rows AS removed_rows",
            "new_rows - unchanged_rows AS added_rows",
        )
    )
