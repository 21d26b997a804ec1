"""A daily gold summary of clean trips, refreshed incrementally when months are republished.

A day's trips may be in any source file, so partial aggregates per file and day are stored with the
summary. A refresh reads only the new editions, never the trips of other files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from farehouse.functions.aggregates import row_count, sum_columns
from farehouse.functions.amounts import money_sum_or_zero
from farehouse.functions.times import day_of
from farehouse.lake import Lake
from farehouse.operators.cleaning import IS_CLEAN_TRIP, to_measures
from farehouse.operators.editions import (
    EDITION_KEY,
    get_latest_editions,
    find_newer_editions,
    with_edition,
)
from farehouse.operators.frames import materialize, union_all
from farehouse.operators.joins import filter_by_keys

DAILY_SUMMARY = "daily_summary"


class DailySummary:
    """A gold table of ``trip_count`` and ``revenue`` per ``pickup_date``."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._release = lake.release(DAILY_SUMMARY)

    def exists(self) -> bool:
        return self._release.latest() is not None

    def read(self) -> DataFrame:
        return self._release.read("days")

    def rebuild(self, raw: DataFrame) -> None:
        """Overwrite the summary by aggregating all of ``raw``, including any editions it has."""
        partials = _aggregate_by_edition_and_day(with_edition(raw))
        with self._lake.lock(DAILY_SUMMARY):
            self._release.write(
                {"parts": partials, "days": _aggregate_by_day(partials)}
            )

    def refresh(self, reissues: DataFrame) -> None:
        """Apply the editions that are newer than those stored, and recompute the affected days."""
        with self._lake.lock(DAILY_SUMMARY):
            newer_editions = find_newer_editions(
                get_latest_editions(reissues), self._release.read("parts")
            )
            if not newer_editions.isEmpty():
                self._swap_in(
                    self._lake.under_rules(filter_by_keys(reissues, newer_editions))
                )

    def replace_files(self, raw: DataFrame) -> None:
        """Replace the totals of the complete files in ``raw``, regardless of the stored edition."""
        with self._lake.lock(DAILY_SUMMARY):
            self._swap_in(raw)

    def _swap_in(self, raw: DataFrame) -> None:
        partials = self._release.read("parts")
        new_partials = _aggregate_by_edition_and_day(raw)
        stale_partials = partials.join(new_partials, "source_file", "left_semi")
        partials = union_all(
            [partials.join(new_partials, "source_file", "left_anti"), new_partials]
        )

        affected_dates = union_all([new_partials, stale_partials]).select("pickup_date")
        unchanged_days = self.read().join(affected_dates, "pickup_date", "left_anti")
        recomputed_days = _aggregate_by_day(
            partials.join(affected_dates, "pickup_date", "left_semi")
        )
        self._release.write(
            {"parts": partials, "days": union_all([unchanged_days, recomputed_days])}
        )


def _aggregate_by_edition_and_day(raw: DataFrame) -> DataFrame:
    """Aggregate by edition and day. Non-clean trips get a null day, so every edition has a row."""
    pickup_date = when(expr(IS_CLEAN_TRIP), day_of("pickup_datetime")).alias(
        "pickup_date"
    )
    totals = (
        to_measures(raw, keep=EDITION_KEY)
        .groupBy(*EDITION_KEY, pickup_date)
        .agg(row_count("trip_count"), *sum_columns("total_cents"))
    )
    return materialize(totals, "contributions")


def _aggregate_by_day(partials: DataFrame) -> DataFrame:
    return (
        partials.filter("pickup_date IS NOT NULL")
        .groupBy("pickup_date")
        .agg(
            *sum_columns("trip_count"),
            money_sum_or_zero("total_cents").alias("revenue")
        )
    )
