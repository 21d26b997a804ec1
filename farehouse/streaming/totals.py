"""Gold aggregates that are updated incrementally as trips arrive.

There is deliberately no watermark. Files arrive months late, and one meter with a clock years ahead
would cause every other trip to be dropped as late data. The stored totals are the only state: each
micro-batch is aggregated independently, whichever schemas its files use, and merged into them. State
therefore grows with the time range covered, not with the number of trips.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.aggregates import row_count
from farehouse.functions.amounts import money_sum_or_zero
from farehouse.functions.times import month_of, operating_day_window, window_bounds
from farehouse.lake import Lake
from farehouse.operators.cleaning import clean_trips, flag_counts, to_silver
from farehouse.operators.frames import create_local_df
from farehouse.operators.star import with_zone_labels
from farehouse.schemas import TRIP_RECORDS
from farehouse.sources.arrivals import TripStream
from farehouse.streaming.batches import start_stream

ALERT_THRESHOLD_PERCENT = 10


class StreamingAggregate(NamedTuple):
    """The gold table ``name``, which aggregates all of ``trips`` by ``keys``.

    ``add_up`` aggregates a batch of raw trips into keys and additive measures. ``finish`` derives
    the table's remaining columns from those.
    """

    name: str
    keys: Sequence[str]
    trips: TripStream
    add_up: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def start(self, lake: Lake, every: str | None = None) -> StreamingQuery:
        """Start the stream. Writes are idempotent: each snapshot is committed with its batch ID."""
        table = lake.gold(self.name)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            snapshot = table.latest() if batch_id else None
            if snapshot and snapshot.notes.get("batch") == batch_id:
                return
            totals = self.add_up(lake.under_rules(self.trips.trips_of(batch_df)))
            if snapshot:
                totals = self._added(totals, table.read(snapshot))
            table.write(self.finish(totals), batch=batch_id)

        return start_stream(lake, self.name, self.trips.arrivals, merge_batch, every)

    def stored(self, lake: Lake) -> DataFrame:
        if lake.gold(self.name).numbers():
            return lake.gold(self.name).read()
        return self.finish(self.add_up(create_local_df(lake.spark, [], TRIP_RECORDS)))

    def _added(self, totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
        measures = (field for field in totals.schema if field.name not in self.keys)
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return (
            totals.union(previous_totals.select(*totals.columns))
            .groupBy(*self.keys)
            .agg(*sums)
        )


def daily_windows(trips: TripStream) -> StreamingAggregate:
    """Aggregate clean trip count and revenue per operating day, from 06:00 to 06:00."""

    def aggregate(raw_trips: DataFrame) -> DataFrame:
        return (
            clean_trips(raw_trips)
            .groupBy(operating_day_window("pickup_datetime"))
            .agg(
                row_count("trip_count"),
                money_sum_or_zero("total_cents").alias("revenue"),
            )
            .select(*window_bounds(), "trip_count", "revenue")
        )

    return StreamingAggregate(
        "daily_windows", ["window_start", "window_end"], trips, aggregate
    )


def zone_months(trips: TripStream, zones: DataFrame) -> StreamingAggregate:
    """Aggregate clean trip count, revenue and tips per month and pickup zone, then join zone labels."""
    keys = ["pickup_month", "pickup_location_id"]

    def aggregate(raw_trips: DataFrame) -> DataFrame:
        return (
            clean_trips(raw_trips)
            .withColumn("pickup_month", month_of("pickup_datetime"))
            .groupBy(*keys)
            .agg(
                row_count("trip_count"),
                money_sum_or_zero("total_cents").alias("revenue"),
                money_sum_or_zero("tip_cents").alias("tips"),
            )
        )

    def add_zone_labels(totals: DataFrame) -> DataFrame:
        return with_zone_labels(totals, zones, ["pickup"]).select(
            *keys, "pickup_zone", "pickup_borough", "trip_count", "revenue", "tips"
        )

    return StreamingAggregate("zone_months", keys, trips, aggregate, add_zone_labels)


def quality_monitor(
    trips: TripStream, alert_threshold_percent: int = ALERT_THRESHOLD_PERCENT
) -> StreamingAggregate:
    """Count flags per file and raw vendor, setting ``alert`` while the invalid rate exceeds the threshold."""
    keys = ["source_file", "vendorid"]
    alert = expr(f"invalid_trips * 100 > total_trips * {alert_threshold_percent}")

    def aggregate(raw_trips: DataFrame) -> DataFrame:
        by_vendor = to_silver(raw_trips, keep=keys).groupBy(*keys)
        return by_vendor.agg(row_count("total_trips"), *flag_counts())

    def add_alert_flag(totals: DataFrame) -> DataFrame:
        return totals.withColumn("alert", alert)

    return StreamingAggregate("quality_monitor", keys, trips, aggregate, add_alert_flag)


def build_streaming_aggregates(
    trips: TripStream, zones: DataFrame
) -> list[StreamingAggregate]:
    return [daily_windows(trips), zone_months(trips, zones), quality_monitor(trips)]
