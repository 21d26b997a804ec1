"""Feature engineering for the trip models. All features are non-null."""

from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank

from farehouse.functions.quoting import alias_expressions
from farehouse.models.linear import Factor
from farehouse.operators.dimensions import RATE_CODE
from farehouse.operators.frames import cache_eagerly

# Defaults used to impute a missing distance or duration.
TYPICAL_MILES = 2
MINUTES_PER_MILE = 5

RATE = Factor("rate", len(RATE_CODE.ids) + 1)
HOUR = Factor("pickup_hour", 24)
DAY_AND_HOUR = Factor("day_and_hour", 48)
MILES_BAND = Factor("miles_band", 32)
MINUTES_BAND = Factor("minutes_band", 32)


def band_sql(value: str, band: Factor, typical_max: float) -> str:
    """Return SQL that buckets ``value`` into equal-width log-scale bands from 0 to ``typical_max``.

    The last band is unbounded. Bands are only used for grouping; the values are not clipped.
    """
    width = log(1 + typical_max) / band.levels
    return f"least(int(ln(1D + {value}) / {width}D), {band.levels - 1})"


def with_features(trips: DataFrame) -> DataFrame:
    """Add the features known at pickup, plus distance features, to ``dated_trips`` output."""
    rate_ids_sql = ", ".join(f"{rate_id}S" for rate_id in RATE_CODE.ids)
    miles_sql = f"coalesce(distance_hundredths / 100D, {TYPICAL_MILES}D)"
    features = {
        RATE.column: f"int(coalesce(array_position(array({rate_ids_sql}), {RATE_CODE.key}), 0))",
        DAY_AND_HOUR.column: "pickup_hour + IF(weekday(pickup_date) >= 5, 24, 0)",
        "miles": miles_sql,
        "log_miles": "ln(1D + miles)",
        MILES_BAND.column: band_sql("miles", MILES_BAND, 100),
    }
    return trips.selectExpr("*", *alias_expressions(features))


def with_minutes(trips: DataFrame) -> DataFrame:
    """Add the trip duration in ``minutes`` and its band to :func:`with_features` output."""
    minutes = f"coalesce(trip_duration_mins, miles * {MINUTES_PER_MILE})"
    band = band_sql("minutes", MINUTES_BAND, 180)
    return trips.selectExpr(
        "*", *alias_expressions({"minutes": minutes, MINUTES_BAND.column: band})
    )


class Areas(NamedTuple):
    """The distinct (borough, service zone) pairs in the zone lookup, indexed from 1.

    ``by_zone`` maps each ``smallint`` zone id to its area index, so it has at most 65,536 rows.
    """

    by_zone: DataFrame
    count: int

    @classmethod
    def of(cls, zones: DataFrame) -> "Areas":
        area_id = dense_rank().over(Window.orderBy("borough", "service_zone"))
        typed_df = zones.withColumn(
            "location_id", col("location_id").try_cast("smallint")
        )
        indexed_df = typed_df.dropna(subset="location_id").select(
            "location_id", area_id.alias("area")
        )
        by_zone = cache_eagerly(indexed_df, "areas")
        return cls(by_zone, by_zone.agg(F.max("area")).first()[0] or 0)

    def factor(self, trip_end: str) -> Factor:
        return Factor(f"{trip_end}_area", self.count + 1)

    def add_to(self, trips: DataFrame, *trip_ends: str) -> DataFrame:
        """Add ``pickup_area``, ``dropoff_area`` or both. Unmatched zones default to area 0."""
        for trip_end in trip_ends:
            join_key = f"{trip_end}_location_id"
            area_col = self.factor(trip_end).column
            trips = trips.join(
                broadcast(self.by_zone.toDF(join_key, area_col)), join_key, "left"
            )
            trips = trips.fillna({area_col: 0})
        return trips
