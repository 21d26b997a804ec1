"""Trip-level models. Each trains on pickups before a cutoff and scores the remaining trips."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.functions.times import timestamp_sql
from farehouse.models.features import (
    DAY_AND_HOUR,
    HOUR,
    MILES_BAND,
    MINUTES_BAND,
    RATE,
    Areas,
    band_sql,
    with_features,
    with_minutes,
)
from farehouse.models.linear import (
    Factor,
    LinearModel,
    Term,
    absolute_loss,
    logistic_loss,
    squared_loss,
)
from farehouse.operators.cleaning import dated_trips
from farehouse.operators.dimensions import CARD_PAYMENT
from farehouse.operators.frames import cache_eagerly
from farehouse.operators.quantiles import compute_exact_quantiles
from farehouse.operators.star import TRIP_ENDS, ROUTE_KEYS

SCORING_START = datetime(2025, 7, 1)
MIN_TRIPS_FOR_SURCHARGE = 10

_FARE_BAND = Factor("fare_band", 48)
_LENGTH_BAND = Factor("length_band", 8)

# A meter charges a base, a price per mile and a price per minute, all of which depend on the rate.
# Each duration band adjusts the per-minute price, so meters left on for days only skew their band.
FARE_MODEL = LinearModel(
    target="fare",
    terms=[
        *(
            Term(value, by)
            for value in (None, "miles", "minutes")
            for by in (None, RATE)
        ),
        Term("minutes", MINUTES_BAND),
    ],
    bands=[MILES_BAND, _FARE_BAND],
    loss=absolute_loss,
)


def build_duration_model(area: Factor) -> LinearModel:
    """Build a log-scale model: duration is slightly sublinear in distance and scaled by traffic."""
    factor_terms = (Term(by=factor) for factor in (MILES_BAND, DAY_AND_HOUR, area))
    return LinearModel(
        "log_minutes", [Term(), Term("log_miles"), *factor_terms], [], squared_loss
    )


def build_tip_model(area: Factor) -> LinearModel:
    factor_terms = (Term(by=factor) for factor in (area, HOUR, RATE))
    terms = [Term(), Term("log_miles"), *factor_terms]
    return LinearModel("tipped", terms, [_LENGTH_BAND], logistic_loss)


def predict_fares(
    raw: DataFrame, zones: DataFrame, cutoff: datetime = SCORING_START
) -> DataFrame:
    """Predict the fare of each trip picked up at or after ``cutoff``.

    The prediction is the modeled meter fare for the trip's rate, distance and duration, plus the
    median residual of training trips with the same pickup and dropoff areas.
    """
    areas = Areas.of(zones)
    labeled_df = areas.add_to(
        dated_trips(raw).filter("fare_cents IS NOT NULL"), *TRIP_ENDS
    )
    trips = with_minutes(with_features(labeled_df)).selectExpr(
        "*",
        "fare_cents / 100D AS fare",
        f"{band_sql('fare', _FARE_BAND, 500)} AS fare_band",
    )
    train_df, test_df = _train_test_split(trips, cutoff)
    fare_sql = FARE_MODEL.fit(train_df)

    area_keys = [areas.factor(trip_end).column for trip_end in TRIP_ENDS]
    residuals_df = train_df.withColumn(
        "error", expr(f"floor(fare_cents - 100 * ({fare_sql}) + 0.5D)")
    )
    medians_df = compute_exact_quantiles(
        residuals_df, area_keys, "error", {"surcharge": Fraction(1, 2)}
    )
    surcharges_df = cache_eagerly(
        medians_df.filter(col("value_count") >= MIN_TRIPS_FOR_SURCHARGE), "surcharges"
    )
    return _select_scored_columns(
        test_df.join(surcharges_df, area_keys, "left"),
        "trip_distance_miles",
        "fare_amount",
        f"{fare_sql} + coalesce(surcharge, 0) / 100D AS predicted_fare",
    )


def predict_durations(
    raw: DataFrame, zones: DataFrame, cutoff: datetime = SCORING_START
) -> DataFrame:
    """Predict minutes per trip from ``cutoff`` onward using distance, pickup time and area."""
    areas = Areas.of(zones)
    labeled_df = dated_trips(raw).filter("trip_duration_mins IS NOT NULL")
    train_df, test_df = _train_test_split(
        areas.add_to(with_features(labeled_df), "pickup"), cutoff
    )
    log_minutes_sql = build_duration_model(areas.factor("pickup")).fit(
        train_df.withColumn("log_minutes", expr("ln(1D + trip_duration_mins)"))
    )
    return _select_scored_columns(
        test_df.withColumn("minutes", expr(f"exp({log_minutes_sql}) - 1")),
        "trip_distance_miles",
        "trip_duration_mins",
        "IF(minutes < 0, 0D, minutes) AS predicted_mins",
    )


def predict_card_tips(
    raw: DataFrame, zones: DataFrame, cutoff: datetime = SCORING_START
) -> DataFrame:
    """Predict tip probability for card trips from ``cutoff`` onward. Cash tips are not recorded."""
    card_trips_df = (
        dated_trips(raw)
        .filter(f"payment_type_id = {CARD_PAYMENT} AND tip_cents IS NOT NULL")
        .withColumn("tipped", expr("int(tip_cents > 0)"))
    )
    areas = Areas.of(zones)
    length_band = expr(band_sql("miles", _LENGTH_BAND, 30))
    trips = with_features(card_trips_df).withColumn(_LENGTH_BAND.column, length_band)
    train_df, test_df = _train_test_split(areas.add_to(trips, "pickup"), cutoff)
    log_odds_sql = build_tip_model(areas.factor("pickup")).fit(train_df)
    probability_sql = f"1 / (1 + exp(-({log_odds_sql})))"
    return _select_scored_columns(
        test_df, "fare_amount", "tipped", f"{probability_sql} AS tip_probability"
    )


def _train_test_split(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    cutoff_sql = timestamp_sql(cutoff)
    return trips.filter(f"pickup_datetime < {cutoff_sql}"), trips.filter(
        f"pickup_datetime >= {cutoff_sql}"
    )


def _select_scored_columns(trips: DataFrame, *columns: str) -> DataFrame:
    return trips.selectExpr("pickup_datetime", *ROUTE_KEYS, *columns)
