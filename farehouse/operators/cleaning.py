"""Convert raw trips to silver: cast types, fill defaults and add quality flags, keeping all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import hour

from farehouse.functions.aggregates import count_where
from farehouse.functions.amounts import hundredths_sql, two_places_sql
from farehouse.functions.quoting import alias_expressions
from farehouse.functions.times import day_of, minute_diff_sql, month_of
from farehouse.operators.rules import (
    INVALID,
    OUTLIER,
    RULES_BY_NAME,
    RULES,
    Rule,
    meets_any_sql,
    meets_none_sql,
    resolve_rules,
    filter_by_effect,
)
from farehouse.schemas import DROPOFF, PICKUP

# The components of a trip's total amount, in silver column order.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
AMOUNTS = (*CHARGES, "total_amount")

_SMALLINT_RANGE = (-32_768, 32_767)


def _amounts_sql(round_sql: Callable[[str], str]) -> dict[str, str]:
    return {name: round_sql(name) for name in AMOUNTS} | {
        "tip_amount": round_sql(
            f"IF({RULES_BY_NAME['negative_tip'].test}, 0D, tip_amount)"
        ),
        "airport_fee": f"coalesce({round_sql('airport_fee')}, {round_sql('0D')})",
    }


def cents_column(amount_col: str) -> str:
    """Return an amount's integer cents column name, e.g. ``fare_cents`` for ``fare_amount``."""
    return f"{amount_col.removesuffix('_amount')}_cents"


_SCALED_INTEGER_SQL = {
    "distance_hundredths": hundredths_sql("trip_distance"),
    **{cents_column(name): sql for name, sql in _amounts_sql(hundredths_sql).items()},
}


def _safe_smallint_sql(column: str, min_value: int = 0, max_value: int = 255) -> str:
    return f"IF({column} >= {min_value} AND {column} <= {max_value}, smallint({column}), NULL)"


def silver_sql(rules: Sequence[Rule] = RULES) -> dict[str, str]:
    """Map each silver column to SQL over the raw columns. Out-of-range values become null."""
    return {
        "vendor_id": _safe_smallint_sql("vendorid"),
        "rate_code_id": _safe_smallint_sql("ratecodeid"),
        "payment_type_id": _safe_smallint_sql("payment_type"),
        "pickup_location_id": _safe_smallint_sql("pulocationid", *_SMALLINT_RANGE),
        "dropoff_location_id": _safe_smallint_sql("dolocationid", *_SMALLINT_RANGE),
        "pickup_datetime": PICKUP,
        "dropoff_datetime": DROPOFF,
        "trip_duration_mins": minute_diff_sql(PICKUP, DROPOFF),
        "trip_distance_miles": two_places_sql("trip_distance"),
        "passenger_count": f"coalesce({_safe_smallint_sql('passenger_count')}, 0)",
        "store_and_fwd_flag": "IF(store_and_fwd_flag = '', ' ', left(store_and_fwd_flag, 1))",
        **_amounts_sql(two_places_sql),
        "is_passenger_known": f"int(NOT ({RULES_BY_NAME['unknown_passengers'].test}))",
        "is_valid_trip": f"int(NOT {meets_any_sql(filter_by_effect(rules, INVALID))})",
        "is_outlier": f"int({meets_any_sql(filter_by_effect(rules, OUTLIER))})",
    }


SILVER_COLUMNS = tuple(silver_sql())

# Predicate on the silver quality flags, applied by every gold query.
IS_CLEAN_TRIP = "is_valid_trip = 1 AND is_outlier = 0"

FLAG_COUNTS = {
    "invalid_trips": "is_valid_trip = 0",
    "outlier_trips": "is_outlier = 1",
    "unknown_passenger": "is_passenger_known = 0",
}


def to_silver(
    raw: DataFrame, keep: Sequence[str] = (), rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Convert each raw row to a silver row, appending the raw columns listed in ``keep``.

    Here and in the functions below, ``rules`` defaults to the active rules for ``raw``.
    """
    return raw.selectExpr(
        *alias_expressions(silver_sql(resolve_rules(raw, rules))), *keep
    )


def to_measures(
    raw: DataFrame, keep: Sequence[str] = (), rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return silver rows for reporting, adding the amounts and distance as integer hundredths.

    The added columns are ``fare_cents``, ``tip_cents``, ``total_cents`` and so on, plus
    ``distance_hundredths``. Spark prunes any columns that a report does not use.
    """
    return raw.selectExpr(
        *alias_expressions(silver_sql(resolve_rules(raw, rules)) | _SCALED_INTEGER_SQL),
        *keep,
    )


def filter_valid(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return the raw rows that silver flags as valid, including outliers."""
    return raw.filter(
        meets_none_sql(filter_by_effect(resolve_rules(raw, rules), INVALID))
    )


def filter_clean(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return the raw rows that are valid and not outliers.

    Selects the same rows as :data:`IS_CLEAN_TRIP` but allows predicate pushdown, which Spark
    can't apply to a filter on computed flags.
    """
    return raw.filter(
        meets_none_sql(filter_by_effect(resolve_rules(raw, rules), INVALID, OUTLIER))
    )


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return clean trips in the :func:`to_measures` schema, as input for gold reports."""
    return to_measures(filter_clean(raw), keep)


def with_pickup_calendar(trips: DataFrame) -> DataFrame:
    """Add the ``pickup_date``, ``pickup_month`` and ``pickup_hour`` to silver rows."""
    extractors = {"pickup_date": day_of, "pickup_month": month_of, "pickup_hour": hour}
    return trips.withColumns(
        {name: func("pickup_datetime") for name, func in extractors.items()}
    )


def dated_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return :func:`clean_trips` with a non-null pickup time, adding its date, month and hour."""
    return with_pickup_calendar(
        clean_trips(raw, keep).filter("pickup_datetime IS NOT NULL")
    )


def flag_counts() -> list[Column]:
    """Return aggregate expressions that count the silver rows with each quality flag."""
    return [count_where(condition, name) for name, condition in FLAG_COUNTS.items()]
