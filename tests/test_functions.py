from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from farehouse.functions.amounts import hundredths_sql, two_places_sql
from farehouse.functions.months import with_file_month
from farehouse.functions.quoting import quote_identifier, quote_string
from farehouse.functions.times import minute_diff_sql, timestamp_sql


def test_arithmetic_rounding_matches_decimal_cast(spark):
    rng = np.random.default_rng(0)
    half_cents = np.concatenate(
        [
            np.arange(40_000),
            rng.integers(0, 2 * 10**10, 40_000),
            2 * 10**10 + np.arange(-5, 5),
        ]
    )
    ties = half_cents / 200
    neighbours = (np.nextafter(ties, direction) for direction in (np.inf, -np.inf))
    near_ties = [ties, *neighbours, ties - 4e-7, ties + 0.0025]
    magnitudes = np.concatenate(
        [*near_ties, 10 ** rng.uniform(-12, 20, 40_000), [np.inf, np.nan, 1e308]]
    )
    df = spark.createDataFrame(pa.table({"x": [*magnitudes, *-magnitudes, None]}))

    cast_expr = "try_cast(x AS DECIMAL(10, 2))"
    matches_cast = f"{two_places_sql('x')} <=> {cast_expr} AND {hundredths_sql('x')} <=> {cast_expr} * 100"
    assert df.filter(f"NOT ({matches_cast})").take(5) == []


@pytest.mark.parametrize(
    ("value", "rounded"),
    [
        ("1.005", "1.01"),
        ("-1.005", "-1.01"),
        ("0.004", "0.00"),
        ("99999999.994", "99999999.99"),
    ],
)
def test_amounts_round_half_away_from_zero(spark, value, rounded):
    assert spark.sql(f"SELECT {two_places_sql(f'double({value})')}").first()[
        0
    ] == Decimal(rounded)


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-01 00:00:59", "2024-01-01 00:01:01", 1),
        ("2024-01-01 00:00:00", "2024-01-01 00:00:59.999999", 0),
        ("2024-01-01 00:01:01", "2024-01-01 00:00:59", -1),
        ("2024-03-10 01:59:00", "2024-03-10 03:00:00", 61),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
    ],
)
def test_duration_counts_wall_clock_minute_boundaries(spark, start, end, minutes):
    timestamps = (timestamp_sql(datetime.fromisoformat(text)) for text in (start, end))
    assert spark.sql(f"SELECT {minute_diff_sql(*timestamps)}").first()[0] == minutes


def test_month_parsing_requires_exact_file_name_format(spark):
    names = [
        "tripdata_2024-07.parquet",
        "tripdata_2024-7.parquet",
        "tripdata_2024-13.parquet",
        "tripdata_2024-07.parquet\n",
        "tripdata_2024-07xparquet",
        "TRIPDATA_2024-07.parquet",
    ]
    parsed_df = with_file_month(spark.createDataFrame(pa.table({"source_file": names})))
    assert [tuple(row) for row in parsed_df.dropna().collect()] == [
        (names[0], "2024", "07")
    ]


def test_quoting_preserves_special_characters(spark):
    text = "it's a `back\\slash`"
    row = spark.sql(f"SELECT {quote_string(text)} AS {quote_identifier(text)}").first()
    assert row.asDict() == {text: text}
