"""Generate a folder of raw tables with frequent edge-case values. All data is synthetic.

Values are sampled from short lists, so that ties, duplicates and collisions are common.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from farehouse import schemas
from farehouse.operators.cleaning import AMOUNTS
from farehouse.sources.tables import SCHEMAS
from tests.building import LEGACY_TRIP_SCHEMA, file_of, make_trip, write, make_zone_rows

ALL_SCHEMAS = SCHEMAS | {"trip_records_old": LEGACY_TRIP_SCHEMA}

_FILES = [
    *map(
        file_of,
        ["2024-01", "2024-03", "2024-11", "2025-01", "2026-02", "2024-13", "2024-7"],
    ),
    file_of("2024-01") + "\n",
    "notes = 100%/a b.parquet",
    "",
]
_CODES = [None, -1, 0, 1, 2, 3, 6, 99, 255, 256, 2**40]
_LOCATION_IDS = [None, -40_000, -3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 777, 32_767, 32_768]
_NUMBERS = [
    *(None, nan, inf, -inf, 0.0, -0.0, 0.004, 0.005, -0.005, 1.005, 2.675, -12.0, 70.0),
    *(100.0, 100.004, 500.0, 500.001, 99_999_999.99, 99_999_999.995, -1e12),
]
_FLAGS = [None, "", " ", "Y", "y", "Yes", "É", "N "]
# In some time zones, DST skips an hour on the first of these nights and repeats one on the second.
_TIMES = [
    datetime(2024, 3, 10, 1, 59, 59),
    datetime(2024, 11, 3, 0, 59, 59, 999_999),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 5, 59, 59),
    datetime(2024, 12, 31, 23),
    datetime(2025, 3, 10, 6),
    datetime(2025, 7, 1),
    datetime(2026, 2, 3, 12),
    datetime(1969, 12, 31, 23, 59, 30),
]
_DURATIONS = [
    timedelta(seconds=n)
    for n in (0, 0, 0.5, 1, 2, 59, 600, 3600, 14_580, 86_400, 300_000)
]
_YEARS = ["2024", "2024", "2024", "2025", None, "24"]
_MONTHS = ["01", "01", "01", "03", "11", "7", "13", "01 ", None]
_STATUSES = ["SUCCESS", "FAILED", "FAILED", "RUNNING", "success", None]
_ERRORS = [
    None,
    "",
    "  ",
    "NA",
    " Timed out after 30 s\nat 12",
    "TIMED OUT AFTER 7 S ",
    "Échec\t",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write every raw table as a folder of three part files."""
    rng = random.Random(seed)
    trips = _make_trips(rng, 900)
    tables = {
        "trip_records": trips,
        "trip_reissues": _make_reissues(rng, trips),
        "trip_records_old": _make_legacy_trips(rng),
        "zone_lookup": _make_zones(),
        "run_log": _make_run_log(rng),
        "run_calls": _make_run_calls(rng),
        "backfill_requests": _make_backfill_requests(rng),
        "lake_files": _make_lake_files(),
    }
    for name, rows in tables.items():
        for part in range(3):
            write(
                folder / f"{name}.parquet/{part}.parquet",
                rows[part::3],
                ALL_SCHEMAS[name],
            )


def write_empty_tables(folder: Path) -> None:
    for name, schema in ALL_SCHEMAS.items():
        write(folder / f"{name}.parquet", [], schema)


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_TIMES) + rng.choice(_DURATIONS)


def _make_trips(rng: random.Random, count: int) -> list[dict]:
    choices = {
        **dict.fromkeys(
            ["vendorid", "passenger_count", "ratecodeid", "payment_type"], _CODES
        ),
        **dict.fromkeys(["pulocationid", "dolocationid"], _LOCATION_IDS),
        **dict.fromkeys(["trip_distance", *AMOUNTS], _NUMBERS),
        **dict.fromkeys([schemas.PICKUP, schemas.DROPOFF], [None, None, *_TIMES[2:5]]),
        "store_and_fwd_flag": _FLAGS,
    }
    rows = [
        make_trip(
            _random_timestamp(rng),
            rng.choice(_DURATIONS[1:]) / timedelta(minutes=1),
            source_file=rng.choice(_FILES),
            pulocationid=rng.randint(1, 9),
            dolocationid=rng.randint(1, 9),
        )
        | {
            name: rng.choice(edge_values)
            for name, edge_values in choices.items()
            if rng.random() < 0.15
        }
        for _ in range(count)
    ]
    reversals = [
        row | {"fare_amount": -12.0} for row in rng.choices(rows, k=count // 10)
    ]
    misfiled = [
        row | {"source_file": rng.choice(_FILES)} for row in rng.choices(rows, k=30)
    ]
    duplicates = rng.choices(rows + reversals, k=count // 5)
    # These rows are duplicates, although their zeros and NaNs have different sign bits.
    float_duplicates = [
        make_trip(extra=0.0, mta_tax=nan),
        make_trip(extra=-0.0, mta_tax=-nan),
    ]
    return [
        *rows,
        *reversals,
        *misfiled,
        *duplicates,
        *float_duplicates,
        *[make_trip()] * (count // 2),
    ]


def _make_reissues(rng: random.Random, trips: list[dict]) -> list[dict]:
    files = [*_FILES[:2], _FILES[5], _FILES[-1], file_of("2026-03")]
    existing_rows = [row for row in trips if row["source_file"] in files]
    new_rows = [
        row | {"source_file": rng.choice(files)} for row in _make_trips(rng, 60)
    ]
    return [
        row | {"published_at": published_at}
        for published_at in (datetime(2026, 3, 8, 2, 30), datetime(2025, 1, 1))
        for row in existing_rows + new_rows
        if rng.random() < 0.7
    ]


def _make_legacy_trips(rng: random.Random) -> list[dict]:
    float_values = [None, nan, inf, 1.0, 1.5, -0.5, 2.0**63, -(2.0**63), 1e30]
    return [
        row
        | {
            "vendorid": rng.choice([None, 1, 2]),
            "passenger_count": rng.choice(float_values),
            "ratecodeid": rng.choice(float_values),
            "source_file": rng.choice(
                [file_of("2023-12"), file_of("2024-01"), "archive"]
            ),
        }
        for row in _make_trips(rng, 100)
    ]


def _make_zones() -> list[dict]:
    edge_cases = [
        (5, "North", 'The "Old" Field, Gate \\ 2 ', "Airports"),
        (6, None, None, "Airports"),
        (7, "Unknown", "N/A", None),
        (8, " Île", "", "airports"),
        (9, "North", "Two\nlines", "NULL"),
        (10, "#North", "Zone 1", "\\N"),
        (-3, "South", "Three\r\nlines\r", '"'),
        (32_768, "Far", "Beyond a small integer", "Airports"),
    ]
    return [
        *make_zone_rows(4),
        *(dict(zip(schemas.ZONE_LOOKUP.names, row, strict=True)) for row in edge_cases),
    ]


def _make_run(rng: random.Random) -> dict:
    month = rng.choice(_MONTHS)
    return {
        "pipeline_name": rng.choice(["daily", "Daily", None]),
        "run_id": rng.choice(
            ["hot", f"run-{rng.randrange(200)}", f"run-{rng.randrange(400)}"]
        ),
        "p_year": rng.choice(_YEARS),
        "p_month": month,
        "p_day": rng.choice(["01", "02", "2", None]),
        "status": rng.choice(_STATUSES[1:] if month in ("03", "7") else _STATUSES),
        "files_written": rng.choice([None, 0, 1]),
        "bytes_written": rng.choice([None, 0, 500, 2**40]),
        "error_message": rng.choice(_ERRORS),
    }


def _make_run_log(rng: random.Random) -> list[dict]:
    def make_log_entry(log_id: int) -> dict:
        start = _random_timestamp(rng)
        end = start + rng.choice([1, 1, 1, -1]) * rng.choice(_DURATIONS)
        null_fields = {
            key: None
            for key in ("run_id", "start_time", "end_time")
            if rng.random() < 0.1
        }
        return (
            _make_run(rng)
            | {"log_id": log_id, "start_time": start, "end_time": end}
            | null_fields
        )

    return [make_log_entry(log_id) for log_id in rng.sample(range(-5, 2_000), 600)]


def _make_run_calls(rng: random.Random) -> list[dict]:
    call_types = ["START", "START", "END", "END", "END", "end"]
    calls = [
        _make_run(rng)
        | {
            "call_id": call_id,
            "call_type": rng.choice(call_types),
            "called_at": _random_timestamp(rng),
        }
        for call_id in rng.sample(range(2_000), 500)
    ]
    return calls + rng.choices(calls, k=100)


def _make_backfill_requests(rng: random.Random) -> list[dict]:
    def make_month_list() -> list[dict | None]:
        months = (
            {"year": rng.choice(_YEARS), "month": rng.choice(_MONTHS)}
            for _ in range(12)
        )
        return [None, *months]

    month_lists = [None, [], *(make_month_list() for _ in range(12))]
    return [
        {"request_id": n, "requested_at": _random_timestamp(rng), "p_months": months}
        for n, months in enumerate(month_lists)
    ]


def _make_lake_files() -> list[dict]:
    paths = [
        "bronze/trips/year=2024/month=01/a.parquet",
        "bronze/trips/year=2024/month=01/deeper/b.parquet",
        "bronze/trips/year=2024/month=03/a.parquet",
        "bronze/trips/year=2024/month=11/a.parquet",
        "bronze/trips/year=2024/month=11/a.PARQUET",
        "bronze/trips/year=2024/month=13/a.parquet",
        "bronze/trips/year=2024/month=7/a.parquet",
        "bronze/trips/year=2025/month=01/_SUCCESS",
        "bronze/trips/year=2025/month=11/a.parquet",
        "old/bronze/trips/year=2025/month=01/a.parquet",
    ]
    return [
        {"file_path": path, "size_bytes": 500, "modified_at": _TIMES[0]}
        for path in paths
    ]
