"""Test data builders. All trips, zones, runs and error messages here are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from farehouse import schemas
from farehouse.operators.dimensions import dim_location

_LEGACY_TYPES = {
    "vendorid": IntegerType(),
    "passenger_count": DoubleType(),
    "ratecodeid": DoubleType(),
}
LEGACY_TRIP_SCHEMA = StructType(
    [
        StructField(field.name, _LEGACY_TYPES.get(field.name, field.dataType))
        for field in schemas.TRIP_RECORDS
        if field.name != "airport_fee"
    ]
)


def make_trip(
    pickup_time: str | datetime | None = "2024-01-10 08:00",
    minutes: float = 10,
    **overrides,
) -> dict:
    """Build a valid raw trip from the January 2024 file, then apply ``overrides``."""
    pickup = (
        datetime.fromisoformat(pickup_time)
        if isinstance(pickup_time, str)
        else pickup_time
    )
    return {
        "vendorid": 2,
        schemas.PICKUP: pickup,
        schemas.DROPOFF: pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 19.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "source_file": file_of("2024-01"),
    } | overrides


def file_of(month: str) -> str:
    return f"tripdata_{month}.parquet"


def table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.TRIP_RECORDS
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def write(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.TRIP_RECORDS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)


def make_zone_rows(count: int) -> list[dict]:
    """Build zones 1 to ``count``, with odd IDs in the North borough and even IDs in the South."""
    return [
        {
            "locationid": n,
            "borough": "North" if n % 2 else "South",
            "zone_name": f"Zone {n}",
            "service_zone": "Core",
        }
        for n in range(1, count + 1)
    ]


def zones(spark: SparkSession, count: int = 4) -> DataFrame:
    return dim_location(frame(spark, make_zone_rows(count), schemas.ZONE_LOOKUP))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
