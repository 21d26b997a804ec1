"""Explicit schemas for all of the lake's input datasets."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The current schema of a monthly file. Column name casing varies across published files.
TRIP = schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
TRIP_COLUMNS = tuple(TRIP.names)
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

TRIP_RECORDS = schema(*TRIP, source_file=STRING)
TRIP_REISSUES = schema(*TRIP_RECORDS, published_at=TIMESTAMP_NTZ)

ZONE_LOOKUP = schema(
    locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)

RUN_LOG = schema(
    log_id=BIGINT,
    pipeline_name=STRING,
    run_id=STRING,
    p_year=STRING,
    p_month=STRING,
    p_day=STRING,
    status=STRING,
    files_written=BIGINT,
    bytes_written=BIGINT,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    error_message=STRING,
)

RUN_CALLS = schema(
    call_id=BIGINT,
    call_type=STRING,
    called_at=TIMESTAMP_NTZ,
    run_id=STRING,
    pipeline_name=STRING,
    p_year=STRING,
    p_month=STRING,
    p_day=STRING,
    status=STRING,
    files_written=BIGINT,
    bytes_written=BIGINT,
    error_message=STRING,
)

BACKFILL_REQUESTS = schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    p_months=ArrayType(schema(year=STRING, month=STRING)),
)

LAKE_FILES = schema(file_path=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP_NTZ)
