"""Star-schema joins between trips and their dimensions."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from farehouse.errors import require
from farehouse.functions.aggregates import fraction_of_total, sum_columns
from farehouse.functions.quoting import alias_expressions
from farehouse.operators.columns import value_counts
from farehouse.operators.dimensions import (
    STATIC_DIMENSIONS,
    LOCATION,
    StaticDimension,
    Dimensions,
    zone_ids,
)
from farehouse.operators.frames import union_all

TRIP_ENDS = ("pickup", "dropoff")
ROUTE_KEYS = [f"{end}_location_id" for end in TRIP_ENDS]


class DimensionLink(NamedTuple):
    """A trip foreign ``key`` referencing ``member_key`` of a dimension that supplies ``labels``."""

    key: str
    dimension: str
    member_key: str
    labels: dict[str, str]

    @property
    def columns_sql(self) -> list[str]:
        """SQL expressions that alias the dimension's key and labels to their trip column names."""
        return alias_expressions(
            {self.key: f"try_cast({self.member_key} AS SMALLINT)", **self.labels}
        )


def _build_zone_link(end: str) -> DimensionLink:
    labels = {f"{end}_zone": "zone_name", f"{end}_borough": "borough"}
    return DimensionLink(f"{end}_location_id", LOCATION, "location_id", labels)


DIMENSION_LINKS = (
    *(
        DimensionLink(dim.key, dim.name, dim.key, {dim.label: dim.label})
        for dim in STATIC_DIMENSIONS
    ),
    *map(_build_zone_link, TRIP_ENDS),
)
FOREIGN_KEYS = [link.key for link in DIMENSION_LINKS]

LABELLED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_mins",
    "trip_distance_miles",
    "fare_amount",
    "tip_amount",
    "total_amount",
    *(label for link in DIMENSION_LINKS for label in link.labels),
)

FACT_COLUMNS = (
    "pickup_date",
    "pickup_datetime",
    *FOREIGN_KEYS,
    "passenger_count",
    "is_passenger_known",
    "trip_duration_mins",
    "trip_distance_miles",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def with_labels(
    df: DataFrame,
    dimensions: Dimensions,
    links: Iterable[DimensionLink] = DIMENSION_LINKS,
) -> DataFrame:
    """Add the labels of ``links``. A null or unmatched key gives null labels, not Unknown.

    Only members whose key fits a ``smallint`` can match, so at most 65,536 are broadcast.
    """
    for link in links:
        members = dimensions[link.dimension].selectExpr(*link.columns_sql)
        df = df.join(
            broadcast(members.filter(f"{link.key} IS NOT NULL")), link.key, "left"
        )
    return df


def with_zone_labels(
    df: DataFrame, zones: DataFrame, trip_ends: Iterable[str] = TRIP_ENDS
) -> DataFrame:
    """Add ``<end>_zone`` and ``<end>_borough`` for the given ends of a trip."""
    return with_labels(df, {LOCATION: zones}, map(_build_zone_link, trip_ends))


def with_code_labels(df: DataFrame, dim: StaticDimension) -> DataFrame:
    """Add the label and the short code from a static dimension."""
    return df.join(dim.frame(df.sparkSession), dim.key, "left")


def denormalize_trips(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the times, distance and amounts of silver trips, with all their dimension labels."""
    return with_labels(trips, dimensions).select(*LABELLED_COLUMNS)


def check_join_cardinality(trips: DataFrame, dimensions: Dimensions) -> None:
    """Fail if the dimension joins change the trip count, as a duplicate dimension key would.

    Trips with the same foreign keys join identically, so both counts come from one aggregation.
    """
    key_counts = trips.groupBy(*FOREIGN_KEYS).count()
    count_before, count_after = (
        union_all(
            [
                key_counts,
                with_labels(key_counts, dimensions).selectExpr("count AS labelled"),
            ]
        )
        .agg(*sum_columns("count", "labelled"))
        .first()
    )
    require(
        count_before == count_after,
        f"labelling turned {count_before} trips into {count_after}",
    )


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows whose pickup and dropoff locations both exist in ``zones``."""
    for key in ROUTE_KEYS:
        df = df.join(zone_ids(zones, key), key, "left_semi")
    return df


def resolve_dimension_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Resolve every foreign key against its dimension.

    Null and unmatched codes map to the static dimension's Unknown member. Zones have no such
    member, so unmatched location ids become null.
    """
    for key in ROUTE_KEYS:
        joined = trips.join(
            zone_ids(zones, "known_id"), expr(f"{key} = known_id"), "left"
        )
        trips = joined.withColumn(key, col("known_id")).drop("known_id")
    return trips.withColumns(
        {dim.key: expr(_resolve_key_sql(dim)) for dim in STATIC_DIMENSIONS}
    )


def _resolve_key_sql(dim: StaticDimension) -> str:
    valid_ids = ", ".join(f"{member_id}S" for member_id in dim.ids)
    return f"IF({dim.key} IN ({valid_ids}), {dim.key}, {dim.unknown_id}S)"


def find_unmatched_keys(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each ``key_column`` and ``key_value`` missing from its dimension, including nulls."""
    dimension_keys = union_all(
        dimensions[link.dimension].selectExpr(
            f"'{link.key}' AS key_column", f"{link.member_key} AS key_value"
        )
        for link in DIMENSION_LINKS
    )
    return (
        value_counts(trips, FOREIGN_KEYS)
        .toDF("key_column", "key_value", "trip_count")
        .withColumn("trip_share", fraction_of_total("trip_count", "key_column"))
        .join(dimension_keys, ["key_column", "key_value"], "left_anti")
    )
