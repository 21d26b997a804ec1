"""The four dimensions of the star schema: three static lookup tables and the zones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from farehouse.functions.quoting import quote_string


@dataclass(frozen=True)
class StaticDimension:
    """A dimension with fixed members. ``key``, ``label`` and ``code`` are its column names."""

    name: str
    key: str
    label: str
    code: str
    members: tuple[tuple[int, str, str], ...]

    @property
    def ids(self) -> list[int]:
        return [member_id for member_id, _, _ in self.members]

    @property
    def unknown_id(self) -> int:
        """The default member id for null and unmatched codes in the fact table."""
        return next(
            member_id for member_id, label, _ in self.members if label == "Unknown"
        )

    @property
    def select_sql(self) -> str:
        rows = (
            f"({member_id}S, {quote_string(label)}, {quote_string(code)})"
            for member_id, label, code in self.members
        )
        columns = f"{self.key}, {self.label}, {self.code}"
        return f"SELECT * FROM VALUES {', '.join(rows)} AS members({columns})"

    def frame(self, spark: SparkSession) -> DataFrame:
        return broadcast(spark.sql(self.select_sql))


# Codes recorded by the meters. Each member is (id, label, short code).
VENDOR = StaticDimension(
    name="vendor",
    key="vendor_id",
    label="vendor_name",
    code="vendor_code",
    members=(
        (1, "Creative Mobile Technologies", "CMT"),
        (2, "VeriFone Inc", "VTS"),
        (3, "Unknown", "UNK"),
    ),
)
PAYMENT_TYPE = StaticDimension(
    name="payment_type",
    key="payment_type_id",
    label="payment_description",
    code="payment_code",
    members=(
        (1, "Credit Card", "CC"),
        (2, "Cash", "CASH"),
        (3, "No Charge", "NC"),
        (4, "Dispute", "DISP"),
        (5, "Unknown", "UNK"),
        (6, "Voided Trip", "VOID"),
    ),
)
RATE_CODE = StaticDimension(
    name="rate_code",
    key="rate_code_id",
    label="rate_description",
    code="rate_code",
    members=(
        (1, "Standard Rate", "STD"),
        (2, "JFK", "JFK"),
        (3, "Newark", "EWR"),
        (4, "Nassau/Westchester", "NAS"),
        (5, "Negotiated Fare", "NEG"),
        (6, "Group Ride", "GRP"),
        (99, "Unknown", "UNK"),
    ),
)
STATIC_DIMENSIONS = (VENDOR, PAYMENT_TYPE, RATE_CODE)

CARD_PAYMENT = 1
FLAT_RATE = 2
FLAT_FARE_CENTS = 7_000

LOCATION = "location"
IS_AIRPORT = "service_zone = 'Airports'"

EXPECTED_MEMBER_COUNTS = {dim.name: len(dim.members) for dim in STATIC_DIMENSIONS} | {
    LOCATION: 265
}

# Dimension DataFrames keyed by name.
Dimensions = dict[str, DataFrame]


def dim_location(zone_lookup: DataFrame) -> DataFrame:
    """Build the location dimension. It is file-backed, so Spark auto-broadcasts it if small."""
    return zone_lookup.select(
        col("locationid").alias("location_id"), "borough", "zone_name", "service_zone"
    )


def all_dimensions(zones: DataFrame) -> Dimensions:
    """Return the static dimensions together with ``zones``, the output of :func:`dim_location`."""
    return {dim.name: dim.frame(zones.sparkSession) for dim in STATIC_DIMENSIONS} | {
        LOCATION: zones
    }


def zone_ids(zones: DataFrame, name: str) -> DataFrame:
    """Broadcast the zone ids that fit in a ``smallint`` (at most 65,536) as column ``name``."""
    ids_df = zones.selectExpr(f"try_cast(location_id AS SMALLINT) AS {name}")
    return broadcast(ids_df.filter(f"{name} IS NOT NULL"))
