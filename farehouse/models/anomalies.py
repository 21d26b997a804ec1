"""Anomaly scores for clean trips that pass every validation rule but are outliers among their peers.

Each check computes a robust z-score for one measure: its distance from the peer group's median on a
log scale, in robust standard deviations. Medians and quartiles are exact, and are not skewed by the
outliers being detected.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from farehouse.functions.predicates import finite_or_null_sql
from farehouse.functions.quoting import alias_expressions
from farehouse.operators.cleaning import filter_clean, to_silver
from farehouse.operators.frames import materialize
from farehouse.operators.quantiles import compute_exact_quantiles
from farehouse.operators.star import ROUTE_KEYS, with_zone_labels
from farehouse.schemas import DROPOFF, PICKUP

MIN_PEERS = 10
ALERT_SCORE = 6.0
MAX_BROADCAST_NORMS = 1_000_000

# Measures are binned in log steps of about 5%, and peers are grouped in bands of about 20%.
_STEPS_PER_LOG_UNIT = 20
_STEPS_PER_BAND = 4
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# A flat fare has zero spread, but a one-step deviation from it is not an anomaly.
_MIN_SPREAD = 2

_QUARTILES = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "high": Fraction(3, 4)}

# Computed from the raw columns, since 5% bins don't need amounts exact to the cent.
_MEASURES = {
    "distance": "trip_distance",
    "duration": f"bigint({DROPOFF} - {PICKUP}) / 60D",
    "fare": "fare_amount",
    "total": finite_or_null_sql("abs(total_amount - tip_amount - tolls_amount)"),
}


class AnomalyCheck(NamedTuple):
    """An outlier check on ``measure`` among trips grouped by the two integer ``peers`` expressions."""

    name: str
    measure: str
    peers: tuple[str, str]

    @property
    def peer_sql(self) -> str:
        return f"shiftleft(bigint({self.peers[0]}), 32) + ({self.peers[1]})"


_DISTANCE_BAND_SQL = f"distance DIV {_STEPS_PER_BAND}"
_RATE_CODE_SQL = "coalesce(rate_code_id, -1)"

CHECKS = (
    AnomalyCheck("distance_for_route", "distance", (ROUTE_KEYS[0], ROUTE_KEYS[1])),
    AnomalyCheck(
        "duration_for_distance",
        "duration",
        (_DISTANCE_BAND_SQL, "hour(pickup_datetime) DIV 6"),
    ),
    AnomalyCheck("fare_for_distance", "fare", (_DISTANCE_BAND_SQL, _RATE_CODE_SQL)),
    AnomalyCheck(
        "total_for_fare", "total", (f"fare DIV {_STEPS_PER_BAND}", _RATE_CODE_SQL)
    ),
)


def compute_peer_norms(trips: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Compute the median (``middle``) and ``spread`` per check and peer group in a single pass."""
    stack_args = ", ".join(
        f"{n}, {check.peer_sql}, {check.measure}" for n, check in enumerate(CHECKS)
    )
    unpivoted = trips.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_no, peer, value)"
    )
    spread_sql = f"greatest((high - low) / {_IQR_PER_SIGMA}D, {_MIN_SPREAD}D) AS spread"
    return (
        compute_exact_quantiles(unpivoted, ["check_no", "peer"], "value", _QUARTILES)
        .filter(col("value_count") >= min_peers)
        .selectExpr("check_no", "peer", "middle", spread_sql)
    )


def score_anomalies(
    raw: DataFrame, zones: DataFrame, threshold: float = ALERT_SCORE
) -> DataFrame:
    """Return each clean trip with its largest z-score as ``anomaly_score``.

    ``main_reason`` names the check that produced the score. A check is skipped if a value is null or
    the peer group is too small. If all checks are skipped, the score is 0 and ``main_reason`` is null.
    """
    bins = {
        name: f"floor({_STEPS_PER_LOG_UNIT} * ln(1D + {sql}))"
        for name, sql in _MEASURES.items()
    }
    binned = filter_clean(raw).selectExpr("*", *alias_expressions(bins))
    trips = to_silver(binned, keep=["source_file", *bins])
    peer_stats = materialize(compute_peer_norms(trips), "norms")
    # Prefer a broadcast join: peer groups are skewed, and the stats grow with zones rather than trips.
    can_broadcast = peer_stats.count() <= MAX_BROADCAST_NORMS

    for check_no, check in enumerate(CHECKS):
        check_stats = peer_stats.filter(col("check_no") == check_no)
        check_stats = broadcast(check_stats) if can_broadcast else check_stats
        trips = (
            trips.join(check_stats, expr(f"peer = {check.peer_sql}"), "left")
            .withColumn(check.name, expr(f"abs({check.measure} - middle) / spread"))
            .drop(*peer_stats.columns)
        )

    max_score_sql = f"greatest({', '.join(check.name for check in CHECKS)})"
    when_clauses = " ".join(
        f"WHEN {check.name} THEN '{check.name}'" for check in CHECKS
    )
    return with_zone_labels(trips, zones).selectExpr(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trip_distance_miles",
        "trip_duration_mins",
        "fare_amount",
        "total_amount",
        f"coalesce({max_score_sql}, 0D) AS anomaly_score",
        f"CASE {max_score_sql} {when_clauses} END AS main_reason",
        f"anomaly_score >= {threshold}D AS is_anomaly",
    )
