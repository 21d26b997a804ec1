"""Declarative data cleaning rules.

Profiling counts rule matches, silver turns them into flags and gold filters by them, so the three
cannot drift apart. Every rule is evaluated on raw values. A comparison with null is treated as
false, and NaN is greater than every number.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from farehouse.functions.months import FILE_YEAR_SQL
from farehouse.functions.times import timestamp_sql
from farehouse.schemas import DROPOFF, PICKUP, TRIP, TRIP_COLUMNS

REPLACE = "replace"
INVALID = "invalid"
OUTLIER = "outlier"

YEAR_RULES = ("fixed", "file")

# The raw column whose metadata stores the table's rule configuration.
_RULES_METADATA_COLUMN = "trip_distance"


@dataclass(frozen=True)
class Rule:
    """A cleaning rule whose ``effect`` applies to rows where ``column operator bound`` is true."""

    number: int
    name: str
    effect: str
    column: str
    operator: str
    bound: str

    @property
    def test(self) -> str:
        return f"{self.column} {self.operator} {self.bound}"


def build_cleaning_rules(
    first_year: int = 2024, max_miles: float = 100, max_fare: float = 500
) -> tuple[Rule, ...]:
    """Build the eleven rules for the given thresholds, in the order that audits report them."""
    return (
        Rule(1, "unknown_passengers", REPLACE, "passenger_count", "IS", "NULL"),
        Rule(2, "unknown_airport_fee", REPLACE, "airport_fee", "IS", "NULL"),
        Rule(3, "negative_tip", REPLACE, "tip_amount", "<", "0"),
        Rule(4, "bad_distance", INVALID, "trip_distance", "<=", "0"),
        Rule(6, "bad_fare", INVALID, "fare_amount", "<=", "0"),
        Rule(10, "bad_total", INVALID, "total_amount", "<=", "0"),
        Rule(9, "bad_times", INVALID, DROPOFF, "<=", PICKUP),
        Rule(
            11,
            "early_pickup",
            INVALID,
            PICKUP,
            "<",
            timestamp_sql(datetime(first_year, 1, 1)),
        ),
        Rule(5, "long_distance", OUTLIER, "trip_distance", ">", f"{max_miles}"),
        Rule(7, "high_fare", OUTLIER, "fare_amount", ">", f"{max_fare}"),
        Rule(8, "negative_fare", OUTLIER, "fare_amount", "<", "0"),
    )


def _with_file_year_rule(rules: Sequence[Rule], file_year_sql: str) -> tuple[Rule, ...]:
    file_year_rule = Rule(
        11, "other_year", INVALID, f"year({PICKUP})", "<>", file_year_sql
    )
    return tuple(
        file_year_rule if rule.name == "early_pickup" else rule for rule in rules
    )


RULES = build_cleaning_rules()
RULES_BY_NAME = {rule.name: rule for rule in RULES}

# The same rules, but the pickup year must match the file's year. Requires a ``file_year`` column.
FILE_YEAR_RULES = _with_file_year_rule(RULES, "int(file_year)")


@dataclass(frozen=True)
class Limits:
    """Per-lake configuration of the cleaning rules.

    With ``year_rule`` set to 'fixed', pickups before 2024 are invalid. With 'file', pickups outside
    the year of their source file are invalid.
    """

    max_distance: float = 100
    max_fare: float = 500
    year_rule: str = "fixed"

    def __post_init__(self) -> None:
        has_valid_limits = all(
            0 < limit < float("inf") for limit in (self.max_distance, self.max_fare)
        )
        if not has_valid_limits or self.year_rule not in YEAR_RULES:
            raise ValueError(
                f"{self} needs finite limits above 0 and a year rule in {YEAR_RULES}"
            )

    @property
    def rules(self) -> tuple[Rule, ...]:
        rules = build_cleaning_rules(
            max_miles=self.max_distance, max_fare=self.max_fare
        )
        return (
            _with_file_year_rule(rules, FILE_YEAR_SQL)
            if self.year_rule == "file"
            else rules
        )

    def govern(self, raw: DataFrame) -> DataFrame:
        """Attach this config to ``raw`` as metadata so downstream reports and tables apply it."""
        return raw.withMetadata(_RULES_METADATA_COLUMN, {"limits": asdict(self)})


def resolve_rules(
    raw: DataFrame, rules: Sequence[Rule] | None = None
) -> Sequence[Rule]:
    """Return ``rules`` if given, else those configured in ``raw``'s metadata, else the defaults."""
    if rules is not None:
        return rules
    metadata = (
        raw.schema[_RULES_METADATA_COLUMN].metadata
        if _RULES_METADATA_COLUMN in raw.columns
        else {}
    )
    return Limits(**metadata.get("limits", {})).rules


def filter_by_effect(rules: Sequence[Rule], *effects: str) -> list[Rule]:
    return [rule for rule in rules if rule.effect in effects]


def meets_any_sql(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that is true if a row matches any rule, else false and never null."""
    return f"coalesce({' OR '.join(rule.test for rule in rules) or 'false'}, false)"


def meets_none_sql(rules: Sequence[Rule]) -> str:
    """Negate :func:`meets_any_sql`, as a conjunction that allows Parquet predicate pushdown."""
    upper_bounded_cols = {rule.column for rule in rules if rule.operator == ">"}

    def negate_rule_sql(rule: Rule) -> str:
        if rule.column not in TRIP_COLUMNS or rule.operator == "IS":
            return f"NOT coalesce({rule.test}, false)"
        conditions = [f"NOT ({rule.test})", f"{rule.column} IS NULL"]
        if rule.bound in TRIP_COLUMNS:
            conditions.append(f"{rule.bound} IS NULL")
        # Parquet statistics ignore NaN, so a predicate that NaN may pass must not be pushed down.
        if (
            TRIP[rule.column].dataType == DoubleType()
            and rule.column not in upper_bounded_cols
        ):
            conditions.append(f"isnan({rule.column})")
        return f"({' OR '.join(conditions)})"

    return " AND ".join(map(negate_rule_sql, rules)) or "true"
