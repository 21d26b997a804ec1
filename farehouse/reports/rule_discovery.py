"""Propose cleaning rules for manual review, based on a profile of the raw trips.

Proposals convert to regular :class:`~farehouse.operators.rules.Rule` objects, so those that flag
trips can be applied to the silver layer unchanged.
"""

from collections.abc import Iterator
from datetime import datetime
from math import floor, log10
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from farehouse.functions.times import timestamp_sql
from farehouse.operators.filing import list_file_months
from farehouse.operators.frames import create_local_df
from farehouse.operators.rules import INVALID, OUTLIER, REPLACE, RULES, Rule
from farehouse.operators.sketches import estimate_quantiles
from farehouse.reports.profiling import MEASURES
from farehouse.reports.quality import rule_counts
from farehouse.schemas import DROPOFF, PICKUP

# Propose a default value above this null rate; rarer nulls are treated as incidental.
NULL_RATE_THRESHOLD = 0.01
# An outlier is at least this many times the 99th percentile.
OUTLIER_FACTOR = 5

_QUANTILE_RANKS = (0.1, 0.25, 0.75, 0.99)


class RuleProposal(NamedTuple):
    """A candidate rule with human-readable supporting ``evidence``."""

    name: str
    effect: str
    column: str
    operator: str
    bound: str
    evidence: str

    def as_rule(self, number: int) -> Rule:
        return Rule(number, *self[:-1])


def propose_rules(raw_df: DataFrame) -> list[RuleProposal]:
    """Propose defaults, validity rules and outlier thresholds from the data distribution."""
    row_count = raw_df.count()
    profiles = sorted(estimate_quantiles(raw_df, MEASURES, _QUANTILE_RANKS).collect())
    measure_proposals = (
        proposal
        for row in profiles
        for proposal in _propose_measure_rules(row, row_count)
    )
    return [*measure_proposals, *_propose_timestamp_rules(raw_df)]


def evaluate_rule_proposals(raw_df: DataFrame) -> DataFrame:
    """Return proposals that match any rows, with hit counts and whether silver already has them."""
    proposals = propose_rules(raw_df)
    rules = [proposal.as_rule(number) for number, proposal in enumerate(proposals)]
    proposals_df = create_local_df(
        raw_df.sparkSession,
        (
            (
                rule.number,
                rule.name,
                rule.column,
                rule.test,
                proposal.evidence,
                _is_existing_rule(rule),
            )
            for rule, proposal in zip(rules, proposals, strict=True)
        ),
        "rule_no int, rule_name string, column_name string, condition string, evidence string, "
        "in_force boolean",
    )
    return (
        proposals_df.join(rule_counts(raw_df, rules, by=[]), "rule_no")
        .filter("hit_count > 0")
        .withColumn("hit_share", expr("hit_count / total_rows"))
        .drop("rule_no", "total_rows")
    )


def _is_existing_rule(rule: Rule) -> bool:
    return any(
        (rule.effect, rule.test) == (existing.effect, existing.test)
        for existing in RULES
    )


def _propose_measure_rules(profile: Row, row_count: int) -> Iterator[RuleProposal]:
    column = profile.column_name
    missing_count = row_count - profile.value_count
    if missing_count > NULL_RATE_THRESHOLD * row_count:
        evidence = f"no value in {missing_count / row_count:.1%} of rows; use 0"
        yield RuleProposal(f"unknown_{column}", REPLACE, column, "IS", "NULL", evidence)
    if not profile.value_count:
        return

    p10, p25, p75, p99 = profile.estimates
    if 0 < p10 and p25 < p75:
        evidence = "varies from trip to trip, and is positive in over 90% of them"
        yield RuleProposal(f"bad_{column}", INVALID, column, "<=", "0", evidence)
    elif p10 >= 0:
        evidence = "is often zero or fixed, and negative in under 10% of trips; use 0"
        yield RuleProposal(f"negative_{column}", REPLACE, column, "<", "0", evidence)
    if p99 > 0:
        threshold = _round_up_to_nice_number(OUTLIER_FACTOR * p99)
        evidence = f"over {OUTLIER_FACTOR} times the 99th percentile"
        yield RuleProposal(
            f"high_{column}", OUTLIER, column, ">", f"{threshold:g}", evidence
        )


def _propose_timestamp_rules(raw_df: DataFrame) -> Iterator[RuleProposal]:
    yield RuleProposal(
        "bad_times", INVALID, DROPOFF, "<=", PICKUP, "a trip ends after it starts"
    )
    months = list_file_months(raw_df)
    if not months:
        return
    first, last = months[0], months[-1]
    start = timestamp_sql(datetime(max(int(first.year), 1), 1, 1))
    end = f"make_date({last.year}, {last.month}, 1) + INTERVAL 2 MONTHS"
    yield RuleProposal(
        "early_pickup", INVALID, PICKUP, "<", start, f"the first file is {first}"
    )
    yield RuleProposal(
        "future_pickup", INVALID, PICKUP, ">=", end, f"the last file is {last}"
    )


def _round_up_to_nice_number(value: float) -> float:
    """Round ``value`` up to the nearest number in the 1-2-5 series (..., 10, 20, 50, 100, ...)."""
    magnitude = 10.0 ** floor(log10(value))
    return next(step * magnitude for step in (1, 2, 5, 10) if step * magnitude >= value)
