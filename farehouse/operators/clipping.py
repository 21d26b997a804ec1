"""Sigma clipping: iteratively remove values far from the mean until convergence.

The retained values always form a range, so the input is scanned once to build a histogram and each
iteration only computes the moments of a narrower range. Clipping uses exact integer arithmetic.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf, isqrt, sqrt
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.operators.columns import value_counts
from farehouse.operators.frames import materialize


class Moments(NamedTuple):
    """The count, sum and sum of squares of a set of values."""

    size: int
    total: int
    squares: int

    @property
    def mean(self) -> float:
        return self.total / self.size

    @property
    def stddev(self) -> float:
        """The population standard deviation."""
        return sqrt(self._scaled_variance) / self.size

    def within(self, sigmas: int) -> tuple[int, int]:
        """Return the inclusive integer bounds within ``sigmas`` standard deviations of the mean."""
        margin = isqrt(sigmas**2 * self._scaled_variance)
        return -((margin - self.total) // self.size), (self.total + margin) // self.size

    @property
    def _scaled_variance(self) -> int:
        return self.size * self.squares - self.total**2


class ClipResult(NamedTuple):
    """A clipped column's iteration count, moments of retained values and dropped value count."""

    steps: int
    kept: Moments
    dropped: int


def clip_columns(
    df: DataFrame, columns: Sequence[str], sigmas: int
) -> dict[str, ClipResult]:
    """Sigma-clip each integer column independently, omitting columns with no non-null values.

    Each iteration runs one small aggregation over the histogram for all unconverged columns.
    """
    histogram = materialize(
        value_counts(df, columns).filter("value IS NOT NULL"), "histogram"
    )
    bounds = dict.fromkeys(columns, (-inf, inf))
    initial = _compute_moments(histogram, bounds)
    results = {
        name: ClipResult(0, initial[name], 0) for name in columns if name in initial
    }
    active_cols = list(results)
    while active_cols:
        for name in active_cols:
            (low, high), (new_low, new_high) = bounds[name], results[name].kept.within(
                sigmas
            )
            bounds[name] = max(low, new_low), min(high, new_high)
        moments = _compute_moments(
            histogram, {name: bounds[name] for name in active_cols}
        )
        active_cols = [
            name for name in active_cols if moments[name] != results[name].kept
        ]
        for name in active_cols:
            dropped_count = initial[name].size - moments[name].size
            results[name] = ClipResult(
                results[name].steps + 1, moments[name], dropped_count
            )
    return results


def _compute_moments(
    histogram: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> dict[str, Moments]:
    count = col("count").cast("decimal(38,0)")
    value = col("value")
    in_bounds = (
        (col("column_name") == name) & value.between(*bounds[name]) for name in bounds
    )
    totals_df = (
        histogram.filter(reduce(or_, in_bounds))
        .groupBy("column_name")
        .agg(F.sum(count), F.sum(count * value), F.sum(count * value * value))
    )
    return {name: Moments(*map(int, sums)) for name, *sums in totals_df.collect()}
