"""Linear and logistic models that are trained in one pass and applied as a column expression.

Trips are grouped into cells by a few fixed-cardinality factors, and each cell is aggregated to a
row count and column means. The number of cells is therefore bounded up front, and solver
iterations never rescan the trips.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from farehouse.functions.aggregates import row_count

log = logging.getLogger(__name__)

MAX_CELLS = 500_000

_CONVERGENCE_TOLERANCE = 1e-4
# L2 penalty that shrinks the weights of rare levels toward zero, so the shared terms dominate.
_RIDGE = 1.0
_SHARED_RIDGE = 1e-3
_MIN_RESIDUAL = 0.1


class Factor(NamedTuple):
    """A categorical column encoded as integers from 0 to ``levels`` - 1."""

    column: str
    levels: int


class Term(NamedTuple):
    """A coefficient for column ``value`` (an intercept if None); one per level of ``by`` if set."""

    value: str | None = None
    by: Factor | None = None


# Maps targets and current predictions to the next least-squares step's sample weights and targets.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def squared_loss(
    target: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.ones_like(predicted), target


def absolute_loss(
    target: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """L1 loss. Estimates the median, which is robust to outliers from faulty meters."""
    return 1 / np.maximum(np.abs(target - predicted), _MIN_RESIDUAL), target


def logistic_loss(
    target: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Log loss for binary (0/1) targets. Predictions are log-odds."""
    probability = np.clip((1 + np.tanh(predicted / 2)) / 2, 1e-6, 1 - 1e-6)
    variance = probability * (1 - probability)
    return variance, predicted + (target - probability) / variance


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts ``target`` as the sum of ``terms``. Input columns must be non-null.

    ``bands`` are extra grouping factors that only refine the cells, so trips with very different
    values are not averaged together. Logs a warning if the fit does not converge in ``max_steps``.
    """

    target: str
    terms: Sequence[Term]
    bands: Sequence[Factor]
    loss: Loss
    max_steps: int = 200

    def __post_init__(self) -> None:
        if prod(factor.levels for factor in self._factors) > MAX_CELLS:
            raise ValueError(f"the factors allow more than {MAX_CELLS} cells")

    @property
    def _factors(self) -> list[Factor]:
        return sorted({*self.bands, *(term.by for term in self.terms if term.by)})

    def fit(self, df: DataFrame) -> str:
        """Fit on ``df`` and return the prediction as SQL, which is null if ``df`` is empty."""
        group_keys = [factor.column for factor in self._factors]
        value_cols = {self.target, *(term.value for term in self.terms if term.value)}
        means = (avg(name).alias(name) for name in sorted(value_cols))
        cells = (
            df.groupBy(*group_keys).agg(row_count("size"), *means).toArrow().to_pandas()
        )
        if cells.empty:
            return "double(NULL)"
        weights = self._solve(cells.sort_values(group_keys))
        return " + ".join(map(_term_sql, self.terms, weights))

    def _solve(self, cells: pd.DataFrame) -> list[np.ndarray]:
        """Fit each term's weights by iteratively reweighted least squares with a ridge penalty."""
        blocks = [_design_matrix(term, cells) for term in self.terms]
        design = np.hstack(blocks)
        widths = [block.shape[1] for block in blocks]
        penalties = [_RIDGE if term.by else _SHARED_RIDGE for term in self.terms]
        ridge = np.diag(np.repeat(penalties, widths))

        weights = np.zeros(sum(widths))
        for _ in range(self.max_steps):
            sample_weights, response = self.loss(
                cells[self.target].to_numpy(), design @ weights
            )
            weighted = design.T * (sample_weights * cells["size"].to_numpy())
            prev_weights = weights
            weights = np.linalg.solve(weighted @ design + ridge, weighted @ response)
            delta = np.average(
                np.abs(design @ (weights - prev_weights)), weights=cells["size"]
            )
            if delta < _CONVERGENCE_TOLERANCE:
                break
        else:
            log.warning(
                "the fit of %s has not settled after %d steps; the last moved predictions by %.2g",
                self.target,
                self.max_steps,
                delta,
            )
        return np.split(weights, np.cumsum(widths)[:-1])


def _design_matrix(term: Term, cells: pd.DataFrame) -> np.ndarray:
    one_hot = (
        np.eye(term.by.levels)[cells[term.by.column]]
        if term.by
        else np.ones((len(cells), 1))
    )
    return one_hot * cells[[term.value]].to_numpy() if term.value else one_hot


def _term_sql(term: Term, weights: np.ndarray) -> str:
    literals = ", ".join(f"{weight:.17e}D" for weight in weights)
    weight = f"array({literals})[{term.by.column}]" if term.by else literals
    return f"{weight} * {term.value}" if term.value else weight
