"""Predict load durations from run history."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms of a power law in row count, connection count and chunk size.
_BASE_TERMS = [
    "1D",
    "log1p(rows_read)",
    "ln(cores)",
    "IF(chunked, 1D, 0D)",
    "IF(chunked, ln(chunk_keys), 0D)",
]
# Startup time dominates small loads, so interaction terms let each effect scale with load size.
_TERMS = _BASE_TERMS + [f"log1p(rows_read) * {term}" for term in _BASE_TERMS[1:]]
_MIN_RUNS_PER_TERM = 5
_LOG_SECONDS_LIMIT = 50
# How far the `curved` fit may extrapolate beyond the training range, on the log scale of the terms.
_EXTRAPOLATION_MARGIN = 0.5


def get_run_durations(load_runs_df: DataFrame) -> DataFrame:
    """Return successful runs with valid metrics, adding each run's duration as `actual_seconds`."""
    is_valid = "outcome = 'ok' AND ended_at > started_at AND rows_read >= 0 AND cores >= 1 AND chunk_keys >= 1"
    duration_expr = (
        "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS actual_seconds"
    )
    return load_runs_df.where(is_valid).selectExpr("*", duration_expr)


def predict_durations(training_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Fit a model on `training_df` and return actual and predicted durations for `runs_df`.

    Both inputs come from `get_run_durations`. The result is empty if there is no training data.
    """
    model = DurationModel.fit(training_df)
    if model is None:
        return runs_df.where("false").selectExpr(
            "run_id", "actual_seconds", "DOUBLE(NULL) AS predicted_seconds"
        )
    return runs_df.select(
        "run_id", "actual_seconds", model.predicted_seconds().alias("predicted_seconds")
    )


@dataclass(frozen=True)
class DurationModel:
    """Two least-squares fits of the logarithm of a load's duration.

    The `curved` fit is more accurate within the training feature ranges, stored in `spans`.
    It extrapolates poorly, so predictions outside those ranges fall back to `power_law`.
    """

    power_law: tuple[float, ...]
    curved: tuple[float, ...]
    spans: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, runs_df: DataFrame) -> DurationModel | None:
        """Train on the output of `get_run_durations`; return None if it is empty.

        One aggregation builds the normal equations, whose size is independent of the run count. The
        interaction terms are kept only if they lower the Bayesian information criterion (BIC).
        """
        terms = [*_TERMS, "ln(actual_seconds)"]
        upper_indices = np.triu_indices(len(terms))
        design_df = runs_df.selectExpr(
            *[f"{term} AS x{index}" for index, term in enumerate(terms)]
        )
        products_sql = ", ".join(
            f"sum(x{row} * x{column})" for row, column in zip(*upper_indices)
        )
        bounds_sql = ", ".join(
            f"array(min(x{index}), max(x{index}))" for index in range(len(_BASE_TERMS))
        )
        n_runs, sums, bounds = design_df.selectExpr(
            "count(*)", f"array({products_sql})", f"array({bounds_sql})"
        ).first()
        if not n_runs:
            return None
        moments = np.zeros((len(terms), len(terms)))
        moments[upper_indices] = moments.T[upper_indices] = sums

        fits = [_fit_least_squares(moments, len(_BASE_TERMS))]
        if n_runs >= _MIN_RUNS_PER_TERM * len(_TERMS):
            fits.append(_fit_least_squares(moments, len(_TERMS)))
        return cls(fits[0].weights, min(fits).weights, tuple(map(tuple, bounds)))

    def predicted_seconds(self) -> Column:
        """Predict the duration from the `rows_read`, `cores`, `chunked` and `chunk_keys` columns."""
        in_training_range = " AND ".join(
            f"{term} BETWEEN {lo - _EXTRAPOLATION_MARGIN!r}D AND {hi + _EXTRAPOLATION_MARGIN!r}D"
            for term, (lo, hi) in zip(_BASE_TERMS, self.spans)
        )
        log_seconds = f"IF({in_training_range}, {_weighted_sum_expr(self.curved)}, {_weighted_sum_expr(self.power_law)})"
        return F.expr(
            f"exp(greatest(-{_LOG_SECONDS_LIMIT}, least({_LOG_SECONDS_LIMIT}, {log_seconds})))"
        )


class _RegressionFit(NamedTuple):
    information_criterion: float
    weights: tuple[float, ...]


def _fit_least_squares(moments: np.ndarray, n_terms: int) -> _RegressionFit:
    """Fit the first `n_terms` from the Gram matrix of all terms, with log duration as its last row and column."""
    n_runs = moments[0, 0]
    weights = np.linalg.lstsq(
        moments[:n_terms, :n_terms], moments[:n_terms, -1], rcond=1e-12
    )[0]
    squared_error = max(
        moments[-1, -1] - weights @ moments[:n_terms, -1], 1e-9 * n_runs
    )
    return _RegressionFit(
        n_runs * np.log(squared_error / n_runs) + n_terms * np.log(n_runs),
        tuple(weights.tolist()),
    )


def _weighted_sum_expr(weights: tuple[float, ...]) -> str:
    return " + ".join(
        f"({weight!r}D) * {term}" for weight, term in zip(weights, _TERMS)
    )
