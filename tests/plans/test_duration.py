from __future__ import annotations

import math

import numpy as np
import pytest

from lakehaul.plans.duration import DurationModel
from lakehaul.queries.billing import read
from lakehaul.queries.runs import TRAINING_ENDS, load_duration_model
from tests.support import collect_dicts


@pytest.mark.parametrize(
    ("data", "most_error"), [("usual_data", 1.0), ("awkward_data", 1.1)]
)
def test_holdout_error_is_within_tolerance_of_power_law_baseline(
    spark, request, data, most_error
):
    data_dir = request.getfixturevalue(data)
    valid_runs = [
        run
        for run in collect_dicts(read(spark, data_dir, "load_runs"))
        if _is_valid_run(run)
    ]
    holdout_mask = np.array([run["started_at"] >= TRAINING_ENDS for run in valid_runs])
    features = np.array([_power_law_terms(run) for run in valid_runs])
    log_durations = np.log(
        [(run["ended_at"] - run["started_at"]).total_seconds() for run in valid_runs]
    )
    weights = np.linalg.lstsq(features[~holdout_mask], log_durations[~holdout_mask])[0]
    baseline_error = np.linalg.norm((features @ weights - log_durations)[holdout_mask])

    predictions = {
        run.run_id: run for run in load_duration_model(spark, data_dir).collect()
    }
    holdout_runs = [
        predictions.pop(run["run_id"])
        for run, is_holdout in zip(valid_runs, holdout_mask)
        if is_holdout
    ]
    assert not predictions
    assert np.log([run.actual_seconds for run in holdout_runs]) == pytest.approx(
        log_durations[holdout_mask]
    )
    model_error = np.linalg.norm(
        np.log([run.predicted_seconds for run in holdout_runs])
        - log_durations[holdout_mask]
    )
    assert model_error <= most_error * baseline_error


def test_returns_no_predictions_without_training_runs(spark, empty_data):
    assert load_duration_model(spark, empty_data).collect() == []


def test_nonlinear_fit_limits_extrapolation_beyond_training_range(spark):
    settings = "8 AS cores", "false AS chunked", "100 AS chunk_keys"
    training_df = spark.range(1, 200).selectExpr(
        "id AS rows_read", *settings, "exp(pow(log1p(id), 2) / 5) AS actual_seconds"
    )
    model = DurationModel.fit(training_df)

    def predict(rows_read: int) -> float:
        run_df = spark.range(1).selectExpr(f"{rows_read} AS rows_read", *settings)
        return run_df.select(model.predicted_seconds()).first()[0]

    assert predict(100) == pytest.approx(math.exp(math.log1p(100) ** 2 / 5), rel=1e-3)
    assert predict(100) < predict(10**6) < 1e10 < math.exp(math.log1p(10**6) ** 2 / 5)


def _is_valid_run(run: dict) -> bool:
    if run["outcome"] != "ok" or run["ended_at"] is None or run["rows_read"] is None:
        return False
    return (
        run["ended_at"] > run["started_at"]
        and run["rows_read"] >= 0
        and min(run["cores"], run["chunk_keys"]) >= 1
    )


def _power_law_terms(run: dict) -> list[float]:
    chunked = float(run["chunked"])
    return [
        1,
        math.log1p(run["rows_read"]),
        math.log(run["cores"]),
        chunked,
        chunked * math.log(run["chunk_keys"]),
    ]
