"""Tests for approximate latency percentiles and the operation cost model."""

from __future__ import annotations

import numpy as np
import pytest

from bulkframe import Workspace
from bulkframe.operators import cost_model
from bulkframe.plans.monitoring import (
    operation_cost_model,
    operation_latency_percentiles,
)
from tests.helpers import rows_of, sql_rows


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    groups = sql_rows(
        """SELECT operation, if(error_class IS NULL, 'success', 'error'),
                  list(duration_us ORDER BY duration_us)
           FROM (SELECT DISTINCT * FROM operation_events) GROUP BY ALL""",
        data_dir,
    )
    estimates = rows_of(operation_latency_percentiles(spark, data_dir))
    for estimate, (*tags, durations) in zip(estimates, sorted(groups), strict=True):
        count = len(durations)
        assert estimate[:3] == (*tags, count)
        for value, quantile in zip(estimate[3:], (0.5, 0.95, 0.99), strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(durations, start=1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_holdout_predictions_match_least_squares_fit_on_earlier_calls(
    spark, data_dir, tmp_path
):
    groups = sql_rows(
        """SELECT operation, list([1, coalesce(row_count, 0), coalesce(batches, 0), duration_us,
                                   (finished_at >= '2025-03-22 00:00:00Z')::INT] ORDER BY event_id)
           FROM (SELECT DISTINCT * FROM operation_events WHERE error_class IS NULL) GROUP BY ALL""",
        data_dir,
    )
    predictions = rows_of(operation_cost_model(spark, data_dir, tmp_path))
    report_df = Workspace(spark, tmp_path).latest_report("prediction_errors")
    reported_mae = dict(rows_of(report_df, "operation", "mean_absolute_error_us"))
    for operation, rows in groups:
        calls = np.array(rows, dtype=float)
        train = calls[calls[:, 4] == 0]
        test = calls[calls[:, 4] == 1]
        predicted = np.array([row[3] for row in predictions if row[1] == operation])
        assert len(predicted) == (len(test) if len(train) else 0)
        assert np.isfinite(predicted).all()
        if len(train) > 20:
            weights, *_ = np.linalg.lstsq(train[:, :3], train[:, 3])
            assert predicted == pytest.approx(test[:, :3] @ weights, rel=1e-5)
            assert reported_mae[operation] == pytest.approx(
                np.abs(predicted - test[:, 3]).mean()
            )


def test_cost_model_fits_constant_and_collinear_features(spark):
    rows = [("full", n, n * n % 5, 100 + 3 * n + 40 * (n * n % 5)) for n in range(9)]
    rows += [("collinear", 1000 * n, n, 7 + 2000 * n) for n in range(9)]
    rows += [("batches only", 5, n, 10 * n) for n in range(9)] + [("single", 1, 1, 9)]
    schema = "operation string, row_count long, batches int, duration_us long"
    calls_df = spark.createDataFrame(rows, schema)
    predictions = cost_model.predict_durations(
        calls_df, cost_model.fit_costs(calls_df)
    ).collect()
    assert [row.predicted_us for row in predictions] == pytest.approx(
        [row.duration_us for row in predictions], abs=1e-6
    )
