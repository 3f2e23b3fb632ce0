"""Monitoring jobs over fleet-wide metric events. Redelivered events are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators import cost_model, metrics
from bulkframe.sources.tables import read_table
from bulkframe.sources.workspace import Workspace


def operation_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call durations by operation and outcome."""
    return metrics.aggregate_timers(read_table(spark, data_dir, "operation_events"))


def operation_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the row and batch counts of successful calls."""
    return metrics.aggregate_counters(read_table(spark, data_dir, "operation_events"))


def operation_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latencies by operation and outcome."""
    return metrics.latency_percentiles(read_table(spark, data_dir, "operation_events"))


def failure_retry_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed calls by SQLSTATE to show which are retryable."""
    return metrics.failures_by_class(read_table(spark, data_dir, "operation_events"))


def operation_cost_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-03-22T00:00:00Z",
) -> DataFrame:
    """Fit per-row and per-batch costs and predict the durations of held-out calls.

    Calls that finished before ``train_before`` form the training set and later calls the test set.
    The model is written to the ``costs`` report and its test error to ``prediction_errors``.
    """
    workspace = Workspace(spark, out_dir)
    events = read_table(spark, data_dir, "operation_events").where(
        F.col("error_class").isNull()
    )
    is_train = F.col("finished_at") < F.lit(train_before).cast("timestamp")
    train_events, test_events = (
        metrics.deduplicate_events(
            events.where(condition), "duration_us", "row_count", "batches"
        ).fillna(0)
        for condition in (is_train, ~is_train)
    )
    costs = workspace.report("costs", cost_model.fit_costs(train_events))
    predictions = cost_model.predict_durations(test_events, costs).select(
        "event_id", "operation", F.col("duration_us").alias("actual_us"), "predicted_us"
    )
    absolute_error = F.abs(F.col("predicted_us") - F.col("actual_us"))
    errors = predictions.groupBy("operation").agg(
        F.count("*").alias("later_calls"),
        F.avg(absolute_error).alias("mean_absolute_error_us"),
    )
    workspace.report("prediction_errors", errors)
    return predictions
