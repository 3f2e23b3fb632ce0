"""Linear model of bulk call duration: fixed overhead plus per-row and per-batch costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.operators.joins import skew_join

# Below this fraction of unexplained variance, batch count is treated as collinear with row count.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_costs(calls: DataFrame) -> DataFrame:
    """Fit ``fixed_us``, ``us_per_row`` and ``us_per_batch`` per ``operation`` by least squares.

    The fit needs only means and covariances, so all operations are fitted in one pass that
    shuffles a few numbers each. A constant feature, such as batches in lookups, gets coefficient 0.
    """
    moments = calls.groupBy("operation").agg(
        F.count("*").alias("training_calls"),
        F.avg("row_count").alias("rows"),
        F.avg("batches").alias("batches"),
        F.avg("duration_us").alias("duration"),
        F.var_pop("row_count").alias("rows_rows"),
        F.var_pop("batches").alias("batches_batches"),
        F.covar_pop("row_count", "batches").alias("rows_batches"),
        F.covar_pop("row_count", "duration_us").alias("rows_duration"),
        F.covar_pop("batches", "duration_us").alias("batches_duration"),
    )
    # Regress on rows alone, then on the part of batches that rows do not explain.
    batches_per_row = F.coalesce(F.try_divide("rows_batches", "rows_rows"), F.lit(0.0))
    time_per_row = F.coalesce(F.try_divide("rows_duration", "rows_rows"), F.lit(0.0))
    residual_var = F.col("batches_batches") - batches_per_row * F.col("rows_batches")
    residual_cov = F.col("batches_duration") - batches_per_row * F.col("rows_duration")
    is_informative = residual_var > _COLLINEARITY_TOLERANCE * F.col("batches_batches")
    per_batch = F.when(
        is_informative, F.try_divide(residual_cov, residual_var)
    ).otherwise(0.0)
    per_row = time_per_row - per_batch * batches_per_row
    intercept = (
        F.col("duration") - per_row * F.col("rows") - per_batch * F.col("batches")
    )
    return moments.select(
        "operation",
        "training_calls",
        intercept.alias("fixed_us"),
        per_row.alias("us_per_row"),
        per_batch.alias("us_per_batch"),
    )


def predict_durations(calls: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``predicted_us`` to the calls whose operation has fitted ``costs``."""
    predicted = (
        F.col("fixed_us")
        + F.col("us_per_row") * F.col("row_count")
        + F.col("us_per_batch") * F.col("batches")
    )
    calls_with_costs = skew_join(calls, costs, "operation")
    return calls_with_costs.select(*calls.columns, predicted.alias("predicted_us"))
