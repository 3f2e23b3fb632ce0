"""Compare archived benchmark scores across runs, contenders, input sizes and batch sizes.

Scores are first aggregated to one mean per case. Window functions run only on those means, so a
window has one row per contender, input size or batch size regardless of the number of runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.functions.columns import ceil_div
from bulkframe.operators.joins import skew_join
from bulkframe.operators.positions import DEFAULT_BATCH_SIZE, running_total
from bulkframe.sources.folders import save

SUITE_KEYS = ("campaign_id", "suite")
SIZE_KEYS = (*SUITE_KEYS, "input_size")
CASE_KEYS = (*SUITE_KEYS, "contender", "input_size", "batch_size")

_TICKS_PER_MS = 10_000
_STEPS_PER_MAGNITUDE = 2.0**28


def rows_per_second(size: Column, ms: Column) -> Column:
    """Return throughput, or null if either input is null or ``ms`` is 0."""
    return F.try_divide(size.cast("double") * 1000, ms)


def percent_of(part: Column, base: Column) -> Column:
    """Return ``part`` as a percentage of ``base``, or null if ``base`` is 0."""
    return F.try_divide(part * 100, base)


def compare_runs(results: DataFrame) -> DataFrame:
    """Return timings, throughput and variation for cases measured in both run 1 and run 2."""
    run1_ms = F.col("run1_ms")
    run2_ms = F.col("run2_ms")
    mean_ms = (run1_ms + run2_ms) / 2
    return (
        results.where((F.col("ms_per_op") > 0) & F.col("run_no").isin(1, 2))
        .groupBy(*CASE_KEYS)
        .agg(
            *(_mean_ms(F.col("run_no") == run).alias(f"run{run}_ms") for run in (1, 2))
        )
        .where(run1_ms.isNotNull() & run2_ms.isNotNull())
        .select(
            "*",
            mean_ms.alias("mean_ms"),
            rows_per_second(F.col("input_size"), mean_ms).alias("rows_per_second"),
            percent_of(F.abs(run2_ms - run1_ms), mean_ms).alias("variation_percent"),
        )
    )


def compute_run_stability(results: DataFrame, large_size: int) -> DataFrame:
    """Compute the median, mean and max change from run 1 to 2 for ``all`` and ``large`` cases."""
    group_keys = ["campaign_id", "scope"]
    change = percent_of(F.abs(F.col("run2_ms") - F.col("run1_ms")), F.col("run1_ms"))
    scopes = F.array(F.lit("all"), F.when(F.col("input_size") >= large_size, "large"))
    changes = compare_runs(results).select(
        "campaign_id",
        change.alias("change"),
        F.explode(F.array_compact(scopes)).alias("scope"),
    )
    histogram = save(changes.groupBy(*group_keys, "change").count())
    summary = histogram.groupBy(group_keys).agg(
        F.sum("count").alias("cases"),
        (F.sum(F.col("change") * F.col("count")) / F.sum("count")).alias(
            "mean_percent"
        ),
        F.max("change").alias("max_percent"),
    )
    # Rank by value range, because Spark's exact median holds an entire group in memory.
    magnitude = F.log1p("change") * _STEPS_PER_MAGNITUDE
    ranked = running_total(
        histogram, F.col("count"), [magnitude], group_keys, ties=[F.col("change")]
    )
    median_rank = ceil_div(F.col("cases"), 2)
    median = F.col("change").alias("median_percent")
    return (
        skew_join(ranked, summary, group_keys)
        .where(
            median_rank.between(F.col("before") + 1, F.col("before") + F.col("count"))
        )
        .select(*group_keys, "cases", median, "mean_percent", "max_percent")
    )


def compute_time_savings(results: DataFrame, contender: str) -> DataFrame:
    """Compute the time ``contender`` saves relative to each other contender, per input size."""
    bulk_ms = F.col("bulk_ms")
    baseline_ms = F.col("mean_ms")
    is_contender = F.col("contender") == contender
    return (
        _contender_means(results)
        .withColumn(
            "bulk_ms",
            _value_where(is_contender, "mean_ms").over(Window.partitionBy(*SIZE_KEYS)),
        )
        .where(bulk_ms.isNotNull() & ~is_contender)
        .select(
            *SIZE_KEYS,
            F.col("contender").alias("baseline"),
            baseline_ms.alias("baseline_ms"),
            bulk_ms,
            percent_of(baseline_ms - bulk_ms, baseline_ms).alias("percent_less_time"),
            rows_per_second(F.col("input_size"), bulk_ms).alias("bulk_rows_per_second"),
        )
    )


def compute_overheads(
    results: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute time and allocation overhead for each named (base, measured) contender pair."""
    comparisons = [
        F.struct(
            F.lit(name).alias("overhead"),
            *(
                _value_where(F.col("contender") == contender, f"mean_{unit}").alias(
                    f"{side}_{unit}"
                )
                for side, contender in zip(("base", "measured"), pair)
                for unit in ("ms", "bytes")
            ),
        )
        for name, pair in pairs.items()
    ]
    time_delta, alloc_delta = (
        percent_of(
            F.col(f"measured_{unit}") - F.col(f"base_{unit}"), F.col(f"base_{unit}")
        )
        for unit in ("ms", "bytes")
    )
    is_paired = F.col("contender").isin(
        [name for pair in pairs.values() for name in pair]
    )
    return (
        _contender_means(results.where(is_paired))
        .groupBy(*SIZE_KEYS)
        .agg(F.array(*comparisons).alias("comparisons"))
        .select(*SIZE_KEYS, F.inline("comparisons"))
        .dropna(subset=["base_ms", "measured_ms"])
        .withColumns(
            {"time_delta_percent": time_delta, "allocation_delta_percent": alloc_delta}
        )
        .drop("base_bytes", "measured_bytes")
    )


def compare_batch_sizes(
    results: DataFrame, base_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return time, allocation, throughput and time saved vs. ``base_size`` for each batch size."""
    case_window = Window.partitionBy(*SIZE_KEYS, "contender")
    baseline_ms = _value_where(F.col("batch_size") == base_size, "mean_ms").over(
        case_window
    )
    return _aggregate_means(
        results.where(F.col("batch_size").isNotNull()), CASE_KEYS
    ).withColumns(
        {
            "rows_per_second": rows_per_second(F.col("input_size"), F.col("mean_ms")),
            "percent_less_time": percent_of(
                baseline_ms - F.col("mean_ms"), baseline_ms
            ),
        }
    )


def find_fastest_contenders(results: DataFrame) -> DataFrame:
    """Return the fastest contender per input size and whether it changed from the previous size.

    Sizes with fewer than two contenders are excluded.
    """
    fastest = F.min(F.struct("mean_ms", "contender"))
    previous_winner = F.lag("winner").over(
        Window.partitionBy(*SUITE_KEYS).orderBy("input_size")
    )
    winner_changed = F.coalesce(
        F.col("previous_winner") != F.col("winner"), F.lit(False)
    )
    return (
        _contender_means(results)
        .groupBy(*SIZE_KEYS)
        .agg(
            fastest["contender"].alias("winner"),
            fastest["mean_ms"].alias("winner_ms"),
            F.count("*").alias("contenders"),
        )
        .where(F.col("contenders") > 1)
        .select(
            *SIZE_KEYS, "winner", "winner_ms", previous_winner.alias("previous_winner")
        )
        .withColumn("winner_changed", winner_changed)
    )


def _mean_ms(condition: Column | None = None) -> Column:
    """Average ``ms_per_op`` as a ratio of two integers, so equal means yield identical doubles."""
    scores = (
        F.col("ms_per_op")
        if condition is None
        else F.when(condition, F.col("ms_per_op"))
    )
    ticks = (F.sum(scores) * _TICKS_PER_MS).cast("double")
    return F.try_divide(ticks, F.count(scores) * _TICKS_PER_MS)


def _aggregate_means(results: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    valid_results = results.where(
        (F.col("ms_per_op") > 0) & F.col("input_size").isNotNull()
    )
    return valid_results.groupBy(*group_keys).agg(
        _mean_ms().alias("mean_ms"), F.avg("bytes_per_op").alias("mean_bytes")
    )


def _contender_means(results: DataFrame) -> DataFrame:
    return _aggregate_means(
        results.where(F.col("batch_size").isNull()), [*SIZE_KEYS, "contender"]
    )


def _value_where(condition: Column, column: str) -> Column:
    """Return ``column`` from the single row in each group that matches ``condition``."""
    return F.max(F.when(condition, F.col(column)))
