"""Record one metric event per bulk call and aggregate the events into meters.

Meters are tagged only by operation and outcome. Tables, schemas, instances and error classes are
never used as tags, which keeps cardinality low and prevents data from leaking into monitoring.
"""

from __future__ import annotations

import logging
import secrets
import threading
import time
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bulkframe.errors import InputError
from bulkframe.functions.columns import first_match, matches, total
from bulkframe.functions.temporal import truncate_to_utc_hour
from bulkframe.operators.positions import number_rows
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import TargetTable

INSERT = "insert"
LOOKUP = "lookup"

EVENT_COLUMNS = """
    event_id bigint, finished_at timestamp, received_at timestamp, app_instance string,
    operation string, call_id bigint, outcome string, error_class string, sql_state string,
    duration_us bigint, row_count bigint, batches bigint"""

HOURLY_TAGS = ("hour_start", "operation", "outcome")

# SQLSTATE codes and class prefixes that need distinct handling.
CONSTRAINT_STATE_CLASS = "23"
CONNECTION_STATE_CLASS = "08"
ABORTED_TRANSACTION_STATE = "25P02"
MISSING_TARGET_STATES = ("42P01", "3F000")

_MAX_PENDING_EVENTS = 100_000
_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
_QUANTILE_ACCURACY = 10_000


@dataclass
class CallMetrics:
    """Row and batch counts, set by the running call once they are known."""

    row_count: int | None = None
    batches: int | None = None


class OperationLog:
    """Records one event per call in a table with some or all of `EVENT_COLUMNS`.

    Events from individual calls are buffered until there are ``flush_every`` of them or `flush` is
    called. Write failures are logged and never affect the result of a call; while writes keep
    failing, only the latest 100,000 events are retained.
    """

    def __init__(self, table: TargetTable, flush_every: int = 1000):
        self.table = table
        self._flush_every = flush_every
        self._pending: deque[dict[str, object]] = deque(maxlen=_MAX_PENDING_EVENTS)
        self._lock = threading.RLock()

    @contextmanager
    def observe(self, operation: str) -> Iterator[CallMetrics]:
        """Time the enclosed call. On failure, record it without counts and re-raise the error."""
        call_metrics, start_us = CallMetrics(), clock()
        try:
            yield call_metrics
        except Exception as error:
            sql_state = (
                error.fault
                if isinstance(error, InputError) and error.fault.isdigit()
                else None
            )
            fields = {
                "outcome": "error",
                "error_class": type(error).__name__,
                "sql_state": sql_state,
            }
            self._record(self._timing(operation, start_us) | fields)
            raise
        self._record(
            self._timing(operation, start_us)
            | vars(call_metrics)
            | {"outcome": "success"}
        )

    def record_calls(self, operation: str, start_us: int, calls: DataFrame) -> None:
        """Write events for calls that ran together, starting at the `clock` time ``start_us``.

        The columns of ``calls`` are, in order: the integer call id, the error code or null, the row
        count and, for inserts, the batch count. Events are built and written on the executors.
        """
        with _suppress_metric_errors(), temporary_steps():
            timing = self._timing(operation, start_us)
            names = ("call_id", "error_class", "row_count", "batches")
            calls, error_class = save(calls.toDF(*names[: len(calls.columns)])), F.col(
                "error_class"
            )
            events = number_rows(calls, "call_id").withColumns(
                {
                    **{name: F.lit(value) for name, value in timing.items()},
                    "event_id": F.col("position")
                    + (self.table.reserve_ids(calls.count()) - 1),
                    "outcome": _outcome(),
                    "sql_state": F.when(matches(error_class, "[0-9]+"), error_class),
                }
            )
            fields = (
                column for column in self.table.columns if column.name in events.columns
            )
            self.table.append(
                events.select([F.col(c.name).cast(c.dataType) for c in fields])
            )

    def flush(self) -> None:
        """Append all buffered events to the table in a single write."""
        with self._lock, _suppress_metric_errors():
            if self._pending:
                arrow_schema = to_arrow_schema(self.table.columns)
                events = pa.Table.from_pylist(list(self._pending), arrow_schema)
                self.table.append(self.table.spark.createDataFrame(events).coalesce(1))
                self._pending.clear()

    def _record(self, event: dict[str, object]) -> None:
        with self._lock:
            self._pending.append({"event_id": secrets.randbits(63), **event})
            if len(self._pending) >= self._flush_every:
                self.flush()

    def _timing(self, operation: str, start_us: int) -> dict[str, object]:
        now = datetime.now(UTC)
        return {
            "finished_at": now,
            "received_at": now,
            "app_instance": self.table.spark.sparkContext.applicationId,
            "operation": operation,
            "duration_us": max(clock() - start_us, 1),
        }


def clock() -> int:
    """Return the monotonic clock time in microseconds."""
    return time.perf_counter_ns() // 1000


def maybe_observe(
    log: OperationLog | None, operation: str
) -> AbstractContextManager[CallMetrics]:
    """Return the `OperationLog.observe` context manager, or a no-op if ``log`` is None."""
    return log.observe(operation) if log else nullcontext(CallMetrics())


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events, keeping only their id, ``operation``, ``outcome`` and ``columns``."""
    return events.select(
        "event_id", "operation", _outcome().alias("outcome"), *columns
    ).distinct()


def aggregate_timers(events: DataFrame) -> DataFrame:
    """Compute the call count and total, max and mean duration by operation and outcome."""
    error_tag = F.when(_is_success(), "none").otherwise("error").alias("error_tag")
    return (
        deduplicate_events(events, "duration_us")
        .groupBy("operation", "outcome", error_tag)
        .agg(*_timer_aggregates())
        .withColumn("mean_ms", F.col("total_us") / F.col("calls") / 1000)
    )


def aggregate_counters(events: DataFrame) -> DataFrame:
    """Sum the rows and batches of successful calls by operation. Only inserts have batches."""
    return (
        deduplicate_events(events, "row_count", "batches")
        .groupBy("operation")
        .agg(
            F.count_if(_is_success()).alias("successful_calls"), *_counter_aggregates()
        )
        .withColumns(
            {
                "total_batches": F.when(
                    F.col("operation") == INSERT, F.col("total_batches")
                ),
                "rows_per_call": F.try_divide("total_rows", "successful_calls"),
            }
        )
    )


def hourly_meters(events: DataFrame) -> DataFrame:
    """Aggregate timers and counters by `HOURLY_TAGS`. ``events`` must already be deduplicated."""
    hour = truncate_to_utc_hour(F.col("finished_at")).alias("hour_start")
    tagged = events.withColumn("outcome", _outcome())
    return tagged.groupBy(hour, "operation", "outcome").agg(
        *_timer_aggregates(), *_counter_aggregates()
    )


def merge_meters(meters: DataFrame, other: DataFrame) -> DataFrame:
    """Merge the `hourly_meters` of two disjoint sets of events."""
    measures = [name for name in meters.columns if name not in HOURLY_TAGS]
    aggregates = [
        (F.max if name == "max_us" else F.sum)(name).alias(name) for name in measures
    ]
    return meters.unionByName(other).groupBy(*HOURLY_TAGS).agg(*aggregates)


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail latencies from a mergeable sketch, with at most 0.01% rank error."""
    sketch = F.percentile_approx(
        "duration_us", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [sketch[index].alias(name) for index, name in enumerate(_QUANTILES)]
    by_tags = deduplicate_events(events, "duration_us").groupBy("operation", "outcome")
    return by_tags.agg(F.count("*").alias("calls"), *quantiles)


def failure_class(sql_state: Column) -> Column:
    """Classify a failure by SQLSTATE so callers can decide whether to retry."""
    return first_match(
        [
            ("client", sql_state.isNull()),
            ("constraint", sql_state.startswith(CONSTRAINT_STATE_CLASS)),
            ("connection", sql_state.startswith(CONNECTION_STATE_CLASS)),
            ("aborted_transaction", sql_state == ABORTED_TRANSACTION_STATE),
            ("missing_target", sql_state.isin(*MISSING_TARGET_STATES)),
        ],
        "other",
    )


def failures_by_class(events: DataFrame) -> DataFrame:
    """Compute the failure count, time lost and failure rate by operation and failure class."""
    category = F.when(~_is_success(), failure_class(F.col("sql_state"))).alias(
        "failure_class"
    )
    total_calls = F.sum("failures").over(Window.partitionBy("operation"))
    return (
        deduplicate_events(events, "sql_state", "duration_us", "finished_at")
        .groupBy("operation", category)
        .agg(
            F.count("*").alias("failures"),
            F.sum("duration_us").alias("lost_us"),
            F.max("finished_at").alias("last_failed_at"),
        )
        .withColumn("failure_share", F.col("failures") / total_calls)
        .where(F.col("failure_class").isNotNull())
    )


@contextmanager
def _suppress_metric_errors() -> Iterator[None]:
    try:
        yield
    except Exception:
        logging.getLogger("bulkframe").warning(
            "metric events were not written", exc_info=True
        )


def _outcome() -> Column:
    return F.when(F.col("error_class").isNull(), "success").otherwise("error")


def _is_success() -> Column:
    return F.col("outcome") == "success"


def _timer_aggregates() -> list[Column]:
    return [
        F.count("*").alias("calls"),
        F.sum("duration_us").alias("total_us"),
        F.max("duration_us").alias("max_us"),
    ]


def _counter_aggregates() -> list[Column]:
    is_successful_insert = _is_success() & (F.col("operation") == INSERT)
    return [
        total(F.when(_is_success(), F.col("row_count"))).alias("total_rows"),
        total(F.when(is_successful_insert, F.col("batches"))).alias("total_batches"),
    ]
