"""Resumable loads that span several commits and restart from the last committed batch."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import MappingError, verify_count
from bulkframe.functions.columns import ceil_div, named
from bulkframe.operators.loads import WriteResult
from bulkframe.operators.positions import (
    COPIES,
    DEFAULT_BATCH_SIZE,
    validate_batch_size,
    fold_copies,
    number_rows,
)
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import TargetTable


@dataclass(frozen=True)
class LoadProgress:
    """A load's checkpoint, committed atomically with its rows so the two stay consistent."""

    attempt: int = 0
    batches: int = 0
    rows: int = 0
    last_id: int | None = None

    @classmethod
    def of(cls, table: TargetTable) -> LoadProgress:
        """Read the progress from the commit history of ``table``."""
        checkpoints = (
            c.details["progress"] for c in table.history() if "progress" in c.details
        )
        return cls(**next(checkpoints, {}))


@temporary_steps()
def resume_load(
    rows: DataFrame,
    table: TargetTable,
    order: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    commits: int = 1,
    stop_after: int | None = None,
) -> WriteResult:
    """Write the distinct ``rows`` not yet committed and return this attempt's row and batch counts.

    Adds ``position``, ``batch_no`` and ``attempt`` to each row. Pending batches are written in
    order, split evenly over at most ``commits`` commits; a crash loses at most one commit's work.
    ``stop_after`` limits the commits in this attempt, e.g. to fit a maintenance window.

    Rows added between attempts must sort after the last stored id. An earlier row cannot be
    assigned a position, so the attempt raises `VerificationError` and writes nothing.
    """
    validate_batch_size(batch_size)
    if commits < 1:
        raise MappingError("a load needs at least one commit")
    version = table.version()
    checkpoint = LoadProgress.of(table)
    if checkpoint.last_id is not None:
        processed = fold_copies(rows.where(named(order) <= checkpoint.last_id), [order])
        verify_count(
            "distinct rows up to the last stored id", checkpoint.rows, processed.count()
        )
        rows = rows.where(named(order) > checkpoint.last_id)
    numbered = number_rows(fold_copies(rows, [order]).drop(COPIES), order).withColumns(
        {
            "position": F.col("position") + checkpoint.rows,
            "batch_no": ceil_div(F.col("position"), batch_size) + checkpoint.batches,
            "attempt": F.lit(checkpoint.attempt + 1),
        }
    )
    pending = save(numbered)
    pending_rows = pending.count()
    pending_batches = WriteResult.of(pending_rows, batch_size).batches
    batches_per_commit = max(1, -(-pending_batches // commits))
    rows_written = 0
    for first_batch in range(
        checkpoint.batches + 1,
        checkpoint.batches + pending_batches + 1,
        batches_per_commit,
    )[:stop_after]:
        batches = pending.where(
            F.col("batch_no").between(first_batch, first_batch + batches_per_commit - 1)
        )
        write = table.stage(
            batches, min(batches_per_commit * batch_size, pending_rows - rows_written)
        )
        high_water_marks = write.rows.agg(
            F.max("batch_no"), F.max("position"), F.max(named(order))
        ).first()
        progress = asdict(LoadProgress(checkpoint.attempt + 1, *high_water_marks))
        with write:
            table.commit([write], details={"progress": progress}, based_on=version)
        version = version + 1
        rows_written = rows_written + write.row_count
    return WriteResult.of(rows_written, batch_size)
