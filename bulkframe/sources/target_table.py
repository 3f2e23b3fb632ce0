"""Parquet target tables with atomic writes.

A plain ``mode("append")`` exposes a partial write if the job fails while moving files, and
``mode("overwrite")`` deletes the existing rows first. Instead, each write goes to its own
directory and becomes visible only once a `commit_log` entry references it::

    <table>/data/<write>/schema_folder=<name>/part-*.parquet
    <table>/_commits/

Committed files are never modified or deleted: truncating a schema just adds a log entry. Appends
can run concurrently. A write that depends on existing rows passes the `TargetTable.version` it
read, and raises `ConflictError` if another writer has committed since.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bulkframe.errors import BulkError, ConflictError, MappingError, verify_count
from bulkframe.functions.columns import validate_column_names, named
from bulkframe.sources.commit_log import Commit, CommitLog
from bulkframe.sources.folders import Folder, OwnedFolder, unique_name
from bulkframe.sources.sizes import estimate_task_count

SCHEMA = "target_schema"

# With at most this many tasks, skip the shuffle and let each task write one file per schema.
DIRECT_WRITE_TASKS = 16

# Compaction threshold: a data directory of this size justifies the cost of listing and opening it.
SMALL_FOLDER_BYTES = 2**25

_FOLDER = "schema_folder"
_UNSAFE_IN_PATH = "[^A-Za-z0-9_]"
_READABLE_LENGTH = 40
_DIGEST_LENGTH = 16
_PAIRED = "paired "
_COMPACTION = {"compaction": True}


def schema_folder(schema: str) -> str:
    """Return a schema's partition directory name. A hash suffix prevents path collisions."""
    sanitized = re.sub(_UNSAFE_IN_PATH, "_", schema)[:_READABLE_LENGTH]
    digest = hashlib.sha256(schema.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"{_FOLDER}={sanitized}-{digest}"


def _schema_partition(schema: Column) -> Column:
    """Build the partition column that routes each row to its `schema_folder`."""
    sanitized = F.left(
        F.regexp_replace(schema, _UNSAFE_IN_PATH, "_"), F.lit(_READABLE_LENGTH)
    )
    digest = F.left(F.sha2(schema, 256), F.lit(_DIGEST_LENGTH))
    null_schema_error = F.raise_error("a row has no target schema")
    return F.coalesce(F.concat(sanitized, F.lit("-"), digest), null_schema_error).alias(
        _FOLDER
    )


@dataclass
class StagedWrite:
    """Rows that have been written and counted but are not yet visible to readers.

    As a context manager, it rolls back on exit unless it was committed.
    """

    rows: DataFrame
    row_count: int
    parts: list[str]
    folder: OwnedFolder
    committed: bool = False

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self.committed:
            self.rollback()

    def rollback(self) -> None:
        """Abort an uncommitted write and delete its files."""
        if self.committed:
            raise BulkError("a write that is committed cannot be rolled back")
        self.folder.discard()


class TargetTable:
    """A table at ``path``, partitioned by ``target_schema`` if ``per_schema`` is set.

    ``divided_by`` names another string column, such as a day, to partition by instead.

    Writes resolve columns by name. An omitted column gets its value or expression from
    ``defaults``, or null if it has none; explicit nulls are preserved. ``computed`` columns are
    derived from other columns and cannot be supplied by a write. ``rows_per_file`` caps the
    number of rows in each file, with 0 meaning no limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType | str,
        *,
        per_schema: bool = False,
        divided_by: str | None = None,
        defaults: Mapping[str, object] | None = None,
        computed: Mapping[str, Column] | None = None,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.columns = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.per_schema = per_schema or divided_by is not None
        self.defaults = dict(defaults or {})
        self._divider = divided_by or SCHEMA
        self._computed = dict(computed or {})
        self._rows_per_file = rows_per_file
        self._log = CommitLog(spark, f"{path}/_commits")
        self._last_scan: tuple[list[str] | None, DataFrame | None] = (None, None)
        self._part_bytes: dict[str, int] = {}
        if self.per_schema and self._divider not in self.columns.names:
            partition_field = StructField(self._divider, StringType())
            self.columns = StructType([partition_field, *self.columns])
        validate_column_names(self.columns.names, "a table")
        self._require_columns([*self.defaults, *self._computed])

    def read(self, schema: str | None = None) -> DataFrame:
        """Read committed rows. With ``schema``, other partitions are pruned before file listing."""
        return (
            self._scan(self._live_parts())
            if schema is None
            else self.read_schemas([schema])
        )

    def read_schemas(self, schemas: Iterable[str]) -> DataFrame:
        """Read the committed rows of the given schemas."""
        return self._scan(self._live_parts(map(schema_folder, schemas)))

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows added by ``commit``."""
        return self._scan(commit.added)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows added by all commits after ``version``."""
        return self._scan(
            [part for commit in self.history(version) for part in commit.added]
        )

    def misplaced_rows(self) -> DataFrame:
        """Return the rows stored in the wrong schema partition."""
        actual_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        df = self.read()
        if not (self.per_schema and self._live_parts()):
            return df.where(F.lit(False))
        expected_dir = F.concat(
            F.lit(f"{_FOLDER}="), _schema_partition(named(self._divider))
        )
        return df.where(actual_dir != expected_dir)

    def version(self) -> int:
        """Return the number of commits. Call this before reading data that a write depends on."""
        return self._log.version()

    def history(self, after: int = 0) -> Iterator[Commit]:
        """Lazily iterate over the commits ``after`` a version, newest first.

        Commits made by `compact` are excluded because they change no rows.
        """
        return (
            commit
            for commit in self._log.newest_first(after)
            if commit.details != _COMPACTION
        )

    def commits(self) -> list[Commit]:
        """Return the full `history`, oldest first."""
        return list(self.history())[::-1]

    def committed(self, label: str | None) -> Commit | None:
        """Return the commit with ``label``, or None if there is none."""
        return self._log.find(label)

    def append(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        expected_rows: int | None = None,
        based_on: int | None = None,
    ) -> Commit:
        """Append rows. This is a no-op if ``label`` is already committed, so retries are safe."""
        if existing_commit := self.committed(label):
            return existing_commit
        with self.stage(rows, expected_rows) as write:
            return self.commit([write], label=label, based_on=based_on)

    def replace(self, rows: DataFrame, *, based_on: int | None = None) -> Commit:
        """Atomically overwrite the whole table with ``rows``."""
        with self.stage(rows) as write:
            return self._swap([write], None, None, based_on)

    def replace_schemas(
        self, rows: DataFrame, *, label: str | None = None, based_on: int | None = None
    ) -> Commit:
        """Overwrite only the schemas present in ``rows`` (dynamic partition overwrite)."""
        if not self.per_schema:
            raise MappingError("this table is not divided into schemas")
        if existing_commit := self.committed(label):
            return existing_commit
        with self.stage(rows) as write:
            partition_dirs = [part.partition("/")[2] for part in write.parts]
            return self._swap([write], partition_dirs, label, based_on)

    def truncate(self, schemas: Iterable[str] | None = None) -> Commit:
        """Truncate the given schemas, or the whole table by default."""
        return self._swap(
            [], None if schemas is None else map(schema_folder, schemas), None, None
        )

    def compact(
        self, min_folders: int = 2, small_bytes: int = SMALL_FOLDER_BYTES
    ) -> int:
        """Compact the small directories of each schema that has at least ``min_folders`` of them.

        Returns the number of directories merged. Rows and committed labels are preserved, and reads
        and appends can run concurrently. Compaction aborts if another writer retires one of the
        directories first. The latest write is excluded, as `commit_both` may still need to undo it.
        """
        parts = self._small_parts(max(min_folders, 2), small_bytes)
        if not parts:
            return 0
        # Infer the columns from the files, since a table may be opened with only a subset.
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        with self._stage(
            reader.parquet(*map(self._locate, parts)), gather=True
        ) as write:
            while set(parts) <= set(self._log.live_parts(version := self.version())):
                with suppress(ConflictError):
                    self.commit(
                        [write], retire=parts, details=_COMPACTION, based_on=version
                    )
                    return len(parts)
        return 0

    def reserve_ids(self, count: int, above: int = 0, schema: str | None = None) -> int:
        """Atomically reserve ``count`` consecutive IDs greater than ``above`` and return the first.

        As with a database sequence, IDs reserved by a failed write are not reused.
        """
        sequence = CommitLog(
            self.spark, f"{self.path}/_ids/{schema_folder(schema or '')}"
        )
        while True:
            version = sequence.version()
            last_id = max(
                above, sequence.read(version).details["last"] if version else 0
            )
            with suppress(ConflictError):
                sequence.append(
                    Commit([], [], 0, details={"last": last_id + count}), version
                )
                return last_id + 1

    def paths_of(self, commit: Commit) -> list[str]:
        """Return the Parquet directories added by ``commit``."""
        return [self._locate(part) for part in commit.added]

    def retired_paths(self) -> list[str]:
        """Return the logically deleted directories, which can be vacuumed once readers finish."""
        commits = reversed(list(self._log.newest_first()))
        return [self._locate(part) for commit in commits for part in commit.retired]

    def stage(self, rows: DataFrame, expected_rows: int | None = None) -> StagedWrite:
        """Write rows without committing, and verify the stored row count against the input."""
        return self._stage(self._complete(rows), expected_rows)

    def commit(
        self,
        writes: Sequence[StagedWrite],
        *,
        retire: Sequence[str] = (),
        label: str | None = None,
        details: Mapping[str, object] | None = None,
        based_on: int | None = None,
    ) -> Commit:
        """Commit staged writes atomically. An empty commit is logged only if it has a label.

        If ``label`` is already committed, or on a `ConflictError`, the writes remain staged.
        """
        added = [part for write in writes for part in write.parts]
        row_count = sum(write.row_count for write in writes)
        commit = Commit(added, list(retire), row_count, label, dict(details or {}))
        if not (added or retire or label):
            return commit
        # After any error other than a conflict, the log entry may exist, so the files must be kept.
        logged_commit: Commit | None = commit
        try:
            logged_commit = self._log.append(commit, based_on)
            return logged_commit
        except ConflictError:
            logged_commit = None
            raise
        finally:
            for write in writes:
                write.committed = logged_commit is commit

    def _swap(
        self,
        writes: Sequence[StagedWrite],
        partition_dirs: Iterable[str] | None,
        label: str | None,
        based_on: int | None,
    ) -> Commit:
        based_on = self.version() if based_on is None else based_on
        replaced_parts = self._live_parts(partition_dirs)
        return self.commit(
            writes, retire=replaced_parts, label=label, based_on=based_on
        )

    def _small_parts(self, min_folders: int, small_bytes: int) -> list[str]:
        parts = self._live_parts()
        if len(parts) < min_folders:
            return []
        latest_parts, sizes, candidates = (
            set(next(self.history()).added),
            self._part_bytes,
            defaultdict(list),
        )
        self._part_bytes = sizes = {
            part: sizes.get(part) or Folder(self.spark, self._locate(part)).size()
            for part in parts
        }
        for part in parts:
            if sizes[part] < small_bytes and part not in latest_parts:
                candidates[part.partition("/")[2]].append(part)
        return [
            part
            for group in candidates.values()
            if len(group) >= min_folders
            for part in group
        ]

    def _stage(
        self, rows: DataFrame, expected_rows: int | None = None, gather: bool = False
    ) -> StagedWrite:
        staging_dir = OwnedFolder(self.spark, f"{self.path}/data")
        try:
            row_count = self._write(rows, staging_dir.path, gather)
            if self.per_schema:
                parts = [f"{staging_dir.name}/{name}" for name in staging_dir.names()]
            else:
                parts = [staging_dir.name]
            staged_df = self._scan(parts)
            verify_count("rows stored", row_count, staged_df.count())
            if expected_rows is not None:
                verify_count("rows produced", expected_rows, row_count)
        except BaseException:
            staging_dir.discard()
            raise
        if not row_count:
            staging_dir.discard()
            return StagedWrite(self._scan([]), 0, [], staging_dir)
        return StagedWrite(staged_df, row_count, parts, staging_dir)

    def _write(self, rows: DataFrame, path: str, gather: bool) -> int:
        partition_columns = [_FOLDER] if self.per_schema else []
        if self.per_schema:
            rows = rows.select("*", _schema_partition(named(self._divider)))
        if gather or (
            self.per_schema and estimate_task_count(rows) > DIRECT_WRITE_TASKS
        ):
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones.
            rows = rows.hint("rebalance", *partition_columns)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.option("maxRecordsPerFile", self._rows_per_file)
        writer.partitionBy(*partition_columns).parquet(path)
        return observation.get["rows"]

    def _complete(self, rows: DataFrame) -> DataFrame:
        input_types = {field.name: field.dataType for field in rows.schema}
        self._require_columns(input_types)
        projection = []
        for field in self.columns:
            if field.name not in input_types:
                default = F.lit(self.defaults.get(field.name))
                projection.append(default.cast(field.dataType).alias(field.name))
            elif field.name in self._computed:
                raise MappingError(f"the table computes {field.name!r} itself")
            elif (
                input_types[field.name].simpleString() != field.dataType.simpleString()
            ):
                raise MappingError(
                    f"{field.name!r} must be {field.dataType.simpleString()}"
                )
            else:
                projection.append(named(field.name))
        computed_columns = {
            name: expr.cast(self.columns[name].dataType)
            for name, expr in self._computed.items()
        }
        return rows.select(projection).withColumns(computed_columns)

    def _require_columns(self, names: Iterable[str]) -> None:
        for name in names:
            if name not in self.columns.names:
                raise MappingError(f"the table has no column {name!r}")

    def _live_parts(self, partition_dirs: Iterable[str] | None = None) -> list[str]:
        if partition_dirs is not None and not self.per_schema:
            raise MappingError("this table is not divided into schemas")
        parts = self._log.live_parts(self.version())
        if partition_dirs is None:
            return parts
        selected_dirs = set(partition_dirs)
        return [part for part in parts if part.partition("/")[2] in selected_dirs]

    def _locate(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        """Read the given data directories. The last scan is memoized to avoid relisting files."""
        cached_parts, df = self._last_scan
        if cached_parts == list(parts):
            return df
        if parts:
            reader = self.spark.read.schema(self.columns).option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(*map(self._locate, parts))
        else:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.columns
            ]
            df = self.spark.range(0).where(F.lit(False)).select(nulls)
        self._last_scan = (list(parts), df)
        return df


def commit_both(
    first: TargetTable,
    first_write: StagedWrite,
    second: TargetTable,
    second_write: StagedWrite,
) -> None:
    """Commit to two tables so that eventually both writes take effect or neither does.

    Assumes a single writer. If the second commit fails, the first is rolled back immediately or,
    after a crash, by the next call.
    """

    def rollback_partial_commit() -> None:
        latest = next(first.history(), None)
        if (
            latest
            and str(latest.label).startswith(_PAIRED)
            and not second.committed(latest.label)
        ):
            first.commit([], retire=latest.added)

    rollback_partial_commit()
    label = _PAIRED + unique_name()
    try:
        first.commit([first_write], label=label)
        second.commit([second_write], label=label)
    finally:
        rollback_partial_commit()
