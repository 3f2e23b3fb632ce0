"""Versioned commit log for a table.

Each commit is a small file that only one writer can create, so when two writers race for a version,
one succeeds and the other detects the conflict. The log directory is never listed: the latest
version is found by exponential search, the live data folders are replayed from a snapshot, and
labels are indexed by pointer files. As a result, no operation reads more than about
`SNAPSHOT_INTERVAL` files, regardless of history length::

    <log>/<version>.json
    <log>/<version>.snapshot.json
    <log>/labels/<label digest>/<version>
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from bulkframe.errors import ConflictError
from bulkframe.sources.folders import Folder

SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class Commit:
    """A single table change, listing the data folders added to and removed from the table."""

    added: list[str]
    retired: list[str]
    row_count: int
    label: str | None = None
    details: dict[str, object] = field(default_factory=dict)


class CommitLog:
    """The commit log stored at ``path``. Safe to share across threads and processes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._records = Folder(spark, path)
        self._seen = 0
        self._live: tuple[int, list[str]] = (0, [])

    def version(self) -> int:
        """Return the latest version, which equals the number of commits."""
        latest, step = self._seen, 1
        while self._records.has(_record(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * self._records.has(_record(latest + step))
        self._seen = latest
        return latest

    def read(self, version: int) -> Commit:
        """Read the commit at ``version``. Versions start at 1."""
        return Commit(**json.loads(self._records.read_text(_record(version))))

    def newest_first(self, after: int = 0) -> Iterator[Commit]:
        """Iterate over the commits later than version ``after``, newest first."""
        return map(self.read, range(self.version(), after, -1))

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with ``label``, or None if there is none."""
        if label is None:
            return None
        candidates = map(int, self._pointers(label).names())
        commits = (
            self.read(version)
            for version in candidates
            if self._records.has(_record(version))
        )
        return next((commit for commit in commits if commit.label == label), None)

    def live_parts(self, version: int) -> list[str]:
        """Return the data folders that make up the table at ``version``."""
        cached = self._live
        base_version, parts = cached if cached[0] <= version else (0, [])
        for snapshot in range(
            version - version % SNAPSHOT_INTERVAL, base_version, -SNAPSHOT_INTERVAL
        ):
            if self._records.has(_snapshot_file_name(snapshot)):
                base_version, parts = snapshot, json.loads(
                    self._records.read_text(_snapshot_file_name(snapshot))
                )
                break
        for commit in map(self.read, range(base_version + 1, version + 1)):
            retired = set(commit.retired)
            parts = [part for part in parts if part not in retired] + commit.added
        self._live = (version, parts)
        return parts

    def append(self, commit: Commit, based_on: int | None = None) -> Commit:
        """Append a commit, or return the existing commit with the same label.

        Raises `ConflictError` if ``based_on`` is given and is no longer the latest version.
        """
        while True:
            version = self.version() + 1
            if existing_commit := self.find(commit.label):
                return existing_commit
            if based_on not in (None, version - 1):
                raise ConflictError("another writer has changed the table")
            if commit.label is not None:
                # Write the pointer first so a crash cannot leave a commit out of the label index.
                self._pointers(commit.label).publish_text(str(version), "")
            if self._records.publish_text(_record(version), json.dumps(asdict(commit))):
                break
        if version % SNAPSHOT_INTERVAL == 0:
            self._records.publish_text(
                _snapshot_file_name(version), json.dumps(self.live_parts(version))
            )
        return commit

    def _pointers(self, label: str) -> Folder:
        digest = hashlib.sha256(label.encode()).hexdigest()
        return Folder(self._spark, f"{self._path}/labels/{digest}")


def _record(version: int) -> str:
    return f"{version:012d}.json"


def _snapshot_file_name(version: int) -> str:
    return f"{version:012d}.snapshot.json"
