"""Commit log tests: concurrency, idempotency labels and read cost independent of history size."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pytest

from bulkframe import ConflictError
from bulkframe.sources.commit_log import SNAPSHOT_INTERVAL, Commit, CommitLog
from bulkframe.sources.folders import Folder


def make_append_commit(part: object, label: str | None = None) -> Commit:
    return Commit([str(part)], [], 1, label)


def test_concurrent_appends_get_unique_versions_and_deduplicate_by_label(
    spark, tmp_path
):
    def append(writer_id: int) -> Commit:
        label = "once" if writer_id % 2 else None
        return CommitLog(spark, str(tmp_path)).append(
            make_append_commit(writer_id, label)
        )

    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(append, range(16)))
    log = CommitLog(spark, str(tmp_path))
    assert results[1::2] == [log.find("once")] * 8
    assert sorted(log.live_parts(log.version())) == sorted(
        {commit.added[0] for commit in results}
    )
    assert log.version() == 9


def test_commit_on_stale_version_raises_conflict(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append(make_append_commit("first"), based_on=0)
    with pytest.raises(ConflictError):
        log.append(make_append_commit("second", "late"), based_on=0)
    assert (log.version(), log.find("late")) == (1, None)


def test_crash_between_label_and_commit_writes_commits_nothing(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).append(make_append_commit("lost", "monday"))
    next(tmp_path.glob("*.json")).unlink()
    log = CommitLog(spark, str(tmp_path))
    assert log.find("monday") is None
    log.append(make_append_commit("other"))
    assert log.find("monday") is None
    assert log.append(make_append_commit("again", "monday")) == log.find("monday")


def test_reads_do_not_scan_full_history(spark, tmp_path, monkeypatch):
    num_commits = 20 * SNAPSHOT_INTERVAL - 1
    for version in range(1, num_commits + 1):
        commit = Commit([f"{version}"], [f"{version - 2}"], 1)
        (tmp_path / f"{version:012d}.json").write_text(json.dumps(asdict(commit)))
    for label in ("snapshot", "latest"):
        CommitLog(spark, str(tmp_path)).append(make_append_commit(label, label))

    fs_calls = []
    for name in ("has", "read_text"):
        method = getattr(Folder, name)
        monkeypatch.setattr(
            Folder, name, lambda *args, m=method: fs_calls.append(args) or m(*args)
        )
    log = CommitLog(spark, str(tmp_path))
    assert (log.find("snapshot").added, log.find("absent")) == (["snapshot"], None)
    assert len(fs_calls) == 2
    assert log.live_parts(log.version()) == [
        f"{num_commits - 1}",
        f"{num_commits}",
        "snapshot",
        "latest",
    ]
    assert len(fs_calls) < 30
