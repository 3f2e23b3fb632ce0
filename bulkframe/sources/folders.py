"""Directory utilities for any Spark-supported file system, and write-once Parquet checkpoints."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from bulkframe.errors import BulkError, TargetError

# Non-data files left by writers: markers, checksums and incomplete output.
_METADATA_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|(common_|spark_)?metadata|started_.*|committed_.*)|\..*\.(crc|attempt)"
)

_open_steps: ContextVar[list[OwnedFolder]] = ContextVar("open_steps")


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time, to the second."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise BulkError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bulkframe-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return this application's scratch path for ``purpose`` under the checkpoint directory."""
    return (
        f"{shared_folder(spark)}/bulkframe/{spark.sparkContext.applicationId}/{purpose}"
    )


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the temporary checkpoints that `save` created inside the block.

    DataFrames derived from those checkpoints must not be used afterwards.
    """
    checkpoints: list[OwnedFolder] = []
    token = _open_steps.set(checkpoints)
    try:
        yield
    finally:
        _open_steps.reset(token)
        for checkpoint in checkpoints:
            checkpoint.discard()


def save(
    df: DataFrame, path: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in a new directory and read it back.

    This is how the library truncates lineage. The result survives executor loss, supports column
    pruning, and gives Spark an accurate size for broadcast decisions. Without a ``path``, it is
    written under the checkpoint directory and deleted when the enclosing `temporary_steps` block
    exits, or at application exit if there is none. The result is bound to the ``reader`` session,
    which defaults to the session of ``df``.
    """
    spark = df.sparkSession
    if path is None:
        checkpoint = OwnedFolder(spark, scratch_folder(spark, "steps"))
        checkpoints = _open_steps.get(None)
        if checkpoints is not None:
            checkpoints.append(checkpoint)
        saved_df = save(df, checkpoint.path, reader)
        if checkpoints is None:
            checkpoint.discard_at_exit()
        return saved_df
    df.write.parquet(path)
    return (reader or spark).read.schema(df.schema).parquet(path)


def list_hidden_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the hidden paths under a directory that Spark's readers skip, as ``file_id``."""
    paths = pa.array(Folder(spark, directory).hidden_paths(), pa.string())
    return spark.createDataFrame(pa.table({"file_id": paths}))


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions left sparse by a filter, to avoid writing small files."""
    return df.hint("rebalance")


class Folder:
    """Minimal Hadoop FileSystem wrapper for directory operations and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._make_path(self._path, name))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def create(self) -> str:
        """Create the directory and return its fully qualified path. Fail if it is not empty."""
        if self.names():
            raise TargetError(f"the folder {self._path} is not empty")
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def hidden_paths(self) -> list[str]:
        """Recursively list paths whose name starts with ``_`` or ``.``, except writer metadata."""
        if self._path.getName().startswith(("_", ".")) and self.is_file():
            return [str(self._files.makeQualified(self._path).toUri())]
        hidden, parent_glob = [], self._path
        while self._files.globStatus(self._make_path(parent_glob, "*")):
            matches = self._files.globStatus(self._make_path(parent_glob, "[_.]*"))
            paths = (status.getPath() for status in matches)
            hidden += [
                str(p.toUri())
                for p in paths
                if not _METADATA_FILE_PATTERN.fullmatch(p.getName())
            ]
            parent_glob = self._make_path(parent_glob, "[!_.]*")
        return hidden

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a file in the directory as UTF-8 text."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        tmp, dest = (
            self._make_path(self._path, n) for n in (f".{unique_name()}.attempt", name)
        )
        stream = self._files.create(tmp, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(tmp, dest)
        finally:
            self._files.delete(tmp, False)

    def _claim(self, tmp: object, dest: object) -> bool:
        try:
            # A local rename would overwrite an existing file, whereas a hard link fails.
            if self._files.getUri().getScheme() == "file":
                link_args = (
                    self._files.pathToFile(path).toPath() for path in (dest, tmp)
                )
                getattr(self._jvm, "java.nio.file.Files").createLink(*link_args)
            elif not self._files.rename(tmp, dest):
                raise BulkError(f"could not publish {dest}")
        except (BulkError, Py4JJavaError):
            if self._files.exists(dest):
                return False
            raise
        return True


class OwnedFolder(Folder):
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = unique_name()
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
