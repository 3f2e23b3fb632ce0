"""Direct file I/O from tasks, for file names or record framing that Spark's writers cannot produce.

Paths are local paths or URIs of a file system PyArrow supports, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream and atomically publish the file on success.

    Each task attempt writes to its own hidden temporary file and renames it, so retried or
    speculative attempts leave exactly one complete file.
    """
    filesystem, fs_path = _resolve(folder)
    filesystem.create_dir(fs_path)
    tmp_path = f"{fs_path}/.{uuid.uuid4().hex}.attempt"
    try:
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=2**16
        ) as stream:
            yield stream
        filesystem.move(tmp_path, f"{fs_path}/{name}")
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(tmp_path)
        raise


def iter_key_groups(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key``, streaming each group in slices to bound memory use."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            run_ends = pc.run_end_encode(chunk[key]).run_ends.to_pylist()
            yield from (
                chunk[start:stop] for start, stop in zip([0, *run_ends], run_ends)
            )

    return groupby(iter_slices(), lambda chunk: chunk[key][0].as_py())


def encode_lines(lines: pa.Array) -> bytes:
    """Encode strings as LF-terminated UTF-8 lines."""
    return b"\n".join(
        [*lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    local_path = re.sub(r"\Afile:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", path), safe=":/@"))
