"""Serialize and parse WARC records and Zstandard-compressed WARC archives.

An archive may begin with a skippable frame containing a raw or compressed dictionary. Each record
is a separate frame compressed with that dictionary, so it can be decoded independently.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO

import zstandard

from bulkframe.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    FRAME_MAGIC,
    SKIPPABLE_HEADER,
    SKIPPABLE_HEADER_BYTES,
    SKIPPABLE_MAGICS,
    FrameFile,
)

# Valid versions and header fields required by the WARC standard, for all records and by type.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

DICTIONARY_BYTES = 2**16
TRAINING_BYTES = 2**21

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**12


class CorruptArchiveError(ValueError):
    """A record or frame is malformed. The message names the failed check, never the content."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None ``fields`` and adding the ``block`` digest and length."""
    digest = format_digest(hashlib.sha1(block).digest())
    headers = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    return b"\r\n".join([VERSIONS[-1], *lines]) + _BLANK_LINE + block + _BLANK_LINE


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its header fields (keyed by lowercase name) and payload."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    _require(version in VERSIONS, "bad_version")
    fields = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        _require(bool(name and colon), "bad_header")
        fields[name.lower()] = value.strip()
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        _require(name in fields, f"missing_{name}")

    block = body[: -len(_BLANK_LINE)]
    content_length = fields["content-length"]
    length_matches = bool(content_length) and content_length.lstrip("0") == str(
        len(block)
    ).lstrip("0")
    _require(length_matches and body.endswith(_BLANK_LINE), "bad_length")
    _require(
        _matches_digest(block, fields.get("warc-block-digest")), "bad_block_digest"
    )

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _require(
            _matches_digest(payload, fields.get("warc-payload-digest")),
            "bad_payload_digest",
        )
    return fields, payload


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int = 3) -> int:
    """Write an archive with a dictionary trained on its first records. Return the record count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(samples, level)
    if dictionary is not None:
        content = dictionary.as_bytes()
        stream.write(
            struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(content)) + content
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for record in chain(samples, records):
        stream.write(compressor.compress(record))
        count += 1
    return count


class ArchiveReader:
    """Iterate over an archive's decompressed frames. ``offset`` is the start of the current frame.

    A corrupt frame raises `CorruptArchiveError`; iterating again resumes after it. To read a split,
    pass its ``start`` and ``stop`` offsets and the offset of the preceding ``dictionary`` frame.
    ``start`` must be a frame boundary.
    """

    def __init__(
        self,
        stream: BinaryIO,
        max_frame_bytes: int,
        start: int = 0,
        stop: int | None = None,
        dictionary: int | None = None,
    ):
        self.offset = self._next = start
        self._file = FrameFile(stream)
        self._stop = self._file.size if stop is None else min(stop, self._file.size)
        self._max_frame_bytes = max_frame_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        if dictionary is not None:
            # A corrupt dictionary is reported by the split that contains it.
            with suppress(CorruptArchiveError):
                self._skip(dictionary, self._file.following(dictionary))

    def __iter__(self) -> Iterator[bytes]:
        while self._next < self._stop:
            self.offset, self._next = self._next, self._file.following(self._next)
            if self._file.magic_at(self.offset) in SKIPPABLE_MAGICS:
                end = self._skip(self.offset, self._next)
            else:
                frame, end = self._decode(self.offset, self._next)
                yield frame
            if end < self._next:
                self.offset = end
                raise CorruptArchiveError("bad_frame")

    def _skip(self, start: int, stop: int) -> int:
        """Return a skippable frame's end offset, loading any dictionary in it for later frames."""
        is_dictionary = self._file.magic_at(start) == DICTIONARY_MAGIC
        if is_dictionary:
            self._decompressor = zstandard.ZstdDecompressor()
        data_start = start + SKIPPABLE_HEADER_BYTES
        _require(data_start <= stop, "cut_off")
        _, size = struct.unpack(SKIPPABLE_HEADER, self._file.read(start, data_start))
        _require(size <= self._max_frame_bytes, "too_large")
        end = data_start + size
        _require(end <= stop, "cut_off")
        if is_dictionary:
            is_compressed = self._file.magic_at(data_start) == FRAME_MAGIC
            content = (
                self._decode(data_start, end)[0]
                if is_compressed
                else self._file.read(data_start, end)
            )
            self._decompressor = _create_decompressor(content)
        return end

    def _decode(self, start: int, stop: int) -> tuple[bytes, int]:
        """Decompress the frame at ``start`` and return its content and end offset."""
        _require(self._file.magic_at(start) == FRAME_MAGIC, "bad_frame")
        decoded = bytearray()
        try:
            decoder = self._decompressor.decompressobj()
            while not decoder.eof:
                compressed = self._file.read(start, min(start + _READ_BYTES, stop))
                _require(bool(compressed), "cut_off")
                start += len(compressed)
                decoded += decoder.decompress(compressed)
                _require(len(decoded) <= self._max_frame_bytes, "too_large")
        except zstandard.ZstdError as error:
            raise CorruptArchiveError("bad_frame") from error
        return bytes(decoded), start - len(decoder.unused_data)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise CorruptArchiveError("bad_dictionary") from error


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        return None


def _matches_digest(content: bytes, expected: str | None) -> bool:
    """Verify a base32 or hex digest. Missing digests and unsupported algorithms always pass."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())


def _require(condition: bool, error_code: str) -> None:
    if not condition:
        raise CorruptArchiveError(error_code)
