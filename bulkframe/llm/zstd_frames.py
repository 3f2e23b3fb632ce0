"""Locate Zstandard frame boundaries from headers (RFC 8878) without decompressing.

The next frame's offset depends only on the bytes from the current frame onward. Tasks can therefore
scan byte ranges in parallel, and two scans that reach the same offset agree from that point on.
"""

from __future__ import annotations

import io
import re
import struct
from typing import BinaryIO

import zstandard

# Zstandard magic numbers, including the one WARC reserves for dictionary frames.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Zstandard header sizes and flags.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8
_MAGIC_BYTES = 4
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_CHECKSUM_FLAG = 0b100
_REPEATED_BYTE_BLOCK, _RESERVED_BLOCK = 1, 3

_ANY_MAGIC = re.compile(
    b"|".join(
        re.escape(struct.pack("<I", magic))
        for magic in (FRAME_MAGIC, *SKIPPABLE_MAGICS)
    )
)
_SEARCH_BYTES = 2**14
_WINDOW_BYTES = 2**22
_LOOK_BACK_BYTES = 2**17


class FrameFile:
    """A seekable stream of Zstandard frames with a bounded read buffer."""

    def __init__(self, stream: BinaryIO):
        self.size = stream.seek(0, io.SEEK_END)
        self._stream = stream
        self._window_start, self._window = 0, b""

    def read(self, start: int, stop: int) -> bytes:
        """Read bytes from ``start`` up to ``stop`` or EOF, whichever comes first."""
        stop = min(stop, self.size)
        if start >= stop:
            return b""
        if start < self._window_start or stop > self._window_start + len(self._window):
            # Buffer earlier bytes too: a frame is scanned for its size, then reread for decoding.
            self._window_start = self._stream.seek(max(start - _LOOK_BACK_BYTES, 0))
            self._window = self._stream.read(stop - self._window_start + _WINDOW_BYTES)
        return self._window[start - self._window_start : stop - self._window_start]

    def magic_at(self, offset: int) -> int:
        """Read the four bytes at ``offset`` as a little-endian integer."""
        return int.from_bytes(self.read(offset, offset + _MAGIC_BYTES), "little")

    def search(self, start: int, stop: int) -> int:
        """Return the offset of the first magic number in ``[start, stop)``, or ``stop`` if none."""
        for offset in range(start, stop, _SEARCH_BYTES):
            if match := _ANY_MAGIC.search(
                self.read(offset, offset + _SEARCH_BYTES + _MAGIC_BYTES)
            ):
                return min(offset + match.start(), stop)
        return stop

    def following(self, offset: int) -> int:
        """Return the start of the frame after the one at ``offset``, or the file size at EOF.

        If the headers point to neither, treat them as corrupt and resync at the next magic number.
        """
        end = self._stated_end(offset)
        if end and (
            end == self.size or _ANY_MAGIC.match(self.read(end, end + _MAGIC_BYTES))
        ):
            return end
        return self.search(offset + 1, self.size)

    def walk(self, start: int, stop: int) -> tuple[int, int | None]:
        """Scan consecutive frames from ``start`` that begin before ``stop``.

        Returns the end offset of the last frame and the offset of the last dictionary, if any.
        """
        dict_offset = None
        while start < min(stop, self.size):
            if self.magic_at(start) == DICTIONARY_MAGIC:
                dict_offset = start
            start = self.following(start)
        return start, dict_offset

    def _stated_end(self, offset: int) -> int | None:
        header = self.read(offset, offset + SKIPPABLE_HEADER_BYTES)
        if len(header) < SKIPPABLE_HEADER_BYTES:
            return None
        magic, length = struct.unpack(SKIPPABLE_HEADER, header)
        if magic != FRAME_MAGIC:
            return offset + len(header) + length if magic in SKIPPABLE_MAGICS else None
        end = offset + zstandard.frame_header_size(header)
        while block_header := self.read(end, end + _BLOCK_HEADER_BYTES):
            bits = int.from_bytes(block_header, "little")
            is_last = bits & 1
            block_type = bits >> 1 & 3
            length = bits >> 3
            if block_type == _RESERVED_BLOCK or length > zstandard.BLOCKSIZE_MAX:
                break
            end += _BLOCK_HEADER_BYTES + (
                1 if block_type == _REPEATED_BYTE_BLOCK else length
            )
            if is_last:
                return end + (
                    _CHECKSUM_BYTES if header[_MAGIC_BYTES] & _CHECKSUM_FLAG else 0
                )
        return None
