"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from lakemart.llm.arrays import sizes_to_offsets

# Format constants: magic numbers for the two skippable frames (metadata and seek table) and the footer, and the
# footer flag indicating that the seek table includes checksums.
NOTE_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEAD = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEAD, magic, len(payload)) + payload


class FrameWriter:
    """Appends frames to a stream. Call :meth:`finish` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the file metadata, which standard decompression skips, followed by the seek table."""
        self._write(
            _pack_skippable_frame(NOTE_MAGIC, self._compressor.compress(metadata)), b""
        )
        footer = struct.pack(_FOOTER, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Provides random access to frames using the seek table. ``sizes`` holds each frame's decompressed size."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = file.seek(0, 2) - struct.calcsize(_FOOTER)
        n_entries, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_pos, footer_pos + struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_pos = footer_pos - n_entries * struct.calcsize(_ENTRY)
        frame_sizes, sizes, self._checksums = (
            np.frombuffer(self._read(table_pos, footer_pos), "<u4").reshape(-1, 3).T
        )
        self._offsets = sizes_to_offsets(frame_sizes).tolist()
        self.sizes = sizes[:-1]
        if self._offsets[-1] + struct.calcsize(_SKIPPABLE_HEAD) != table_pos:
            raise CorruptFileError("the seek table does not fit the length of the file")

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its size and checksum. No other frame is read."""
        content = self._decompress(self._offsets[index], self._offsets[index + 1])
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"frame {index} does not match the seek table")
        return content

    def note(self) -> bytes:
        """Return the file metadata written by :meth:`FrameWriter.finish`."""
        return self._decompress(
            self._offsets[-2] + struct.calcsize(_SKIPPABLE_HEAD), self._offsets[-1]
        )

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {start} is damaged: {error}"
            ) from error

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(end - start)
