"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from bateia.llm.arrays import lengths_to_offsets

# Magic numbers and record layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEAD = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a seek table or frame is corrupt or truncated."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Compresses a stream of bytes into frames of `frame_bytes` uncompressed bytes each."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 1):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending, self._table = b"", bytearray()

    def write(self, content: bytes) -> None:
        """Append bytes to the stream."""
        content = self._pending + content
        aligned_size = len(content) - len(content) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_frame(content[start : start + self._frame_bytes])
        self._pending = content[aligned_size:]

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._write_frame(self._pending)
        table = self._table + _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(_TABLE_HEAD.pack(_SKIPPABLE_MAGIC, len(table)) + table)

    def _write_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Reads byte ranges of the stream, decompressing and verifying only the frames they overlap."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = self._read_table().T
        self._in_file = lengths_to_offsets(compressed_sizes)
        self._in_stream = lengths_to_offsets(uncompressed_sizes)
        self._last_number, self._last_frame = -1, b""

    def read(self, start: int, length: int) -> bytes:
        """Read `length` bytes at offset `start` of the uncompressed stream."""
        if start + length > self._in_stream[-1]:
            raise CorruptFileError("the file ends before the requested range")
        first_frame = self._in_stream.searchsorted(start, "right") - 1
        content = b"".join(
            map(
                self._frame,
                range(first_frame, self._in_stream.searchsorted(start + length)),
            )
        )
        offset_in_frame = start - self._in_stream[first_frame]
        return content[offset_in_frame : offset_in_frame + length]

    def _read_table(self) -> np.ndarray:
        footer_offset = self._file.seek(0, io.SEEK_END) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read_at(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end with a seek table that has checksums"
            )
        size = num_frames * _ENTRY.size
        return np.frombuffer(self._read_at(footer_offset - size, size), "<u4").reshape(
            -1, 3
        )

    def _read_at(self, position: int, size: int) -> bytes:
        if position < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._file.seek(position)
        return self._file.read(size)

    def _frame(self, frame_index: int) -> bytes:
        if frame_index != self._last_number:
            start, end = self._in_file[frame_index : frame_index + 2].tolist()
            try:
                content = self._decompressor.decompress(
                    self._read_at(start, end - start)
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame_index} cannot be decompressed"
                ) from error
            if _checksum(content) != self._checksums[frame_index]:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._last_number, self._last_frame = frame_index, content
        return self._last_frame
