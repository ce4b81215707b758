"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from ordercast.errors import UnsupportedFormatError

# Magic numbers and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Provides random access to individual frames using the seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = source.seek(0, 2) - struct.calcsize(_FOOTER)
        footer = self._read(max(footer_start, 0), struct.calcsize(_FOOTER))
        if footer_start < 0 or not footer.endswith(struct.pack("<I", _SEEKABLE_MAGIC)):
            raise UnsupportedFormatError(
                "the bundle does not end in a seek table; it may have been cut off"
            )
        num_frames, flags, _ = struct.unpack(_FOOTER, footer)
        entry_format = _ENTRY + "I" * bool(flags & _CHECKSUM_FLAG)
        table_bytes = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, self._read(footer_start - table_bytes, table_bytes)
        )
        self._starts = list(accumulate((sizes[0] for sizes in entries), initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, frame_idx: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._starts[frame_idx : frame_idx + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)
