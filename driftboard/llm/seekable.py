"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class SeekableWriter:
    """Buffers whole records into frames of about ``frame_bytes``; a longer record gets its own."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []
        self.bytes_written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self.bytes_written += self._file.write(compressed)
            self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Provides random access to individual frames using the seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.seek(file.size() - struct.calcsize(_FOOTER))
        self.n_frames, flags, magic = struct.unpack(_FOOTER, file.read())
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain Zstandard seek table")
        table_bytes = self.n_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_start - table_bytes)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, stop = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
