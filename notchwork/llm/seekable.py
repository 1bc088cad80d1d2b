"""The token file format: one Zstandard frame per document, followed by a seek table.

Files follow the Zstandard seekable format, so ``zstd -d`` outputs the raw little-endian token ids. The layout is:

* one frame per document;
* the document index, a skippable frame with the bytes per token id, then each document's id and a not-null flag;
* the seek table, a skippable frame with each preceding frame's compressed size, uncompressed size and checksum.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, flag and layouts of the seekable format. The index uses an unassigned skippable-frame magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
INDEX_MAGIC = 0x184D2A50
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_HEADER_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends documents to a stream, using ``width`` bytes per token id. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, width: int, level: int = 3):
        self._stream, self._width = stream, width
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._width}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        entries = np.array(
            [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids],
            INDEX_ENTRY_DTYPE,
        )
        index = bytes([self._width]) + entries.tobytes()
        self._write_frame(
            _build_skippable_frame(INDEX_MAGIC, xxhash.xxh64_digest(index) + index), b""
        )
        seek_table = np.array(self._frames, SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(
            FOOTER_FORMAT, len(self._frames), CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Reads a file's seek table and document index eagerly, and document frames on demand.

    ``doc_ids`` lists the documents in file order, and ``starts`` holds the token offset of each.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, os.SEEK_END) - struct.calcsize(FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(FOOTER_FORMAT))
        )
        if magic != FOOTER_MAGIC or flags != CHECKSUM_FLAG or n_frames == 0:
            raise CorruptFileError("The file does not end in a seek table")
        table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_size, table_size), SEEK_ENTRY_DTYPE
        )
        self._ends = np.cumsum(self._frames["compressed"], dtype=np.int64)
        payload = self._frame(n_frames - 1)[struct.calcsize(FRAME_HEADER_FORMAT) :]
        digest, index = payload[:8], payload[8:]
        if digest != xxhash.xxh64_digest(index):
            raise CorruptFileError("The document index does not match its checksum")
        self._width = index[0]
        entries = np.frombuffer(index[1:], INDEX_ENTRY_DTYPE).tolist()
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id in entries]
        n_tokens = self._frames["plain"][:-1].astype(np.int64) // self._width
        self.starts = np.cumsum(n_tokens) - n_tokens

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index``."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != self._frames[
            frame_index
        ].item()[1:]:
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._width}")

    def _frame(self, frame_index: int) -> bytes:
        size = int(self._frames["compressed"][frame_index])
        return self._read(int(self._ends[frame_index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
