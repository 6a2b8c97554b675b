"""Reader and writer for token id files in the Zstandard seekable format, with one frame per document.

    frame of document 0 | frame of document 1 | … | index frame | seek table

The seek table lists each frame's compressed size, uncompressed size and checksum. The index is a skippable frame that
stores the token id width in bytes and the document ids. Any Zstandard decoder can decompress the whole file to raw
little-endian token ids; `TokenFile` provides random access to individual documents.
"""

import struct
from array import array
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format. The index uses the first number reserved for skippable frames.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


def write_frames(
    sink: BinaryIO,
    documents: Iterable[tuple[int, np.ndarray]],
    id_bytes: int,
    level: int,
) -> dict:
    """Write one or more (document id, tokens) pairs and return the file's manifest metadata."""
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids = array("q")
    seek_table = bytearray()
    n_tokens = 0
    for doc_id, tokens in documents:
        uncompressed = tokens.astype(f"<u{id_bytes}").tobytes()
        frame = compressor.compress(uncompressed)
        sink.write(frame)
        doc_ids.append(doc_id)
        seek_table += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        n_tokens += len(tokens)

    index_payload = bytes([id_bytes]) + np.asarray(doc_ids, "<i8").tobytes()
    index_frame = _build_skippable_frame(
        _INDEX_MAGIC, index_payload + struct.pack("<I", _checksum(index_payload))
    )
    seek_table += struct.pack(_ENTRY, len(index_frame), 0, _checksum(b""))
    seek_table += struct.pack(
        _FOOTER, len(doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
    )
    sink.write(index_frame + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))
    return {
        "first_id": doc_ids[0],
        "last_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }


class TokenFile:
    """Random-access reader for an open token file. Frame `i` holds document `doc_ids[i]` at token offset `starts[i]`."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        file_size = source.seek(0, 2)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(file_size - _FOOTER_BYTES, file_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptTokenFileError("the file does not end in a seek table")
        seek_table = self._read(
            file_size - _FOOTER_BYTES - n_frames * _ENTRY_BYTES,
            file_size - _FOOTER_BYTES,
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(n_frames, 3).T.astype(np.int64)
        )
        self._offsets = np.concatenate([[0], np.cumsum(compressed_sizes)])

        index = self._frame(n_frames - 1)[_HEADER_BYTES:]
        if struct.pack("<I", _checksum(index[:-4])) != index[-4:]:
            raise CorruptTokenFileError("the index does not match its checksum")
        self._id_bytes = index[0]
        self.doc_ids = np.frombuffer(index[1:-4], "<i8")
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._id_bytes

    def tokens(self, frame_index: int) -> np.ndarray:
        """Read, decompress and verify one frame."""
        try:
            uncompressed = zstandard.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"document {self.doc_ids[frame_index]} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptTokenFileError(
                f"document {self.doc_ids[frame_index]} does not match its checksum"
            )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._offsets[frame_index + 1])
        )

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("the file is too short")
        self._source.seek(start)
        return self._source.read(stop - start)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
