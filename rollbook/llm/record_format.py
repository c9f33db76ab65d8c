"""The binary format of record files and their indexes. All numbers are little-endian.

A record file is a sequence of frames, so it can be read sequentially without the index:

    uint64  payload length
    uint32  masked CRC-32 of those eight bytes
    payload int64 document id, uint8 has-id flag, uint8 bytes per token id, the token ids
    uint32  masked CRC-32 of the payload

The index file has one `INDEX_ENTRY` per frame to support random access.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

# A frame's byte offset, its size in bytes, and the number of preceding token ids in its file.
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("tokens_before", "<i8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so it stays reliable for data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a token sequence as a frame, using two bytes per id unless any id needs four."""
    bytes_per_id = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next frame from the stream and return its document id and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size, "length"))
    payload = _read_and_verify(stream, length, "payload")
    doc_id, has_id, bytes_per_id = _PAYLOAD_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, token_ids


def _read_and_verify(stream: BinaryIO, size: int, field_name: str) -> bytes:
    data = stream.read(size)
    if len(data) < size or stream.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError(
            f"the {field_name} of a record is cut short or fails its checksum"
        )
    return data
