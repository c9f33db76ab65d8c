"""Find boundaries that divide a file into self-contained splits of the same format.

Splitters stream over the bytes and track only quotes and brackets. They do not parse records, so
the same parsing rules apply regardless of file size or split boundaries.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.sources.csv_files import BYTE_ORDER_MARK

# Same grammar as the CSV reader, except that a quoted field only matches once its quote is closed.
_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_RECORD = rb"%b(?:,%b)*+\n" % (_FIELD, _FIELD)
_HEADER = re.compile(rb"(?:%b)?+(?:\r?\n)*+%b" % (BYTE_ORDER_MARK.encode(), _RECORD))
_RECORDS = re.compile(rb'(?:[^"]*\n|%b)*+' % _RECORD)
_OBJECT_SEPARATOR = re.compile(rb"\}[ \t\r\n]*,[ \t\r\n]*(?=\{)")
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURE = np.array([byte in b'[]{},"' for byte in range(256)])


class FileSplit(NamedTuple):
    """A byte range of a file, with the prefix and suffix needed to parse it independently."""

    start: int
    end: int
    opening: bytes = b""
    closing: bytes = b""


def cut_lines(file: pa.NativeFile, piece_bytes: int) -> Iterator[FileSplit]:
    """Split a file after line feeds."""
    start = 0
    for offset in _full_chunk_offsets(file, piece_bytes):
        if length := file.read_at(piece_bytes, offset).rfind(b"\n") + 1:
            yield FileSplit(start, offset + length)
            start = offset + length
    yield FileSplit(start, file.size())


def cut_characters(file: pa.NativeFile, piece_bytes: int) -> Iterator[FileSplit]:
    """Split a file at UTF-8 character boundaries."""
    start = 0
    for offset in range(piece_bytes, file.size(), piece_bytes):
        end = offset + re.match(rb"[\x80-\xbf]*", file.read_at(3, offset)).end()
        yield FileSplit(start, end)
        start = end
    yield FileSplit(start, file.size())


def cut_csv(file: pa.NativeFile, piece_bytes: int) -> Iterator[FileSplit]:
    """Split a CSV file at record boundaries, prepending the header to each split after the first."""
    start, header, buffer = 0, b"", b""
    for offset in _full_chunk_offsets(file, piece_bytes):
        buffer += file.read_at(piece_bytes, offset)
        if not header:
            if not (header_match := _HEADER.match(buffer)):
                continue
            header = header_match[0]
        if length := _RECORDS.match(buffer, 0 if start else len(header)).end():
            yield FileSplit(start, start + length, header if start else b"")
            start, buffer = start + length, buffer[length:]
    yield FileSplit(start, file.size(), header if start else b"")


def cut_json(
    file: pa.NativeFile, piece_bytes: int, envelopes: Collection[str]
) -> Iterator[FileSplit]:
    """Split between the objects of a top-level array or of an array under an envelope key.

    Brackets that are open at a boundary are closed in one split and reopened in the next. The
    document is valid if and only if all of its splits are valid.
    """
    start = 0
    prefix = b""
    scanner = _JsonStructureScanner()
    for offset in _full_chunk_offsets(file, piece_bytes):
        chunk = file.read_at(piece_bytes, offset)
        record_ends = scanner.advance(chunk, offset)
        separators = (
            _OBJECT_SEPARATOR.match(chunk, end - offset)
            for end in reversed(record_ends)
        )
        if (separator := next(filter(None, separators), None)) and (
            delimiters := scanner.around(file, envelopes)
        ):
            yield FileSplit(
                start, offset + separator.start() + 1, prefix, delimiters[1]
            )
            start = offset + separator.end()
            prefix = delimiters[0]
    yield FileSplit(start, file.size(), prefix)


class _JsonStructureScanner:
    """Incremental scanner that tracks the two outermost nesting levels of a JSON document."""

    def __init__(self):
        self._escaped = self._in_string = False
        self._depth = self._member_start = self._value_start = 0
        self._is_array: bool | None = None

    def advance(self, chunk: bytes, offset: int) -> np.ndarray:
        """Scan the next chunk and return the end offsets of elements in the latest record array."""
        masked_chunk = _ESCAPE.sub(b"__", b"_" + chunk[1:] if self._escaped else chunk)
        self._escaped = masked_chunk.endswith(b"\\")
        data = np.frombuffer(masked_chunk, np.uint8)
        positions = np.flatnonzero(_IS_STRUCTURE[data])
        is_quote = data[positions] == ord('"')
        positions = positions[
            ~is_quote & ((np.cumsum(is_quote) + self._in_string) % 2 == 0)
        ]
        self._in_string ^= bool(is_quote.sum() % 2)
        if not len(positions):
            return positions

        tokens = data[positions]
        positions = positions + offset
        depth_deltas = _DEPTH_CHANGE[tokens]
        depths = self._depth + np.cumsum(depth_deltas)
        self._depth = depths[-1]
        if self._is_array is None:
            self._is_array = tokens[0] == ord("[")
        if self._is_array:
            return positions[(depth_deltas < 0) & (depths == 1)]
        self._member_start = positions[(depth_deltas >= 0) & (depths == 1)].max(
            initial=self._member_start
        )
        self._value_start = positions[(depth_deltas > 0) & (depths == 2)].max(
            initial=self._value_start
        )
        return positions[
            (depth_deltas < 0) & (depths == 2) & (positions > self._member_start)
        ]

    def around(
        self, file: pa.NativeFile, envelopes: Collection[str]
    ) -> tuple[bytes, bytes] | None:
        """Return the prefix and suffix of the latest array, or None if it is not a record array."""
        if self._is_array:
            return b"[", b"]"
        length = max(self._value_start - self._member_start, 0)
        member_prefix = file.read_at(length, self._member_start + 1)
        try:
            (key,) = json.loads(b"{" + member_prefix + b"]}")
        except ValueError:
            return None
        return (b"{" + member_prefix, b"]}") if key in envelopes else None


def _full_chunk_offsets(file: pa.NativeFile, piece_bytes: int) -> range:
    """Return the offsets of all chunks except the last, which needs no split boundary."""
    return range(0, file.size() - piece_bytes, piece_bytes)
