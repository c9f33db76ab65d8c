"""Encode texts as token ids, calling the `tokenizers` library only once per distinct word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.batches import lengths_to_offsets

_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 40
_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(256)])
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level models map bytes with no visible Latin-1 character to code points from U+0100 upward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks."""
    return TextEncoder(Tokenizer.from_str(definition))


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    For a byte-level tokenizer, texts are split into words at boundaries no token can span, and
    each word's ids are stored in a bounded cache. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._by_word = _preserves_word_boundaries(tokenizer)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids. Invalid UTF-8 becomes U+FFFD."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _find_token_boundaries(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        get_cached = self._remembered.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(
            [get_cached(word) or self._ask(word) for word in distinct_words],
            pa.large_binary(),
        )
        _, byte_offsets, ids = packed.take(words.indices).buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return id_offsets, np.frombuffer(ids, np.uint32, id_offsets[-1])

    def _ask(self, word: bytes) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(
                word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = [token.id for token in tokens]
        else:
            text = word.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if (
            len(word) <= _LONGEST_REMEMBERED
            and len(self._remembered) < _REMEMBERED_WORDS
        ):
            self._remembered[word] = packed
        return packed


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the gaps between bytes that are token boundaries regardless of context.

    These occur between a visible character and whitespace, between a letter and punctuation, and
    between a single newline and a letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(0x21) < 0x5E
    is_newline = data == 0x0A
    # No two-byte character from U+00C0 on is whitespace, and up to U+00FF all but two are letters.
    lead_indices = np.flatnonzero(data[:-1] - np.uint8(0xC3) < 0x1D)
    trail_indices = lead_indices[data[lead_indices + 1] & 0xC0 == 0x80] + 1
    is_visible[trail_indices] = True
    is_letter[trail_indices] = (data[trail_indices - 1] == 0xC3) & (
        data[trail_indices] | 0x20 != 0xB7
    )
    is_boundary = is_visible[:-1] & (is_newline[1:] | (data[1:] == 0x20))
    is_boundary[1:] |= is_boundary[:-1] & is_newline[1:-1] & is_letter[2:]
    word_ends = np.flatnonzero(is_letter[:-1] & is_visible[1:] & ~is_letter[1:])
    is_boundary[word_ends] = _IS_PUNCTUATION[data[word_ends + 1]]
    return is_boundary


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
