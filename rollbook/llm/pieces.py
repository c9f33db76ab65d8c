"""SentencePiece encoding and decoding, with deterministic BPE dropout.

The `sentencepiece` library is only used to read the model file. Its sampling uses a process-wide
random generator, so a retried task would produce different ids. Here, dropout for each candidate
merge is decided by a hash of the seed, the document id, the text position and the piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rollbook.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    build_list_array,
    list_parts,
    concat_ranges,
    text_bytes,
)
from rollbook.llm.merges import ABSORBED, MergeRules

_SPACE_MARK = "▁"
# Any Unicode normalisation, whitespace trimming or whitespace collapsing changes this string.
_NORMALISATION_PROBE = " ﬁ  Ａ\n"


def encode_pieces(
    docs: DataFrame, model_path: str | PathLike, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode to the original text).

    Each candidate merge is skipped with probability `dropout`. Use a different `seed` per epoch.
    Without dropout the ids match the `sentencepiece` library, except that a literal U+2581 uses
    byte fallback, because the library would decode it as a space.

    Null or empty text produces no ids. Rows with the same `doc_id` (including null) and text get
    the same ids. All rows are preserved, and existing columns with the output names are replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array, keys: pa.Array) -> list:
        vocabulary = _load_vocabulary(model.value)
        originals = texts.to_pylist()
        offsets, ids = vocabulary.encode(originals, keys.to_numpy(), dropout)
        decoded = vocabulary.decode(offsets, ids)
        lossless = [text == original for text, original in zip(decoded, originals)]
        return [build_list_array(offsets, ids), np.diff(offsets), lossless]

    inputs = [text_bytes(), xxhash64(lit(seed), col("doc_id").cast("long"))]
    return with_arrow_columns(
        docs, inputs, encode, "token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode_pieces(df: DataFrame, model_path: str | PathLike) -> DataFrame:
    """Decode `token_ids` into the `text` column.

    A null or empty array decodes to an empty string. Control ids, null elements and
    out-of-vocabulary ids are skipped.
    """
    model = _broadcast_model(df, model_path)

    def decode(token_ids: pa.Array) -> list:
        return [_load_vocabulary(model.value).decode(*list_parts(token_ids))]

    decoded = with_arrow_columns(
        df, [array_compact("token_ids")], decode, "text binary"
    )
    return decoded.withColumn("text", col("text").cast("string"))


def _broadcast_model(df: DataFrame, model_path: str | PathLike) -> Broadcast:
    content = Path(model_path).read_bytes()
    model = SentencePieceProcessor(model_proto=content)
    expected = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
    if model.normalize(_NORMALISATION_PROBE) != expected or not model.is_byte(
        model["<0x00>"]
    ):
        raise ValueError(
            "lossless encoding needs a model with byte fallback and no normalisation"
        )
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _load_vocabulary(content: bytes) -> PieceVocabulary:
    return PieceVocabulary(SentencePieceProcessor(model_proto=content))


class PieceVocabulary:
    """The vocabulary of a SentencePiece BPE model, indexed for batch encoding and decoding."""

    def __init__(self, model: SentencePieceProcessor):
        self._no_piece = len(model)
        self._byte_ids = np.array([model[f"<0x{byte:02X}>"] for byte in range(256)])
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._rules = MergeRules(pieces, len(model))
        self._character_ids = np.full(0x110000, self._no_piece, np.int32)
        piece_bytes = [b""] * (len(model) + 1)
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for text, (piece_id, _) in pieces.items():
            piece_bytes[piece_id] = text.encode()
            if len(text) == 1:
                self._character_ids[ord(text)] = piece_id
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def encode(
        self, texts: Sequence[bytes], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token ids. `keys` has one 64-bit seed per text."""
        # The model expects a leading space. The trailing sentinel prevents merges across texts.
        padded = [
            f" {text.decode(errors='surrogateescape')}." if text else "."
            for text in texts
        ]
        joined = "".join(padded)
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        char_ids = self._character_ids[code_points]
        char_ids[offsets[1:] - 1] = self._no_piece
        position_keys = concat_ranges(keys, np.diff(offsets)).view(np.uint64)
        symbols = self._rules.merge(char_ids, position_keys, dropout)
        symbols[offsets[1:] - 1] = ABSORBED

        positions = np.flatnonzero(symbols != ABSORBED)
        is_unknown = symbols[positions] == self._no_piece
        fallback_bytes = [
            joined[pos].encode(errors="surrogateescape")
            for pos in positions[is_unknown]
        ]
        repeats = np.ones(len(positions), np.int64)
        repeats[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(symbols[positions].astype(np.int32), repeats)
        ids[ids == self._no_piece] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return lengths_to_offsets(repeats)[np.searchsorted(positions, offsets)], ids

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """Decode each sequence of ids and remove its leading space."""
        lookup_ids = np.where((ids >= 0) & (ids < self._no_piece), ids, self._no_piece)
        _, offset_buffer, data_buffer = self._spellings.take(lookup_ids).buffers()
        joined = data_buffer.to_pybytes()
        text_offsets = np.frombuffer(offset_buffer, np.int64)[offsets]
        return [
            joined[start:end].removeprefix(b" ")
            for start, end in pairwise(text_offsets)
        ]
