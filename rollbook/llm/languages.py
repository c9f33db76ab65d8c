"""Language identification with a bidirectional recurrent network over bytes.

The network processes the full text in consecutive windows and predicts language probabilities for
every byte, as in Kocmi and Bojar, "LanideNN", EACL 2017. Document probabilities are the mean over
letter bytes. Windows are batched across documents, so long texts cost no more per byte than short
ones, and inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from rollbook.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    build_list_array,
    concat_ranges,
    run_bounds,
    text_bytes,
)
from rollbook.llm.recurrent import PADDING, ByteNetwork, train_network

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPT_CHARACTERS = 250
_WINDOWS_PER_BATCH = 1024
_IS_LETTER_BYTE = np.array(
    [code >= 128 or chr(code).isalpha() for code in range(256)] + [False]
)
_RESULT_SCHEMA = "lang_pred string, score double, lang_scores map<string, double>"
_SPANS_SCHEMA = "lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network, which is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 8_000,
    units: int | None = None,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null language or no letters.

    Training uses one excerpt from each of at most `sample_size` rows, balanced across languages.
    Rows and excerpts are sampled by hashing the text, so the model does not depend on row order
    or partitioning. Each direction has `units` recurrent units, defaulting to two per language
    with a minimum of eight.
    """
    sample = _sample_balanced_excerpts(
        labelled.filter(col("lang").isNotNull()), sample_size, seed
    )
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, text_indices = _split_into_windows([bytes(row.excerpt) for row in sample])
    units = units or max(2 * len(languages), 8)
    network = train_network(windows.T, labels[text_indices], units, steps, seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, spans: bool = False
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `lang_scores` for every language in the model.

    If `spans` is set, `lang_spans` lists the byte ranges with the same predicted label, showing
    where a text switches language. Only `text` is read, without truncation. The result is `und`
    with score 0 if the text is null, the text has no letters, or the model has no languages. Ties
    are broken by language sort order. All rows are preserved, including duplicates, and existing
    columns with the same names as the outputs are overwritten.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> list:
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
        inputs = [
            text if scorable else b""
            for text, scorable in zip(texts.to_pylist(), is_scorable)
        ]
        scores, byte_labels = _pool_predictions(model, inputs, spans)
        key_indices = np.tile(np.arange(len(model.languages)), is_scorable.sum())
        offsets = pa.array(
            lengths_to_offsets(is_scorable * len(model.languages)), pa.int32()
        )
        return [
            label_names.take(
                np.where(is_scorable, scores.argmax(1), len(model.languages))
            ),
            scores.max(1),
            pa.MapArray.from_arrays(
                offsets, label_names.take(key_indices), scores[is_scorable].ravel()
            ),
            *(
                [_build_language_spans(inputs, byte_labels, label_names)]
                if spans
                else []
            ),
        ]

    schema = f"{_RESULT_SCHEMA}, {_SPANS_SCHEMA}" if spans else _RESULT_SCHEMA
    return with_arrow_columns(
        docs, [text_bytes(), _has_letter()], predict_batch, schema
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_balanced_excerpts(labelled: DataFrame, sample_size: int, seed: int) -> list:
    """Collect a deterministic sample of excerpts, balanced across languages.

    Each row gets a hash-based sort key between zero and its language's row count, and the rows
    with the lowest keys are selected.
    """
    rows = labelled.select("lang", "text")
    lang_counts = (
        rows.groupBy("lang").count().orderBy(desc("count"), "lang").limit(sample_size)
    )
    text_hash = pmod(xxhash64(lit(seed), "text"), 2**40)
    max_offset = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    excerpt = substring(
        "text", (text_hash % (max_offset + 1) + 1).cast("int"), _EXCERPT_CHARACTERS
    )
    eligible = rows.filter(_has_letter()).join(broadcast(lang_counts), "lang")
    eligible = eligible.select(
        (text_hash / 2**40 * col("count")).alias("draw"),
        "lang",
        excerpt.cast("binary").alias("excerpt"),
    )
    # Drop keys too high to be selected; otherwise every partition would return a full sample.
    candidates = eligible.filter(col("draw") <= 2 * sample_size)
    return candidates.orderBy("draw", "lang", "excerpt").limit(sample_size).collect()


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows (one per row, A-Z lower-cased) and each window's text index."""
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // WINDOW_BYTES)
    symbols = np.full(window_counts.sum() * WINDOW_BYTES, PADDING, np.int16)
    positions = concat_ranges(
        lengths_to_offsets(window_counts)[:-1] * WINDOW_BYTES, lengths
    )
    symbols[positions] = np.frombuffer(b"".join(texts).lower(), np.uint8)
    return symbols.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _pool_predictions(
    model: LanguageModel, texts: Sequence[bytes], return_labels: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language probabilities and, if `return_labels` is set, per-byte labels."""
    windows, text_indices = _split_into_windows(texts)
    totals = np.zeros((len(texts), max(len(model.languages), 1)))
    labels = [np.empty(0, np.int64)]
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        batch = np.ascontiguousarray(windows[batch_slice].T, np.intp)
        probabilities = model.network.probabilities(batch)
        np.add.at(
            totals,
            text_indices[batch_slice],
            (probabilities * _IS_LETTER_BYTE[batch]).sum(1).T,
        )
        if return_labels:
            labels.append(probabilities.argmax(0).T[windows[batch_slice] != PADDING])
    return totals / np.maximum(totals.sum(1, keepdims=True), 0.5), np.concatenate(
        labels
    )


def _build_language_spans(
    texts: Sequence[bytes], labels: np.ndarray, label_names: pa.Array
) -> pa.Array:
    text_bounds = lengths_to_offsets([len(text) for text in texts])
    span_bounds = np.union1d(run_bounds(labels), text_bounds)
    starts, ends = span_bounds[:-1], span_bounds[1:]
    list_offsets = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(list_offsets))
    fields = [
        starts - text_starts,
        ends - text_starts,
        label_names.take(labels[starts]),
    ]
    return build_list_array(
        list_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
