"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Documents and benchmark texts are tokenised the same way: A-Z is lower-cased, and every
non-alphanumeric ASCII character is a separator. Each sliding window of benchmark words becomes a
pattern in an automaton that scans each normalised document once. Matches are mapped back to
character offsets in the original text. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct

from rollbook.llm.batches import with_arrow_columns, text_bytes
from rollbook.llm.words import ALPHANUMERIC, Words, merge_spans
from rollbook.storage.scratch import materialize

BenchmarkItems = tuple[tuple[str | None, bytes], ...]

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 19,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark n-gram.

    Args:
        benchmark: `item_id` and the text columns in `fields`, such as a question and its answer.
        window: number of words per pattern. A shorter, non-empty field becomes a single pattern.
        automaton_bytes: size of each benchmark chunk that is broadcast and built into an automaton.
            The automaton uses about 400 times as much memory in each task. Larger benchmarks give
            the same result but need one pass over the documents per chunk.

    Returns:
        The documents with `n_words`, `n_hit`, `contaminated`, the matched `item_ids` as sorted
        strings, and `hit_spans`, the half-open word and character ranges of the matches in the
        original text. Null text has zero words. Benchmark rows with the same id count as one item,
        and items with a null id flag words but are not listed. All rows are preserved, including
        duplicates, and existing columns with the same names as the outputs are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    scanned = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "hit_spans": array().cast(_SPANS_TYPE),
        }
    )
    for chunk_index, items in enumerate(
        _chunk_benchmark(benchmark, fields, automaton_bytes)
    ):
        scanned = _scan_documents(
            materialize(scanned) if chunk_index else scanned, items, window
        )
    return scanned.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the input columns."""
    wrapped = docs.select("text", struct("*").alias("document"))
    scanned = find_contamination(wrapped, benchmark, **options)
    return scanned.filter(~col("contaminated")).select("document.*")


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[BenchmarkItems]:
    """Yield the benchmark texts in chunks of at most `max_bytes`.

    An oversized text gets its own chunk. At least one chunk is always yielded, even if empty.
    """
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in (
        texts.select("item_id", text_bytes()).distinct().toLocalIterator()
    ):
        item_bytes = len(text) + len(item_id or "")
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield tuple(chunk)
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += item_bytes
    yield tuple(chunk)


def _scan_documents(docs: DataFrame, items: BenchmarkItems, window: int) -> DataFrame:
    """Scan the documents for `items` and merge the matches with those from earlier passes."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def scan_batch(*columns: pa.Array) -> list:
        automaton = _build_automaton(broadcast_items.value, window)
        rows = zip(*(column.to_pylist() for column in columns))
        return list(zip(*(_scan_text(automaton, *row) for row in rows)))

    return with_arrow_columns(
        docs,
        [text_bytes(), col("item_ids"), col("hit_spans")],
        scan_batch,
        _RESULT_SCHEMA,
    )


class _Pattern:
    """Metadata for an automaton pattern: its word count and the ids of the items containing it."""

    __slots__ = ("n_words", "item_ids")

    def __init__(self, n_words: int):
        self.n_words = n_words
        self.item_ids: list[str] = []


@lru_cache(maxsize=1)
def _build_automaton(items: BenchmarkItems, window: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        words = text.translate(ALPHANUMERIC).split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            key = _join_with_spaces(words[start : start + length])
            if key not in automaton:
                automaton.add_word(key, _Pattern(length))
            if item_id is not None:
                automaton.get(key).item_ids.append(item_id)
    automaton.make_automaton()
    return automaton


def _join_with_spaces(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, item_ids: list, spans: list
) -> tuple:
    words = text.translate(ALPHANUMERIC).split()
    matches = list(automaton.iter(_join_with_spaces(words))) if len(automaton) else []
    if matches:
        patterns = {pattern for _, pattern in matches}
        item_ids = sorted(
            set(item_ids).union(*(pattern.item_ids for pattern in patterns))
        )
        spans = _to_original_spans(text, matches, spans)
    return (
        len(words),
        sum(span["end_word"] - span["first_word"] for span in spans),
        item_ids,
        spans,
    )


def _to_original_spans(
    text: bytes, matches: list, existing_spans: list[dict]
) -> list[dict]:
    """Map match end offsets in the normalised text to spans in the original text.

    The result is merged with `existing_spans`.
    """
    words = Words([text], ALPHANUMERIC)
    separator_offsets = np.cumsum(words.lengths + 1)
    end_words = (
        np.searchsorted(separator_offsets, [offset for offset, _ in matches]) + 1
    )
    first_words = end_words - [pattern.n_words for _, pattern in matches]
    first_words, end_words = merge_spans(
        np.array([*first_words, *(span["first_word"] for span in existing_spans)]),
        np.array([*end_words, *(span["end_word"] for span in existing_spans)]),
    )
    cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    first_bytes = words.starts - words.text_starts[0]
    last_bytes = first_bytes + words.lengths - 1
    char_starts = cumulative_chars[first_bytes[first_words]] - 1
    char_ends = cumulative_chars[last_bytes[end_words - 1]]
    return [
        {"first_word": first_word, "end_word": end_word, "start": start, "end": end}
        for first_word, end_word, start, end in zip(
            first_words, end_words, char_starts, char_ends
        )
    ]
