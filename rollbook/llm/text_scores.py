"""Score texts with a variable-order language model (a probabilistic suffix tree).

Spark counts words and then phrases of increasing length across all training texts. Every phrase
that occurs at least three times goes through the divergence test, regardless of corpus size. The
tree therefore grows with the corpus and is stored as a table. Its most frequent phrases are
broadcast and the rest are sharded. Bloom filters drop phrases that cannot match before each
shuffle, without affecting the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.llm.batches import with_arrow_columns, lengths_to_offsets, text_bytes
from rollbook.llm.context_tree import compute_phrase_gains
from rollbook.llm.packs import pack_array
from rollbook.llm.phrase_counts import phrase_counts, count_tokens
from rollbook.llm.phrase_lookup import sum_phrase_gains
from rollbook.llm.phrases import MIN_OCCURRENCES, START, PhraseFilter, Phrases
from rollbook.llm.tables import materialize_with_row_ids, short_lived_shuffles
from rollbook.operators.frames import union_all
from rollbook.storage.scratch import staged

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, rare binary"
)


@dataclass(frozen=True)
class TreeHead:
    """Broadcast part of the tree: totals, frequent phrases and a Bloom filter of all phrases."""

    n_tokens: int
    n_distinct: int
    depth: int
    frequent: pd.Index
    base_gains: np.ndarray
    gains: np.ndarray
    members: PhraseFilter

    def score(self, texts: Sequence[bytes]) -> list:
        """Return each text's total and known token counts, root and tree scores, and rare phrases.

        The scores are partial: the caller must look up the rare phrases and add their gains.
        """
        phrases = Phrases(texts)
        n_known, base_gains, gains = np.zeros((3, len(texts)))
        rare_keys, rare_text_indices = [], []
        positions = np.arange(len(phrases.owners))
        for length in range(1, self.depth + 2):
            fingerprints = phrases.fingerprints(length)
            positions = positions[self.members.may_hold(fingerprints[positions])]
            keys = fingerprints[positions]
            text_indices = phrases.owners[positions]
            head_indices = self.frequent.get_indexer(keys)
            is_rare = head_indices < 0
            rare_keys.append(keys[is_rare])
            rare_text_indices.append(text_indices[is_rare])
            head_indices = head_indices[~is_rare]
            text_indices = text_indices[~is_rare]
            gains += np.bincount(text_indices, self.gains[head_indices], len(texts))
            if length == 1:
                unigram_gains = self.base_gains[head_indices]
                n_known += np.bincount(text_indices, unigram_gains > 0, len(texts))
                base_gains += np.bincount(text_indices, unigram_gains, len(texts))
            # A phrase is in the tree only if its suffix (without the first token) is too.
            positions = positions[phrases.fingerprints(1)[positions] != START] - 1

        n_tokens = phrases.n_words + 1
        base_scores = base_gains - n_tokens * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        text_indices = np.concatenate(rare_text_indices)
        keys_by_text = np.concatenate(rare_keys)[
            np.argsort(text_indices, kind="stable")
        ]
        packed_rare_keys = pack_array(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            keys_by_text,
        )
        return [
            n_tokens,
            n_known.astype(np.int64),
            base_scores,
            base_scores + gains,
            packed_rare_keys,
        ]


@dataclass(frozen=True)
class TextModel:
    """The full tree from `compute_phrase_gains`, its broadcast head and the remaining tail rows."""

    tree: DataFrame
    head: TreeHead
    tail: DataFrame


def fit_text_model(
    docs: DataFrame, max_context: int = 4, head_size: int = 1_000_000
) -> TextModel:
    """Fit a model on the words of each `text`, with A-Z lower-cased and an end token appended.

    Words are split on ASCII whitespace. Null texts are treated as empty, and duplicate rows are
    counted each time. With no input rows, the vocabulary is empty and every text scores 0.

    Args:
        max_context: maximum context length in tokens.
        head_size: maximum number of phrases to broadcast. Does not affect the scores.
    """
    if head_size < 0:
        raise ValueError("head_size must not be negative")
    with short_lived_shuffles(docs.sparkSession), ExitStack() as stack:
        levels = _count_levels(docs.select(text_bytes()), max_context + 1, stack)
        unigrams = levels[0].where(col("phrase") != START)
        n_tokens, n_distinct = unigrams.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        depth = len(levels) - 1
        tree = compute_phrase_gains(union_all(levels), depth, n_tokens, n_distinct)
        is_frequent = col("count") > _find_head_count_threshold(tree, head_size)
        frequent = (
            tree.where(is_frequent).select("phrase", "base_gain", "gain").toArrow()
        )
        bloom_filter = PhraseFilter.of(tree)
    keys, *values = (column.to_numpy() for column in frequent.columns)
    head = TreeHead(n_tokens, n_distinct, depth, pd.Index(keys), *values, bloom_filter)
    return TextModel(tree, head, tree.where(~is_frequent))


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return the `doc_id` and whole-text scores for each row of `docs`.

    `score` is the text's log10 probability under the full tree, and `base_score` under the root
    (unigram) model. `n_tokens` includes the end token, and `n_known` counts the tokens seen in
    training. Null texts are treated as empty. Ids may be null or duplicated, and other columns
    are ignored.
    """
    broadcast_head = docs.sparkSession.sparkContext.broadcast(model.head)

    def score_batch(texts: pa.Array) -> list:
        return broadcast_head.value.score(texts.to_pylist())

    input_df = docs.select("doc_id", text_bytes())
    scored_df = with_arrow_columns(
        input_df, [col("text")], score_batch, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize_with_row_ids(scored_df.drop("text"), "row")
    tail_gains = sum_phrase_gains(
        partial_scores.selectExpr("row", "rare AS phrases"), model.tail
    )
    joined_df = partial_scores.join(tail_gains, "row", "left").fillna(
        0, ["n_seen", "base_gain", "gain"]
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + n_seen AS n_known",
        "base_score + base_gain AS base_score",
        "score + base_gain + gain AS score",
    )


def _count_levels(
    texts: DataFrame, max_length: int, stack: ExitStack
) -> list[DataFrame]:
    """Count all tokens, then recurring phrases by length, stopping at the first empty level."""
    levels = [stack.enter_context(staged(count_tokens(texts)))]
    (n_tokens,) = levels[0].selectExpr("coalesce(sum(count), 0)").first()
    while len(levels) < max_length:
        recurring = levels[-1].where(col("count") >= MIN_OCCURRENCES)
        bloom_filter = PhraseFilter.of(recurring)
        start_length = len(levels) + 1
        n_levels = _choose_levels_per_pass(
            recurring, bloom_filter, n_tokens, max_length - len(levels)
        )
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)
        counts = stack.enter_context(
            staged(
                phrase_counts(texts, n_tokens, start_length, broadcast_filter, n_levels)
            )
        )
        broadcast_filter.unpersist()
        pass_levels = (
            counts.where(col("length") == start_length + n) for n in range(n_levels)
        )
        non_empty_levels = [level for level in pass_levels if not level.isEmpty()]
        levels += non_empty_levels
        if len(non_empty_levels) < n_levels:
            break
    return [level.withColumn("length", lit(n)) for n, level in enumerate(levels, 1)]


def _choose_levels_per_pass(
    recurring: DataFrame, bloom_filter: PhraseFilter, n_tokens: int, max_levels: int
) -> int:
    """Choose how many levels to count in one pass while shuffling at most one phrase per token.

    A phrase is counted only at positions where its prefix passes the Bloom filter.
    """
    if max_levels == 1:
        return 1
    (n_positions,) = recurring.selectExpr("coalesce(sum(count), 0)").first()
    n_positions += (n_tokens - n_positions) * bloom_filter.error_rate()
    return min(max(int(n_tokens / max(n_positions, 1)), 1), max_levels)


def _find_head_count_threshold(tree: DataFrame, head_size: int) -> int:
    """Return the lowest count that at most `head_size` phrases exceed.

    The histogram is safe to collect: the number of distinct counts grows at most with the square
    root of the corpus size.
    """
    histogram = tree.groupBy("count").agg(F.count("*").alias("size")).collect()
    for count, n_phrases in sorted(histogram, reverse=True):
        head_size -= n_phrases
        if head_size < 0:
            return count
    return 0
