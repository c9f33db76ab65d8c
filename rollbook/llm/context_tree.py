"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Each node is a context (the last few tokens) with a next-token distribution. Its parent is the
context without its oldest token. The root holds the add-one smoothed unigram distribution.

The tree is stored as a table of phrases and their gains. A retained context scales its parent's
probabilities by its backoff weight, and each continuation (the context plus a next token) corrects
that estimate to its own probability. The log probability of a text is therefore its log probability
under the root plus the logs of these factors for every phrase it contains, summed in any order.

Every join key is a single unsalted fingerprint, because Spark sorts a single numeric key in linear
time. Joins with potentially skewed keys do not share their shuffle with any other step, so Spark
can split the skewed partitions.
"""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln, when

from rollbook.llm.phrases import MIN_OCCURRENCES, START
from rollbook.operators.frames import union_all
from rollbook.storage.scratch import materialize, staged

_DISCOUNT = 0.75


def compute_phrase_gains(
    counts: DataFrame, depth: int, n_tokens: int, vocab_size: int
) -> DataFrame:
    """Materialize one row per word, retained context, and continuation of a retained context.

    Each row has the `phrase`, its `count`, an `is_state` flag, its `base_gain` at the root relative
    to an unseen word, and its `gain` in the tree relative to the root. Gains are in log10.

    Args:
        counts: `phrase`, `length` and `count` of all tokens and recurring phrases, with the
            phrase minus its last token as `context` and minus its first token as `suffix`.
        depth: maximum context length in `counts`, in tokens.
    """
    words = counts.filter((col("length") == 1) & (col("phrase") != START))
    root_exprs = ("log10(count + 1) AS base_gain", "0D AS gain", "false AS is_state")
    word_gains = words.selectExpr("phrase", "count", *root_exprs)
    if not depth:
        return materialize(word_gains)
    with ExitStack() as stack:
        continuations = _compute_next_token_weights(counts, depth, stack)
        nodes = _build_context_nodes(
            counts, continuations, n_tokens + vocab_size + 1
        ).filter(_is_context_or_suffix_candidate(depth))
        contexts = stack.enter_context(
            staged(_apply_divergence_test(nodes, continuations, n_tokens))
        )
        states = _states(contexts, depth, stack)
        scales = states.selectExpr("context", "parent_count / count / backoff AS scale")
        retained = continuations.join(scales, "context")
        gains = [
            word_gains,
            states.selectExpr(
                "context phrase", "count", "log10(backoff) gain", "true is_state"
            ),
            retained.selectExpr(
                "phrase", "count", "log10(weight / inherited * scale) AS gain"
            ),
        ]
        by_phrase = (
            union_all(gains)
            .fillna({"base_gain": 0.0, "is_state": False})
            .groupBy("phrase")
        )
        return materialize(
            by_phrase.agg(
                *(F.max(name).alias(name) for name in ("count", "is_state")),
                *(F.sum(name).alias(name) for name in ("base_gain", "gain")),
            )
        )


def _is_context_or_suffix_candidate(depth: int) -> Column:
    """Return a predicate that excludes rare words and maximum-length phrases.

    Neither can be the context or suffix of a recurring phrase.
    """
    return (col("count") >= MIN_OCCURRENCES) & (col("length") <= depth)


def _compute_next_token_weights(
    counts: DataFrame, depth: int, stack: ExitStack
) -> DataFrame:
    """Add the `weight` of each phrase's last token given its `context`, and the `inherited` weight.

    Dividing these by the counts of the context and its parent, respectively, gives probabilities.
    Those counts are the same for all continuations of a context, so they are joined once per
    context, after the weights are summed.
    """
    suffixes = counts.filter(_is_context_or_suffix_candidate(depth)).selectExpr(
        "phrase suffix", "count suffix_count"
    )
    continuations = stack.enter_context(
        staged(counts.filter("length > 1").join(suffixes, "suffix"))
    )
    inherited = col("suffix_count") + when(col("length") == 2, 1.0).otherwise(
        -_DISCOUNT
    )
    return continuations.withColumns(
        {"weight": col("count") - _DISCOUNT, "inherited": inherited}
    )


def _build_context_nodes(
    counts: DataFrame, continuations: DataFrame, root_count: int
) -> DataFrame:
    """Return each phrase as a `context` with its `parent` (null for the root) and both counts."""
    node_exprs = ("phrase AS context", "length", "count")
    unigrams = counts.filter("length = 1").selectExpr(
        *node_exprs, f"{root_count}L AS parent_count"
    )
    ngrams = continuations.selectExpr(
        *node_exprs, "suffix_count AS parent_count", "suffix AS parent"
    )
    return union_all([unigrams, ngrams])


def _apply_divergence_test(
    nodes: DataFrame, continuations: DataFrame, n_tokens: int
) -> DataFrame:
    """Add each context's `backoff` weight and whether it `passes` the divergence test.

    Continuations get their discounted probabilities, and the remaining mass is distributed over all
    other tokens in proportion to the parent's distribution. A context passes if its KL divergence
    from the parent, summed over its occurrences, exceeds the description length of its
    continuations.
    """
    context_stats = continuations.groupBy("context").agg(
        expr("count(*) AS n_followers"),
        expr("sum(weight) AS weight"),
        expr("sum(inherited) AS inherited"),
        expr("sum(weight * ln(weight / inherited)) AS of_weights"),
    )
    backoff = expr("(1 - weight / count) / (1 - inherited / parent_count)")
    continuation_term = expr("of_weights + weight * ln(parent_count / count)")
    divergence = continuation_term + expr("count - weight") * ln(backoff)
    passes = divergence > col("n_followers") * math.log(n_tokens)
    return context_stats.join(nodes, "context").select(
        *nodes.columns, backoff.alias("backoff"), passes.alias("passes")
    )


def _states(contexts: DataFrame, depth: int, stack: ExitStack) -> DataFrame:
    """Return the contexts that pass the divergence test, along with all their ancestors."""
    levels = [contexts.filter((col("length") == depth) & col("passes"))]
    for length in range(depth - 1, 0, -1):
        parents = (
            levels[-1].selectExpr("parent AS context", "true AS is_parent").distinct()
        )
        level = contexts.filter(col("length") == length).join(
            parents, "context", "left"
        )
        level = level.filter("passes OR is_parent").drop("is_parent")
        levels.append(stack.enter_context(staged(level)))
    return union_all(levels)
