import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.batches import text_bytes
from rollbook.llm.phrase_counts import _sum_pair_counts, phrase_counts
from rollbook.llm.phrases import PhraseFilter, Phrases
from rollbook.llm.words import _ODD_MULTIPLIER


@pytest.fixture
def any_halves(spark):
    return spark.sparkContext.broadcast(PhraseFilter(np.array([-1])))


@pytest.mark.parametrize("length", [2, 5])
def test_counts_are_exact_across_slices_packs_and_shards(
    spark, any_halves, like_a_cluster, monkeypatch, length
):
    monkeypatch.setattr("rollbook.llm.phrase_counts._TOKENS_PER_TASK", 3000)
    monkeypatch.setattr("rollbook.llm.phrase_counts._TOKENS_PER_SHARD", 1000)
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(60))
        for _ in range(400)
    ]
    texts += ["again " * 70_000, "", "", ""]
    expected = Counter()
    for text in texts:
        phrases = Phrases([text.encode()])
        subphrases = phrases.fingerprints(length - 1).tolist()
        expected.update(
            zip(subphrases, subphrases[1:], phrases.fingerprints(length).tolist())
        )

    texts_df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        text_bytes()
    )
    counts_df = phrase_counts(texts_df, 36_000, length, any_halves)
    actual = counts_df.select("context", "suffix", "phrase", "count").collect()
    assert sorted(actual) == sorted((*key, n) for key, n in expected.items() if n >= 3)


def test_partition_count_scales_with_corpus_size(spark, any_halves):
    texts_df = spark.range(1).selectExpr("'one two' AS text").select(text_bytes())
    count_dfs = (
        phrase_counts(texts_df, n_tokens, 2, any_halves)
        for n_tokens in (1 << 27, 1 << 29)
    )
    n_partitions_small, n_partitions_large = (
        df.rdd.getNumPartitions() for df in count_dfs
    )
    assert n_partitions_large == 4 * n_partitions_small


def test_pairs_with_colliding_fingerprints_are_counted_separately():
    contexts = np.arange(100, dtype=np.uint64) % 2
    suffixes = (1 - contexts) * _ODD_MULTIPLIER
    pairs = (contexts.view(np.int64), suffixes.view(np.int64))
    actual_contexts, _, totals, phrases = _sum_pair_counts(
        *pairs, np.ones(100, np.int64)
    )
    assert phrases[0] == phrases[1]
    assert (actual_contexts.tolist(), totals.tolist()) == ([0, 1], [50, 50])


def test_multiple_phrase_lengths_are_counted_exactly_in_one_pass(
    spark, any_halves, like_a_cluster
):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=i % 30)) for i in range(200)]
    expected = Counter(
        (length, phrase)
        for text in texts
        for length in (3, 4, 5)
        for phrase in Phrases([text.encode()]).fingerprints(length).tolist()
    )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        text_bytes()
    )
    counts_df = phrase_counts(texts_df, 3000, 3, any_halves, levels=3)
    actual = counts_df.select("length", "phrase", "count").collect()
    assert sorted(actual) == sorted((*key, n) for key, n in expected.items() if n >= 3)
