import numpy as np
import pytest

from rollbook.llm.phrases import PhraseFilter, sort_phrases


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("spread", [50, 1 << 63])
def test_phrases_are_sorted_stably_even_if_only_their_lowest_bits_differ(size, spread):
    rng = np.random.default_rng(0)
    phrases = rng.choice(rng.integers(-spread, spread, 300), size)
    sorted_phrases, sort_indices = sort_phrases(phrases)
    assert sorted_phrases.tolist() == sorted(phrases.tolist())
    assert sort_indices.tolist() == np.argsort(phrases, kind="stable").tolist()


def test_sharded_filter_has_no_false_negatives_and_low_false_positive_rate(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("rollbook.llm.phrases._SLOTS_PER_SHARD", 64)
    phrases_df = spark.range(4000).selectExpr("xxhash64(id) AS phrase")
    phrase_filter = PhraseFilter.of(phrases_df)
    assert phrase_filter.may_hold(phrases_df.toArrow()["phrase"].to_numpy()).all()
    assert 0 < phrase_filter.error_rate() < 0.02
