import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import tables
from rollbook.llm.batches import slice_batches, rebatch_by_group
from rollbook.llm.words import (
    ALPHANUMERIC,
    CASE_SENSITIVE,
    Words,
    merge_spans,
    phrase_fingerprints,
)
from tests.llm.corpus import bare_words, spaced_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(st.text(st.sampled_from("aB1 \n\v.é\x00\x85😀")), min_size=1, max_size=4)
)
def test_tokenization_matches_reference_regexes(texts):
    for mode, reference_tokenizer in (
        (CASE_SENSITIVE, spaced_words),
        (ALPHANUMERIC, bare_words),
    ):
        words = Words([text.encode() for text in texts], mode)
        assert words.counts.tolist() == [
            len(reference_tokenizer(text)) for text in texts
        ]
        actual = [word.decode() for word in words.to_arrow().to_pylist()]
        assert actual == [word for text in texts for word in reference_tokenizer(text)]


def test_word_fingerprint_depends_on_every_byte():
    words = {
        b"a" * size + suffix
        for size in range(1, 80)
        for suffix in (b"", b"b", b"\x00", b"ba")
    }
    first, second = np.split(
        Words([b" ".join(words)] * 2, CASE_SENSITIVE).fingerprints(), 2
    )
    assert first.tolist() == second.tolist()
    assert len(set(first)) == len(words)


@hypothesis_settings
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40), st.integers(1, 9))
def test_phrase_fingerprints_match_only_for_equal_ngrams(words, length):
    hashes = phrase_fingerprints(
        Words([b" ".join(words)], CASE_SENSITIVE).fingerprints(), length
    )
    ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_slice_batches_splits_by_size_at_row_boundaries():
    batch = pa.record_batch({"text": [b"aaaa", None, b"b" * 50, b"cc", b"dd"]})
    assert [batch_slice.num_rows for batch_slice in slice_batches([batch], 20)] == [
        3,
        1,
        1,
    ]


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert list(zip(starts, ends)) == [(0, 7), (9, 10)]


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    def has_broadcast_hint(n_rows):
        lookup_df, row_count = tables.materialize_lookup(spark.range(n_rows))
        assert row_count == n_rows
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    assert has_broadcast_hint(10) and not has_broadcast_hint(100)
