import random
from collections import Counter

import pytest

from rollbook.llm import repeats
from rollbook.llm.repeats import remove_repeats
from tests.llm.corpus import (
    to_multiset,
    make_document,
    replace_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    spaced_words,
)


def remove_repeats_brute_force(rows, length):
    texts = [spaced_words(row["text"]) for row in rows]
    ngrams_per_doc = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for row, words, doc_ngrams in zip(rows, texts, ngrams_per_doc):
        removed_indices = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(length)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield row["doc_id"], len(words), len(removed_indices), kept_text


def collect_removal_results(result_df):
    for row in result_df.collect():
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed
        yield row.doc_id, row.n_words, row.n_removed, " ".join(
            spaced_words(row.kept_text)
        )


def test_matches_brute_force_around_min_length_and_on_edge_cases(spark):
    texts = [
        f"{generate_text(i, (i, length).__repr__())} <{i} {generate_text(length, length)} {i}>"
        for length in (34, 35, 36, 80)
        for i in range(3)
    ]
    texts += [
        generate_text(70, "whole"),
        generate_text(50, "whole"),
        generate_text(70, "whole").upper(),
    ]
    texts += [
        generate_text(200, "near"),
        replace_words(generate_text(200, "near"), 20, 100, 136, 171),
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "a b c " * 13,
        f"{generate_text(40, 'own')} | {generate_text(40, 'own')}",
    ]
    texts += [
        " ".join(generate_text(120_000, "long").split()[-40:]),
        "short copy",
        "short copy",
    ]
    rows = [
        make_document(i, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    result_df = remove_repeats(create_documents_df(spark, rows, clashing=True))
    assert to_multiset(collect_removal_results(result_df)) == to_multiset(
        remove_repeats_brute_force(rows, 35)
    )


@pytest.mark.parametrize("length, group_size", [(1, 1000), (9, 1), (16, 6)])
def test_matches_brute_force_when_partition_prefixes_must_be_extended(
    spark, like_a_cluster, length, group_size
):
    rng = random.Random(length)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randrange(70))) for _ in range(80)
    ]
    texts += [f"{i} {generate_text(30, 'common')} {i % 7}" for i in range(80)]
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    result_df = remove_repeats(create_documents_df(spark, rows), length, group_size)
    assert to_multiset(collect_removal_results(result_df)) == to_multiset(
        remove_repeats_brute_force(rows, length)
    )


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [
        make_document(1, " A\tb  x y z\nc\n"),
        make_document(2, "x\ny z"),
        make_document(3, " q  r "),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, [*rows, make_document(4, None)]), min_words=3
    )
    assert to_multiset(result_df, "doc_id", "kept_text") == to_multiset(
        [(1, " A\tb  c\n"), (2, ""), (3, " q  r "), (4, None)]
    )


def test_no_subtree_exceeds_the_group_size(spark):
    leaves_df = spark.range(900).selectExpr(
        "id AS text_id",
        "0 AS start",
        "least(id, 300) AS symbol0",
        "least(id, 600) AS after",
    )
    partitioned_rows = repeats._partition_by_prefix(
        leaves_df, ["symbol0"], 50
    ).collect()
    assert sorted(row.text_id for row in partitioned_rows) == list(range(900))
    assert max(Counter(row.root for row in partitioned_rows).values()) <= 50
    assert all(row.n_common == row.text_id // 300 for row in partitioned_rows)
