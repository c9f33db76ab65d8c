from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import buckets, set_sketch
from rollbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    to_multiset,
    make_document,
    replace_words,
    create_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    compute_component_ids,
    spaced_words,
)


def find_near_duplicates_brute_force(rows, shingle_size):
    texts = [spaced_words(lower(row["text"])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (n_common := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_common
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
    ]
    ids = [row["doc_id"] for row in rows]
    components = compute_component_ids(ids, edges)
    return [
        (i, len(shingles), c, i == c)
        for i, shingles, c in zip(ids, shingle_sets, components)
    ]


def make_near_duplicate_corpus():
    """Build duplicates, a chain, a loose cluster, pairs at and just below the threshold, and boilerplate."""
    texts = [generate_text(60, "copied")] * 20 + [
        generate_text(60, "copied").upper().replace(" ", "\n\t")
    ]
    texts += [
        replace_words(generate_text(100, "chain"), *range(5, 5 + 5 * step, 5))
        for step in range(0, 18, 2)
    ]
    texts += [
        replace_words(generate_text(90, "cloud"), 7 * i % 90, i // 4, word=i // 9)
        for i in range(40)
    ]
    for seed in range(12):
        texts += [generate_text(43, seed), generate_text(53 + seed % 2, seed)]
    texts += [
        f"{generate_text(60, 'boilerplate')} {generate_text(4 + i, f'own {i}')}"
        for i in range(40)
    ]
    texts += ["a b c", "A  b c", "a b", "a b c d"]
    return [
        make_document(997 * i % 1009, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, like_a_cluster):
    rows = make_near_duplicate_corpus()
    config = SimilarityConfig(shingle_words=4, block_size=8)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows, clashing=True), config
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        find_near_duplicates_brute_force(rows, 4)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = make_near_duplicate_corpus()
    docs = create_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        (row["doc_id"], row["text"], "mine")
        for row, (*_, is_kept) in zip(rows, find_near_duplicates_brute_force(rows, 5))
        if is_kept
    }
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text", "text_key") == to_multiset(
        expected
    )


def test_pairs_with_different_labels_appear_in_exactly_one_small_tile(spark):
    bucket_df = spark.range(600).selectExpr("1L AS bucket", "id AS node")
    labels_df = spark.range(560).selectExpr("id AS node", "0L AS label")
    members_df = buckets.filter_multi_label_buckets(
        buckets.with_labels(bucket_df, labels_df)
    )
    tiled_df = buckets.assign_tiles(members_df, bucket_df.select("node"), 20)
    (batch,) = tiled_df.toArrow().combine_chunks().to_batches()
    nodes, pairs = batch["node"].to_pylist(), []
    for left, right in buckets.iter_tile_blocks(batch):
        assert right.stop - left.start < 80
        pairs += {
            (min(a, b), max(a, b)) for a in nodes[left] for b in nodes[right] if a != b
        }
    assert sorted(pairs) == [(a, b) for a, b in combinations(range(600), 2) if b >= 560]


def build_sketches(*sets, n_registers=200):
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return set_sketch.sketch_sets(
        np.concatenate(sets), set_indices, len(sets), n_registers
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    for split, end in ((1, 2), (3, 700), (20_000, 50_000), (0, 10)):
        first, second = build_sketches(elements[:split], elements[split // 2 : end])
        assert (
            set_sketch.merge(first, second) == build_sketches(elements[:end])[0]
        ).all()


@pytest.mark.parametrize(
    "first_only, second_only, both", [(0, 20, 80), (50, 50, 400), (9, 60, 31)]
)
def test_joint_jaccard_estimate_maximizes_likelihood(first_only, second_only, both):
    union_size = first_only + second_only + both
    samples = np.random.default_rng(1).integers(0, 2**64, (300, union_size), np.uint64)
    sizes = (
        np.full(300, n_exclusive + both) for n_exclusive in (first_only, second_only)
    )
    joint = set_sketch.JointLikelihood(
        build_sketches(*samples[:, : first_only + both]),
        build_sketches(*samples[:, first_only:]),
        *sizes,
    )
    estimate = joint.estimate()
    assert estimate.mean() == pytest.approx(both / union_size, abs=0.01)
    assert (
        joint.log_likelihood(estimate) >= joint.log_likelihood(both / union_size) - 0.01
    ).all()
    assert joint.may_reach(0.8).tolist() == [both / union_size >= 0.8] * 300
