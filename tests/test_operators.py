"""Tests for generic operators, checked against plain Python on small synthetic datasets."""

import random
import statistics

import pytest

from rollbook.operators.components import (
    connected_components,
    connected_components_by_link,
)
from rollbook.operators.frames import create_literal_df
from rollbook.operators.histograms import median, build_cumulative_histogram
from rollbook.operators.keyed import find_existing_keys, top_n_per_key, upsert
from rollbook.operators.skew import find_hot_keys, lookup_join
from tests.support import collect_rows

PAIR_COLUMNS = {"a": "int", "b": "int"}


def find_components_by_label_propagation(edges):
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in labels:
        for a, b in edges:
            if a != b:
                labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(950, 1050)]
    random_edges = [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:5] + [(5000, 5000)]
    components_df = connected_components(create_literal_df(spark, edges, PAIR_COLUMNS))
    assert collect_rows(components_df) == find_components_by_label_propagation(edges)


def test_connected_components_exclude_null_links_and_isolated_nodes(spark):
    memberships_df = create_literal_df(
        spark, [(1, None), (2, None), (3, 7), (4, 8), (5, 8)], PAIR_COLUMNS
    )
    assert collect_rows(connected_components_by_link(memberships_df, "a", ["b"])) == [
        (4, 4),
        (5, 4),
    ]


def test_histogram_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-3, 4) for _ in range(size)] for size in range(1, 13)
    }
    df = create_literal_df(
        spark, [(a, b) for a, values in groups.items() for b in values], PAIR_COLUMNS
    )
    medians_df = (
        build_cumulative_histogram(df, ["a"], "b").groupBy("a").agg(median("b"))
    )
    assert dict(medians_df.collect()) == {
        a: statistics.median(values) for a, values in groups.items()
    }


def test_top_n_per_key_keeps_all_rows_in_groups_smaller_than_n(spark):
    df = create_literal_df(spark, [(1, 9), (1, 7), (1, 8), (2, 5)], PAIR_COLUMNS)
    assert collect_rows(top_n_per_key(df, ["a"], ["b"], 2, "no")) == [
        (1, 7, 1),
        (1, 8, 2),
        (2, 5, 1),
    ]


def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(spark):
    target_df = create_literal_df(spark, [(1, 10), (2, 20)], PAIR_COLUMNS)
    batch_df = create_literal_df(spark, [(2, None), (3, 30)], PAIR_COLUMNS)
    assert collect_rows(upsert(target_df, batch_df, ["a"])) == [
        (1, 10),
        (2, None),
        (3, 30),
    ]
    assert collect_rows(
        find_existing_keys(target_df, batch_df.union(batch_df), ["a"])
    ) == [(2,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [[], [0, 5, 99]])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    df = spark.range(300).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id % 7), 6) AS a", "id % 50 AS b"
    )
    lookup_df = create_literal_df(
        spark, [(0, 1), (0, 2), (1, 3), (None, 4)], {"a": "bigint", "c": "int"}
    )
    joined_df = lookup_join(df, lookup_df, ["a"], how, hot)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "a", how))


def test_find_hot_keys_detects_keys_that_cause_partition_skew(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS value"
    )
    assert set(find_hot_keys(df, "value")) == {0, None}
    assert find_hot_keys(df.limit(0), "value") == []
