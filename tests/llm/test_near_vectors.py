import math

import numpy as np
import pyarrow as pa

from rollbook.llm.near_vectors import HashTables, find_near_vector_groups
from tests.llm.corpus import to_multiset, compute_component_ids

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "keys": pa.int32()}
)


def create_vectors_df(spark, ids, vectors):
    return spark.createDataFrame(
        pa.table([ids, vectors, [None] * len(ids)], schema=VECTOR_SCHEMA)
    )


def make_vector_with_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def find_near_vectors_brute_force(ids, vectors):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    components = compute_component_ids(ids, np.argwhere(is_similar))
    return [
        (i, n - 1, c, i == c)
        for i, n, c in zip(ids, is_similar.sum(1).tolist(), components)
    ]


def test_link_counts_and_components_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    tight_center, loose_center, *vectors = rng.standard_normal((40, 16))
    vectors += (
        [make_vector_with_cosine(tight_center, 0.999, rng) for _ in range(60)]
        + [tight_center] * 20
        + [tight_center * 5]
    )
    vectors += [make_vector_with_cosine(tight_center, 0.902, rng) for _ in range(5)]
    vectors += [make_vector_with_cosine(loose_center, 0.95, rng) for _ in range(40)]
    for _ in range(12):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.92, rng))
    vectors += [
        make_vector_with_cosine(vectors[0], 0.9001, rng),
        make_vector_with_cosine(vectors[1], 0.8999, rng),
    ]
    ids = rng.permutation(len(vectors)).tolist()

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [math.nan] * 16,
        [math.inf] * 16,
    ] * 2
    edge_cases = {
        (1000, 1, 1000, True): [1e300, 1e300],
        (1001, 1, 1000, False): [1e-300, 1e-300],
        (None, 0, None, True): [1.0, 1.0, 0.0],
        **{
            (2000 + i, 0, 2000 + i, True): vector
            for i, vector in enumerate(invalid_vectors)
        },
    }
    vectors_df = create_vectors_df(
        spark, ids + [row[0] for row in edge_cases], vectors + list(edge_cases.values())
    )
    groups_df = find_near_vector_groups(vectors_df, recall=1 - 1e-7, block_size=16)
    assert to_multiset(groups_df.collect()) == to_multiset(
        [*find_near_vectors_brute_force(ids, vectors), *edge_cases]
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1500, 64))
    cosines = [0.901] * 1000 + [0.899] * 500
    neighbors = [
        make_vector_with_cosine(vector, cosine, rng)
        for vector, cosine in zip(originals, cosines)
    ]
    groups_df = find_near_vector_groups(
        create_vectors_df(spark, list(range(3000)), [*originals, *neighbors])
    )
    linked_rows = groups_df.filter("n_links > 0 AND vec_id >= 1500").collect()
    assert all(
        row.component_id == row.vec_id - 1500 < 1000 and row.n_links == 1
        for row in linked_rows
    )
    assert len(linked_rows) / 1000 >= 0.97


def test_projection_and_table_counts_grow_with_vector_count():
    small, large = (HashTables.sized_for(n, 0.9, 0.99, seed=0) for n in (10**4, 10**8))
    assert small.n_projections < large.n_projections and small.n_tables < large.n_tables
