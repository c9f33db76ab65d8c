"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table
quantizes a few Gaussian projections into intervals, whose combination determines a vector's bucket
(Datar, Immorlica, Indyk and Mirrokni, SoCG 2004). Cosine similarity is computed within buckets, and
each pair is counted only in the first table where it collides.

Vectors within half the threshold angle of the same leader form a clique. Its link counts follow
from its size, so large near-duplicate groups need no pair enumeration or pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    when,
    xxhash64,
)

from rollbook.llm import buckets
from rollbook.llm.batches import (
    Batches,
    with_arrow_columns,
    build_list_array,
    list_parts,
    map_batches,
    rebatch_by_group,
)
from rollbook.llm.tables import materialize_with_row_ids
from rollbook.llm.words import combine_hashes
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize

# In units of the threshold distance. Four is a near-optimal trade-off of tables vs. comparisons.
_INTERVAL_WIDTH = 4.0
# Target number of unrelated vectors each vector collides with per table, regardless of data size.
_RANDOM_COLLISIONS_PER_BUCKET = 64
_TABLE_SHIFT, _DIMENSION_SHIFT = 32, 44


@dataclass(frozen=True)
class HashTables:
    """Random-projection LSH tables. Each task regenerates the projections from the seed."""

    n_tables: int
    n_projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> HashTables:
        """Choose enough projections to keep buckets small, then enough tables to meet `recall`."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _INTERVAL_WIDTH * distance
        log_reduction = math.log(max(n_vectors / _RANDOM_COLLISIONS_PER_BUCKET, 1))
        n_projections = max(
            math.ceil(
                -log_reduction / math.log(_collision_probability(width / math.sqrt(2)))
            ),
            6,
        )
        recall_per_table = _collision_probability(_INTERVAL_WIDTH) ** n_projections
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table))
        if n_tables >> (_DIMENSION_SHIFT - _TABLE_SHIFT):
            raise ValueError(f"this threshold and recall would need {n_tables} tables")
        return cls(n_tables, n_projections, width, seed)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 32-bit bucket key for each vector and table."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = np.ones((len(vectors), self.n_tables), np.uint64)
        for _ in range(self.n_projections):
            projected = unit_vectors @ rng.standard_normal(
                (vectors.shape[1], self.n_tables)
            )
            intervals = np.floor(projected / self.width + rng.random(self.n_tables))
            keys = combine_hashes(keys, intervals.astype(np.int64).view(np.uint64))
        return keys.astype(np.int32)


def find_near_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors`.

    Args:
        vectors: a DataFrame with `vec_id` and an `embedding` array. Other columns are ignored.
        threshold: the minimum cosine similarity for a link, computed in double precision. Pairs
            below it are never linked.
        recall: the probability of finding a pair exactly at the threshold. Recall is higher for
            more similar pairs.
        block_size: the number of bucket members on each side of a tile.

    `n_links` is the number of other rows directly linked to the row. `component_id` is the smallest
    ID in its connected component, and `kept` is true if it equals the row's own ID. Vectors that
    are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Duplicate rows are linked to each other. A group whose IDs are
    all null has a null `component_id`.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    input_df = vectors.select(
        col("vec_id").cast("long"), _valid_vector_or_null("embedding").alias("vector")
    )
    distinct_vectors = input_df.dropna(subset="vector").groupBy("vector")
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    tables = HashTables.sized_for(input_df.count(), threshold, recall, seed)
    nodes = materialize_with_row_ids(
        _with_hash_keys(
            distinct_vectors.orderBy("first_id", xxhash64("vector")), tables
        ),
        "node",
    )

    shared_buckets = buckets.filter_shared_buckets(_assign_lsh_buckets(nodes))
    cliques = materialize(
        _find_cliques(buckets.find_candidate_leaders(shared_buckets), nodes, threshold)
    )
    payload = nodes.select("node", "copies", "vector", "keys")
    members = buckets.filter_multi_label_buckets(
        buckets.with_labels(shared_buckets, cliques)
    )
    tiles = buckets.assign_tiles(members, payload, block_size)
    cross_links = materialize(_count_cross_clique_links(tiles, threshold))

    labels = buckets.merge_connected_labels(
        cliques, cross_links.selectExpr("label AS a", "linked_label AS b")
    )
    node_sizes = nodes.select("node", "first_id", "copies")
    results = buckets.with_component_ids(
        _with_link_counts(node_sizes, cliques, cross_links), labels
    )
    results = nodes.select("node", "vector").join(results, "node")
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(input_df, results, ["vector"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share an interval of width `ratio` * distance."""
    tail = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - tail


def _valid_vector_or_null(col_name: str) -> Column:
    is_finite = forall(col_name, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(col_name, lambda x: x != 0), col(col_name))


def _to_scaled_doubles(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds, float64 values and norms of the rescaled vectors.

    Scaling by powers of two is exact and prevents overflow and underflow when squaring.
    """
    bounds, values = list_parts(vectors)
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
    values = np.ldexp(values, np.repeat(-exponents, np.diff(bounds)))
    return bounds, values, np.sqrt(np.add.reduceat(values * values, bounds[:-1]))


def _with_hash_keys(nodes: DataFrame, tables: HashTables) -> DataFrame:
    def hash_vectors(vectors: pa.Array) -> list:
        bounds, values, _ = _to_scaled_doubles(vectors)
        dimensions = np.diff(bounds)
        keys = np.empty((len(vectors), tables.n_tables), np.int32)
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            keys[indices] = tables.keys(
                values[bounds[indices, None] + np.arange(dimension)]
            )
        return [
            build_list_array(
                np.arange(len(vectors) + 1) * tables.n_tables, keys.ravel()
            )
        ]

    return with_arrow_columns(nodes, [col("vector")], hash_vectors, "keys array<int>")


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Assign bucket IDs that encode the hash key, table index and vector dimension."""
    keys_df = nodes.selectExpr("node", "size(vector) AS dimension", "keys")
    keys_df = keys_df.selectExpr(
        "node", "dimension", "posexplode(keys) AS (position, key)"
    )
    high_bits = f"dimension * {1 << _DIMENSION_SHIFT} + position * {1 << _TABLE_SHIFT}"
    return keys_df.selectExpr(
        f"{high_bits} + pmod(key, {1 << _TABLE_SHIFT}) AS bucket", "node"
    )


def _find_cliques(
    candidate_leaders: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def compute_cosines(vectors: pa.Array, leader_vectors: pa.Array) -> list:
        (bounds, left, left_norms), (_, right, right_norms) = _to_scaled_doubles(
            vectors
        ), _to_scaled_doubles(leader_vectors)
        return [np.add.reduceat(left * right, bounds[:-1]) / (left_norms * right_norms)]

    leaders = nodes.selectExpr("node AS leader", "vector AS leader_vector")
    pairs = lookup_join(
        candidate_leaders.join(nodes.select("node", "vector"), "node"),
        leaders,
        ["leader"],
    )
    pairs = with_arrow_columns(
        pairs, [col("vector"), col("leader_vector")], compute_cosines, "cosine double"
    )
    return pairs.filter(col("cosine") >= half_angle_cosine).selectExpr(
        "node", "leader AS label"
    )


def _count_cross_clique_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and smallest reachable label for each linked node in each tile."""

    def count_links(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_group(batches, buckets.TILE_KEY):
            copies = batch["copies"].to_numpy()
            labels = batch["label"].to_numpy()
            n_links, min_labels = np.zeros(len(labels), np.int64), labels.copy()
            for a, b in _find_new_links(batch, threshold):
                src = np.concatenate([a, b])
                dst = np.concatenate([b, a])
                np.add.at(n_links, src, copies[dst])
                while np.any(min_labels[a] != min_labels[b]):
                    np.minimum.at(min_labels, src, min_labels[dst])
            columns = (batch["node"].to_numpy(), n_links, labels, min_labels)
            yield [column[n_links > 0] for column in columns]

    return map_batches(
        tiles, count_links, "node long, n_links long, label long, linked_label long"
    )


def _find_new_links(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked pairs in each tile.

    Pairs that belong to the same clique or collided in an earlier table are skipped.
    """
    bounds, values, norms = _to_scaled_doubles(batch["vector"])
    labels = batch["label"].to_numpy()
    keys = batch["keys"].flatten().to_numpy().reshape(len(labels), -1)
    table_indices = batch["bucket"].to_numpy() % (1 << _DIMENSION_SHIFT) >> _TABLE_SHIFT

    def to_matrix(rows: slice) -> np.ndarray:
        return values[bounds[rows.start] : bounds[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    for left, right in buckets.iter_tile_blocks(batch):
        is_similar = (
            to_matrix(left) @ to_matrix(right).T / (norms[left, None] * norms[right])
            >= threshold
        )
        a, b = np.nonzero(is_similar & (labels[left, None] != labels[right]))
        if len(a):
            pairs = np.array([a + left.start, b + right.start])
            pairs = pairs[:, pairs[0] < pairs[1]]
            for earlier_keys in keys.T[: table_indices[left.start]]:
                pairs = pairs[:, earlier_keys[pairs[0]] != earlier_keys[pairs[1]]]
            yield tuple(pairs)


def _with_link_counts(
    nodes: DataFrame, cliques: DataFrame, cross_links: DataFrame
) -> DataFrame:
    members = buckets.with_component_ids(nodes, cliques)
    cross_link_counts = cross_links.groupBy("node").agg(
        F.sum("n_links").alias("across")
    )
    n_links = col("component_size") - 1 + coalesce("across", lit(0))
    return members.join(cross_link_counts, "node", "left").select(
        *nodes.columns, n_links.alias("n_links")
    )
