"""Near-duplicate text detection using SetSketch LSH and exact verification.

1. Sketch the shingles of each distinct text and hash each band of registers to an LSH bucket.
2. Compare each text with its leader. This resolves large near-duplicate groups in linear time.
3. Compare texts that share a bucket but still have different labels, tile by tile. Each tile emits
   only the edges needed to connect its members.

Both comparison stages prefilter pairs by the joint likelihood of their registers, then verify the
remaining candidates against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    substring,
    xxhash64,
)

from rollbook.llm import buckets, set_sketch
from rollbook.llm.batches import (
    Batches,
    with_arrow_columns,
    build_list_array,
    map_batches,
    text_bytes,
    get_unique_column_name,
    rebatch_by_group,
)
from rollbook.llm.set_sketch import JointLikelihood
from rollbook.llm.shingles import (
    count_shared_shingles,
    hash_shingles,
    build_shingle_set,
)
from rollbook.llm.tables import materialize_with_row_ids, materialize_lookup, text_key
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize, materialize_and_count

_SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking texts, and LSH settings for candidate generation.

    Attributes:
        shingle_words: the number of words per shingle. A shorter text forms a single shingle.
        percent: the minimum Jaccard similarity of two shingle sets, as a percentage.
        bands, band_registers: the number of LSH bands and registers per band. With the defaults,
            a pair at exactly 80 percent shares no bucket about once in ten million times. A lower
            `percent` needs more or shorter bands.
        block_size: the number of bucket members on each side of a tile.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 5
    block_size: int = 256

    def is_reached(self, intersection_size, size_a, size_b):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * (
            size_a + size_b - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest ID in
    the row's connected component, and `kept` is true if it equals the row's own ID. Texts that are
    null or have no words are never linked. Matching uses only the text, so duplicate rows get the
    same result, while rows that only share an ID are treated independently. A group whose IDs are
    all null has a null `component_id` and is kept. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, config)
    joined_df = lookup_join(
        sketches, _find_components(docs, sketches, config), ["text_key"], "left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return joined_df.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ID is kept. Ties, such as duplicate rows, are broken by a hash of the
    whole row. Texts without words are always kept.
    """
    groups = _find_components(docs, _compute_sketches(docs, config), config).filter(
        "component_size > 1"
    )
    key_col = get_unique_column_name(docs, "key")
    group_col = get_unique_column_name(docs, "group")
    group_lookup, _ = materialize_lookup(
        groups.select(
            col("text_key").alias(key_col),
            struct("label", "component_id").alias(group_col),
        )
    )
    joined_df = docs.withColumn(key_col, text_key()).join(group_lookup, key_col, "left")
    singletons = joined_df.filter(col(group_col).isNull())
    canonical_df = joined_df.filter(
        col(group_col).isNotNull()
        & col(group_col).component_id.eqNullSafe(col("doc_id"))
    )
    tie_break_window = Window.partitionBy(col(group_col).label).orderBy(key_col)
    canonical_df = canonical_df.withColumn(
        key_col, xxhash64(struct("*").cast("string"))
    )
    canonical_df = canonical_df.withColumn(
        key_col, row_number().over(tie_break_window)
    ).filter(col(key_col) == 1)
    return singletons.drop(key_col, group_col).union(
        canonical_df.drop(key_col, group_col)
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_registers = config.bands * config.band_registers

    def sketch_texts(texts: pa.Array) -> list:
        bounds, hashes = hash_shingles(texts.to_pylist(), config.shingle_words)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        registers = np.zeros((len(texts), n_registers), set_sketch.REGISTER_DTYPE)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            chunk = slice(start, start + _SHINGLES_PER_BATCH)
            chunk_registers = set_sketch.sketch_sets(
                hashes[chunk], text_indices[chunk], len(texts), n_registers
            )
            registers = set_sketch.merge(registers, chunk_registers)
        return [np.diff(bounds), [row.tobytes() for row in registers]]

    input_df = docs.select(col("doc_id").cast("long"), text_key(), text_bytes())
    sketches = with_arrow_columns(
        input_df, [col("text")], sketch_texts, "n_shingles long, registers binary"
    )
    return materialize_with_row_ids(sketches.drop("text"), "row")


def _find_components(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `label`, `component_id` and `component_size` for each `text_key` that has words."""
    grouped = sketches.filter("n_shingles > 0").groupBy(
        "text_key", "n_shingles", "registers"
    )
    agg_exprs = ["min(row) AS node", "min(doc_id) AS first_id", "count(*) AS copies"]
    nodes = materialize(grouped.agg(*map(expr, agg_exprs)))
    shared_buckets = buckets.filter_shared_buckets(_assign_lsh_buckets(nodes, config))
    texts = _with_texts(nodes.join(shared_buckets, "node", "left_semi"), docs, config)

    candidate_pairs = buckets.find_candidate_leaders(shared_buckets).selectExpr(
        "node AS a", "leader AS b"
    )
    labels = materialize(
        _verify_candidate_pairs(candidate_pairs, texts, config).toDF("node", "label")
    )
    labels = _link_remaining_candidates(shared_buckets, labels, texts, config)
    groups = buckets.with_component_ids(
        nodes.select("node", "text_key", "first_id", "copies"), labels
    )
    return groups.select("text_key", "label", "component_id", "component_size")


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_bytes = config.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    return nodes.select(explode(array(*band_hashes)).alias("bucket"), "node")


def _with_texts(
    nodes: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    sketch_bytes = (
        config.bands * config.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    )
    node_lookup, _ = materialize_lookup(nodes.drop("copies"), sketch_bytes)
    matched_df = docs.select("doc_id", text_key(), text_bytes()).join(
        node_lookup, "text_key"
    )
    canonical_df = matched_df.filter("doc_id <=> first_id").select(
        "node", "n_shingles", "registers", "text"
    )
    return materialize(canonical_df.distinct())


def _link_remaining_candidates(
    shared_buckets: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    members, n_members = materialize_and_count(
        buckets.filter_multi_label_buckets(buckets.with_labels(shared_buckets, labels))
    )
    if not n_members:
        return labels
    # Similar texts share many buckets. Merge buckets by major label to shuffle those texts once.
    candidates = _prune_unmatchable_members(members, texts, config)
    merged_buckets = candidates.selectExpr(
        "major AS bucket", "node", "label"
    ).distinct()
    tiles = buckets.assign_tiles(
        buckets.filter_multi_label_buckets(merged_buckets), texts, config.block_size
    )

    def find_edges(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_group(batches, buckets.TILE_KEY):
            yield np.array(list(_find_label_edges(batch, config)), np.int64).reshape(
                -1, 2
            ).T

    return buckets.merge_connected_labels(
        labels, map_batches(tiles, find_edges, "a long, b long")
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Remove texts from oversized buckets if they provably cannot match any other member.

    Boilerplate fills buckets with otherwise unrelated texts. A text cannot reach the threshold if
    too many of its shingles are unique among the texts in oversized buckets. Counting unique
    shingles is linear, whereas pairwise comparison would be quadratic.
    """
    is_oversized = col("n_minor") > config.block_size
    if members.filter(is_oversized).isEmpty():
        return members

    def compute_shingles(texts: pa.Array) -> list:
        bounds, hashes = hash_shingles(texts.to_pylist(), config.shingle_words)
        return [build_list_array(bounds, hashes.view(np.int64))]

    oversized_bucket_texts = texts.join(
        members.filter(is_oversized), "node", "left_semi"
    )
    shingle_sets = with_arrow_columns(
        oversized_bucket_texts, [col("text")], compute_shingles, "shingles array<long>"
    )
    by_shingle = shingle_sets.selectExpr(
        "node", "n_shingles", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        *map(expr, ["min(node) node", "min(n_shingles) size", "count(*) n"])
    )
    shingle_counts = shingle_counts.filter("n = 1").groupBy("node", "size").count()
    unmatchable_nodes = shingle_counts.filter(
        f"100 * count > {100 - config.percent} * size"
    )
    flagged_members = lookup_join(
        members,
        unmatchable_nodes.selectExpr("node", "true AS is_loner"),
        ["node"],
        "left",
    )
    return flagged_members.filter(~is_oversized | isnull("is_loner"))


def _find_label_edges(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield pairs of linked labels, skipping pairs already connected within the same tile."""
    labels = batch["label"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    registers = _decode_registers(batch["registers"])
    texts = batch["text"]
    is_match = _build_exact_matcher(config)
    for left, right in buckets.iter_tile_blocks(batch):
        pairs = np.argwhere(labels[left, None] != labels[right]) + (
            left.start,
            right.start,
        )
        a, b = pairs[pairs[:, 0] < pairs[:, 1]].T
        likelihood = JointLikelihood(registers[a], registers[b], sizes[a], sizes[b])
        a, b = pairs = np.array([a, b])[:, likelihood.may_reach(config.percent / 100)]
        rows, inverse_indices = np.unique(pairs, return_inverse=True)
        if len(a) > len(rows):
            intersection_sizes = count_shared_shingles(
                texts.take(rows).to_pylist(), config.shingle_words
            )
            intersection_sizes = intersection_sizes[
                tuple(inverse_indices.reshape(2, -1))
            ]
            a, b = pairs[:, config.is_reached(intersection_sizes, sizes[a], sizes[b])]

        label_pairs = np.array([labels[a], labels[b]])
        while len(a):
            if is_match(texts[a[0]].as_py(), texts[b[0]].as_py()):
                yield tuple(label_pairs[:, 0])
                label_pairs[label_pairs == label_pairs[:, 0].max()] = label_pairs[
                    :, 0
                ].min()
            pending = np.flatnonzero(label_pairs[0, 1:] != label_pairs[1, 1:]) + 1
            a = a[pending]
            b = b[pending]
            label_pairs = label_pairs[:, pending]


def _build_exact_matcher(config: SimilarityConfig) -> Callable[[bytes, bytes], bool]:
    """Build a predicate that checks two texts against the threshold using unhashed shingles."""
    get_shingles = lru_cache(maxsize=3)(
        lambda text: build_shingle_set(text, config.shingle_words)
    )

    def is_match(*texts: bytes) -> bool:
        shingles_a, shingles_b = map(get_shingles, texts)
        return config.is_reached(
            len(shingles_a & shingles_b), len(shingles_a), len(shingles_b)
        )

    return is_match


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) that meet the similarity threshold."""

    def compare_pairs(text_a: pa.Array, text_b: pa.Array, *sketches: pa.Array) -> list:
        likelihood = JointLikelihood(
            *map(_decode_registers, sketches[:2]), *map(np.asarray, sketches[2:])
        )
        match_mask = likelihood.may_reach(config.percent / 100)
        is_match = _build_exact_matcher(config)
        for i in np.flatnonzero(match_mask):
            match_mask[i] = is_match(text_a[i].as_py(), text_b[i].as_py())
        return [match_mask]

    col_names = ("text", "registers", "n_shingles")
    input_cols = [col(f"{name}_{side}") for name in col_names for side in "ab"]
    compared_df = with_arrow_columns(
        _join_pair_nodes(pairs, texts), input_cols, compare_pairs, "linked boolean"
    )
    return compared_df.filter("linked").select(*pairs.columns)


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in "ab":
        col_names = [
            side if name == "node" else f"{name}_{side}" for name in nodes.columns
        ]
        pairs = lookup_join(pairs, nodes.toDF(*col_names), [side])
    return pairs


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    buffer = b"".join(sketches.to_pylist())
    return np.frombuffer(buffer, set_sketch.REGISTER_DTYPE).reshape(len(sketches), -1)
