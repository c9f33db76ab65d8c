"""Compare members of hash buckets without materializing all candidate pairs.

Both near-duplicate operators assign each `node` to many buckets. A large cluster of near duplicates
produces large buckets, so each node is first compared with a single leader and inherits the
leader's `label` if the two are similar. Only nodes with different labels then need to be compared.
Those comparisons are split into tiles of bounded size, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.batches import group_bounds
from rollbook.operators.components import connected_components
from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize

TILE_KEY = ("bucket", "lower_block", "upper_block")
# Unrelated nodes occasionally collide in one bucket, but very rarely in several.
_MIN_LEADER_BUCKETS = 3


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep (`bucket`, `node`) rows of multi-node buckets, adding the minimum node as `first`."""
    stats = memberships.groupBy("bucket").agg(
        expr("min(node) AS first"), expr("count(*) n")
    )
    return materialize(
        lookup_join(memberships, stats.filter("n > 1").drop("n"), ["bucket"])
    )


def find_candidate_leaders(shared_buckets: DataFrame) -> DataFrame:
    """For each `node`, find the smallest `leader` that is `first` in several of its buckets."""
    pair_counts = shared_buckets.filter("first < node").groupBy("node", "first").count()
    candidates = pair_counts.filter(col("count") >= _MIN_LEADER_BUCKETS)
    return candidates.groupBy("node").agg(F.min("first").alias("leader"))


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each `node`'s `label`, defaulting to the node itself if it is missing from `labels`."""
    labelled = lookup_join(df, labels, ["node"], "left")
    return labelled.withColumn("label", coalesce("label", "node"))


def filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Keep the labelled members of buckets that contain more than one label.

    Each row gains its bucket's most frequent label (`major`) and the number of members with that
    label (`n_major`) and with any other label (`n_minor`).
    """
    members = members.select("bucket", "node", "label")
    label_counts = members.groupBy("bucket", "label").count()
    most_frequent = F.max(struct("count", "label"))
    bucket_stats = label_counts.groupBy("bucket").agg(
        most_frequent["label"].alias("major"),
        most_frequent["count"].alias("n_major"),
        (F.sum("count") - most_frequent["count"]).alias("n_minor"),
    )
    return lookup_join(members, bucket_stats.filter("n_minor > 0"), ["bucket"])


def assign_tiles(members: DataFrame, payload: DataFrame, block_size: int) -> DataFrame:
    """Assign rows from `filter_multi_label_buckets` to tiles and join their payload columns.

    Large buckets are split into blocks of about `block_size` members, with separate blocks for the
    major label. A tile consists of one or two blocks and never only of major-label blocks. Each
    pair of members with different labels is compared in exactly one tile of their bucket.
    """
    is_small = col("n_major") + col("n_minor") <= block_size
    minor_blocks = ceil(col("n_minor") / block_size)
    major_blocks = when(is_small, 0).otherwise(ceil(col("n_major") / block_size))
    is_major = ~is_small & (col("label") == col("major"))
    node_hash = xxhash64("node")
    block = when(is_major, minor_blocks + pmod(node_hash, major_blocks))
    block_assignments = members.select(
        "bucket",
        "node",
        "label",
        block.otherwise(pmod(node_hash, minor_blocks)).alias("block"),
        (minor_blocks + when(is_major, 0).otherwise(major_blocks)).alias("n_partners"),
    )
    replicated = lookup_join(block_assignments, payload, ["node"]).withColumn(
        "partner", explode(sequence(lit(0), col("n_partners") - 1))
    )
    tiles = replicated.select(
        "bucket",
        least("block", "partner").alias("lower_block"),
        greatest("block", "partner").alias("upper_block"),
        "block",
        "label",
        *payload.columns,
    )
    return tiles.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block", "node")


def iter_tile_blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices of each tile's two blocks, which are equal for a single-block tile.

    The batch must contain only complete tiles.
    """
    lower, upper, block = (batch[name].to_numpy() for name in (*TILE_KEY[1:], "block"))
    for start, end in pairwise(group_bounds(batch, TILE_KEY).tolist()):
        if lower[start] == upper[start]:
            yield slice(start, end), slice(start, end)
        elif (
            start
            < (middle := start + block[start:end].searchsorted(upper[start]))
            < end
        ):
            yield slice(start, middle), slice(middle, end)


def merge_connected_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge labels that are connected, directly or transitively, by edges (`a`, `b`)."""
    label_mapping = materialize(connected_components(edges)).toDF("label", "merged")
    leaders = label_mapping.selectExpr("label AS node", "label").join(
        labels, "node", "left_anti"
    )
    joined = lookup_join(labels.unionByName(leaders), label_mapping, ["label"], "left")
    return materialize(
        joined.select("node", coalesce("merged", "label").alias("label"))
    )


def with_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label`, `component_id` (the label's minimum `first_id`) and `component_size`."""
    labelled = with_labels(nodes, labels)
    components = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    return lookup_join(labelled, components, ["label"])
