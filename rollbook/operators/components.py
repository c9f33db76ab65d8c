"""Find connected components of records linked by a shared attribute.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Each pass merges every node into its neighbour with the smallest hash. The graph
shrinks by a constant factor on average, so even a long chain takes a logarithmic number of passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from rollbook.operators.skew import lookup_join
from rollbook.storage.scratch import materialize, materialize_and_count


def connected_components_by_link(
    memberships: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group nodes that are transitively connected by matching `link_cols` values.

    Nodes that share a link value are connected to the smallest of them rather than pairwise, so
    there are never more edges than membership rows.

    Returns:
        `node_col` and `component` (the smallest node in the component), excluding isolated nodes.
    """
    hubs = (
        memberships.groupBy(*link_cols)
        .agg(F.min(node_col).alias("hub"), F.max(node_col).alias("last"))
        .filter("hub <> last")
    )
    edges = lookup_join(memberships, hubs, link_cols).selectExpr(
        "hub AS a", f"{node_col} AS b"
    )
    return connected_components(edges).withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with `component`, its smallest reachable node."""
    merge_maps = []
    edges, edge_count = materialize_and_count(_normalize_edges(edges))
    while edge_count:
        merge_map = _find_merge_targets(edges, seed=len(merge_maps))
        merge_maps.append(merge_map)
        edges, edge_count = materialize_and_count(_contract_edges(edges, merge_map))
    if not merge_maps:
        return edges.selectExpr("a AS node", "b AS component")

    labels = _resolve_merge_targets(merge_maps)
    component_ids = labels.groupBy("target").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["target"]).select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS id)"
        for endpoint in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS candidate"
    )
    return candidates.groupBy("node").agg(expr("min(candidate).id AS target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_map.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
        )
    return _normalize_edges(edges.selectExpr("merged_a AS a", "merged_b AS b"))


def _resolve_merge_targets(merge_maps: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final target, starting from the last (and smallest) merge map."""
    labels = merge_maps[-1]
    for merge_map in reversed(merge_maps[:-1]):
        joined_df = lookup_join(
            merge_map, labels.toDF("target", "final"), ["target"], "left"
        )
        labels = joined_df.select("node", coalesce("final", "target").alias("target"))
    return materialize(labels)
