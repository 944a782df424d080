"""Graph algorithms over edge tables with the columns ``a`` and ``b``.

Each iteration is checkpointed to shared storage, so plans stay short and a lost executor costs one iteration at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr

from roadtally.functions.columns import named
from roadtally.runtime import (
    BROADCAST_MAX_ROWS,
    broadcast_if_small,
    materialize,
    new_scratch_path,
    snapshot,
)

_BLOCK_EDGES = 1_000_000


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component. Nodes are indexed from 0."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges_pdf: pd.DataFrame) -> pd.DataFrame:
    endpoints = pd.concat([edges_pdf["a"], edges_pdf["b"]]).to_numpy()
    hashes = np.concatenate([edges_pdf["lot_a"], edges_pdf["lot_b"]])
    nodes = pd.Index(pd.unique(endpoints[np.argsort(hashes, kind="stable")]))
    roots = _find_component_roots(
        nodes.get_indexer(edges_pdf["a"]), nodes.get_indexer(edges_pdf["b"]), len(nodes)
    )
    return pd.DataFrame({"a": nodes, "b": nodes[roots]})


def _build_star_edges_per_block(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Within each bounded block of edges, link every node to the node with the lowest hash in its component."""
    block: list[pd.DataFrame] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= _BLOCK_EDGES:
            yield _build_star_edges(pd.concat(block))
            block = []
    if block:
        yield _build_star_edges(pd.concat(block))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` (a string ID) that has an edge with the ID of one member of its ``component``.

    Uses randomised contraction: each iteration rehashes the nodes and merges each into the lowest-hash node
    reachable within a block of edges, which covers at least its direct neighbours. The graph shrinks by a constant
    factor on average, so even long chains converge quickly, and a high-degree node's edges can span many tasks.
    """
    mappings = []
    for seed in count():
        hashed_df = edges_df.select(
            "a", "b", *named(lot_a=f"xxhash64(a, {seed})", lot_b=f"xxhash64(b, {seed})")
        )
        star_edges_df = snapshot(
            hashed_df.hint("rebalance", "a").mapInPandas(
                _build_star_edges_per_block, "a string, b string"
            )
        )
        min_hash_root = named(component=f"min(struct(xxhash64(b, {seed}), b)).b")
        mappings.append(
            snapshot(star_edges_df.groupBy(col("a").alias("node")).agg(*min_hash_root))
        )
        mapping_df = broadcast_if_small(mappings[-1])
        edges_df = snapshot(
            star_edges_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .select(*named(a="least(new_a, new_b)", b="greatest(new_a, new_b)"))
        )
        if edges_df.isEmpty():
            break

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            broadcast_if_small(components_df.toDF("component", "final")),
            "component",
            "left",
        )
        components_df = snapshot(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return components_df


def label_components(df: DataFrame, node: str, edges_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node`` column. An isolated node is its own component."""
    labelled_df = df.join(
        broadcast_if_small(connected_components(edges_df).toDF(node, "component")),
        node,
        "left",
    )
    return labelled_df.withColumn("component", coalesce("component", node))


def compute_hop_distances(anchors_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``anchors_df`` (column ``node``) over undirected edges.

    Return each reachable ``node`` with its minimum ``hops`` and nearest ``anchor``, breaking ties by smallest ID.
    Each iteration writes only newly visited nodes.
    """
    edges_df = materialize(
        edges_df.select(expr("inline(array(struct(a, b), struct(b AS a, a AS b)))"))
    )
    spark = anchors_df.sparkSession
    scratch_path = new_scratch_path(anchors_df.sparkSession, "search")
    new_nodes_df = anchors_df.select("node", col("node").alias("anchor"))
    reader = spark.read.schema(new_nodes_df.schema)
    recent_paths = []
    for hops in count():
        new_nodes_df.write.parquet(f"{scratch_path}/hops={hops}")
        recent_paths = [*recent_paths[-1:], f"{scratch_path}/hops={hops}"]
        frontier_df = reader.parquet(recent_paths[-1])
        frontier_size = frontier_df.count()
        if not frontier_size:
            return reader.parquet(scratch_path).select(
                "node", col("hops").cast("int"), "anchor"
            )
        # Broadcast the frontier when it is small enough, to avoid shuffling the edges.
        out_edges_df = edges_df.join(
            (
                broadcast(frontier_df)
                if frontier_size <= BROADCAST_MAX_ROWS
                else frontier_df
            ),
            expr("node = a"),
        )
        # Edges are undirected, so any previously visited neighbour is in one of the last two frontiers.
        neighbours_df = out_edges_df.groupBy(col("b").alias("node")).agg(
            F.min("anchor").alias("anchor")
        )
        new_nodes_df = neighbours_df.join(
            reader.parquet(*recent_paths), "node", "left_anti"
        )
