"""Connected components of a graph whose edges are mostly local, such as neighbours in time."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCKS_MERGED_PER_PASS = 64


def connected_components(edges: DataFrame, blocks: int) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, the smallest node ID reachable from it.

    ``edges`` has the endpoints ``a`` and ``b`` and a ``block`` in ``[0, blocks)``; the caller must ensure that each
    block's edges fit in one task. Blocks are contracted independently. Only nodes shared between blocks produce
    edges for the next pass, which merges neighbouring blocks, so the number of passes is logarithmic
    in the number of blocks regardless of the graph's diameter.
    """
    labels_df = edges.groupBy("block").applyInArrow(
        _contract_block, "block long, node long, label long"
    )
    if blocks <= 1:
        return labels_df.selectExpr("node", "label AS component")

    labels_df = materialize(
        labels_df.selectExpr("*", "min(label) OVER (PARTITION BY node) AS root"),
        "component-labels",
    )
    cross_block_edges_df = labels_df.filter("label != root").selectExpr(
        f"block div {BLOCKS_MERGED_PER_PASS} AS block", "label AS a", "root AS b"
    )
    merged_df = connected_components(
        cross_block_edges_df.distinct(), math.ceil(blocks / BLOCKS_MERGED_PER_PASS)
    )
    return (
        labels_df.select("node", "root")
        .distinct()
        .join(merged_df.toDF("root", "component"), "root", "left")
        .selectExpr("node", "coalesce(component, root) AS component")
    )


def _contract_block(edges: pa.Table) -> pa.Table:
    """Label every node of one block with the smallest node ID it is connected to within that block."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {
            "block": pa.repeat(edges["block"][0], len(nodes)),
            "node": nodes,
            "label": nodes[root],
        }
    )
