"""Connected components by iterative graph contraction.

Each edge partition computes its local components and assigns a root to each of its nodes. A node assigned
different roots in different partitions adds edges between those roots, and these edges form the next, smaller
graph. Roots are chosen by hash rather than by node ID, so a path loses a constant fraction of its nodes at every
level regardless of their IDs, and the number of levels is logarithmic in its length. No task needs to hold an
entire component or all neighbours of a node.
"""

import math
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.joins import lookup_join
from firmbell.sources.scratch import checkpoint, checkpoint_as_table

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 200_000

# Bounds memory use per task. Any split of the edges is correct; smaller chunks just take more levels.
_BATCHES_PER_MERGE = 100


def _find_roots(edges: np.ndarray) -> pd.DataFrame:
    """Find each node's root with union-find: attach every tree to its smallest neighbour until no edges remain."""
    codes, nodes = pd.factorize(edges.ravel())
    ranks = pd.util.hash_array(nodes, categorize=False).view(np.int64)
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[codes].reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def _merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        yield _find_roots(pd.concat(chunk).to_numpy())


def _components(edges: DataFrame, links_per_task: int) -> DataFrame:
    local_roots = checkpoint_as_table(
        edges.mapInPandas(_merge_partition, "node string, root string, rank bigint")
    )
    node_roots = checkpoint(
        local_roots.groupBy("node").agg(
            F.expr("min_by(root, rank) AS root"),
            F.expr("if(min(root) = max(root), 0, count(*) - 1) AS new_links"),
        )
    )
    num_new_edges = node_roots.agg(F.sum("new_links")).first()[0]
    if not num_new_edges:
        return node_roots.select("node", "root")
    conflicts = node_roots.where("new_links > 0").selectExpr("node", "root AS other")
    root_edges = (
        lookup_join(local_roots, conflicts, "node", "inner")
        .where("root <> other")
        .selectExpr("root AS one", "other")
    )
    # Fewer partitions let more edges merge locally, so coalesce the shrinking graph to only as many as it needs.
    next_level = root_edges.distinct().coalesce(
        math.ceil(num_new_edges / links_per_task)
    )
    merged_roots = _components(next_level, links_per_task).selectExpr(
        "node AS root", "root AS merged_root"
    )
    return checkpoint(
        lookup_join(node_roots, merged_roots, "root").selectExpr(
            "node", "coalesce(merged_root, root) AS root"
        )
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, count: int | None = None
) -> DataFrame:
    """Compute (node, root) from edges with string columns (one, other). Nodes in the same component share a root.

    Pass the edge ``count`` if the edges are materialized and have few duplicates. This skips the initial
    deduplication shuffle and reads them with only as many tasks as needed.
    """
    first_level = (
        edges.distinct()
        if count is None
        else edges.coalesce(count // links_per_task + 1)
    )
    return _components(first_level, links_per_task)
