"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size, finds the components within each
partition, and merges every node into one of its local roots. Choosing that root by a new hash each
time shrinks long chains geometrically (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), so the iteration count is logarithmic in graph size regardless of diameter.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, min_by, struct, xxhash64

from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

EDGES_PER_TASK = 2_000_000
# Once the graph has at most this many edges, the final pass runs in a single task.
LAST_PASS_EDGES = 200_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    Nodes are 64-bit integers, and each component is identified by one of its nodes. Use a
    self-loop to include an isolated node in the result.
    """
    mappings = []
    for iteration in count():
        normalized_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df, metrics = checkpoint_with_metrics(
            normalized_df.distinct(), n=F.count("*")
        )
        if metrics["n"] <= LAST_PASS_EDGES:
            break
        num_cores = edges_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(num_cores, math.ceil(metrics["n"] / EDGES_PER_TASK))
        roots_df = materialize(
            _roots_by_partition(edges_df.repartitionByRange(num_partitions, "a", "b"))
        )
        priority = struct(xxhash64("root", lit(iteration)), "root")
        mapping_df = materialize(
            roots_df.groupBy("node").agg(min_by("root", priority).alias("into"))
        )
        mappings.append(mapping_df)
        edges_df = lookup(roots_df, mapping_df.toDF("node", "a"), ["node"])
        edges_df = lookup(edges_df, mapping_df.toDF("root", "b"), ["root"]).filter(
            "a != b"
        )

    labels_df = checkpoint(
        _roots_by_partition(edges_df.coalesce(1)).toDF("node", "component")
    )
    for mapping_df in reversed(mappings):
        joined_df = lookup(
            mapping_df, labels_df.withColumnRenamed("node", "into"), ["into"]
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, `into`) AS component")
        )
    return labels_df


def _roots_by_partition(edges_df: DataFrame) -> DataFrame:
    """Map each node in a partition to the minimum node ID reachable within that partition."""
    return edges_df.mapInArrow(_find_roots, "node bigint, root bigint")


def _find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        nodes, roots = lowest_reachable(table["a"].to_numpy(), table["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node ID reachable from each."""
    nodes, node_idx = np.unique(
        np.concatenate([a, b]).astype(np.int64), return_inverse=True
    )
    a, b = np.split(node_idx, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    return nodes, nodes[parent]
