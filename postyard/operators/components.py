"""Find connected components by contracting the graph until no edges remain."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from postyard.operators.skew import LookupTable
from postyard.workers import Batches, map_batches, rebatch


def connected_components(links: DataFrame, batch_bytes: int = 16 << 20) -> LookupTable:
    """Return ``(node, component)`` for each node with a ``(source, target)`` edge to another.

    Each component is labelled with its smallest node. Each iteration partitions the edges by a
    randomly chosen endpoint and contracts every component within a batch into its smallest node.
    Contracted nodes that share a member are connected for the next iteration. A constant fraction
    of the edges is removed each time, so even a long chain needs only O(log n) iterations.

    The result does not depend on how edges are batched, so a high-degree node can be split across
    tasks, and no task holds more than ``batch_bytes`` of edges at a time.
    """
    levels: list[LookupTable] = []
    links = links.select("source", "target").where("source != target")
    while not levels or levels[-1].measures["links"]:
        contracted = _merge_local_components(links, len(levels), batch_bytes)
        levels.append(LookupTable.of(contracted, links="count_if(root != component)"))
        links = levels[-1].rows.where("root != component")
        links = links.selectExpr("component AS source", "root AS target")

    mappings = [
        level.where("root = component").select("node", "component") for level in levels
    ]
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select("node AS component", "component AS fused")
        resolved = final_labels.join_to(
            mapping.rows, ["component"], spread_by=["node"], how="left"
        )
        components = LookupTable.of(
            resolved.selectExpr("node", "ifnull(fused, component) AS component")
        )
    return components


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by ``(left, right)`` edges using vectorized union-find.

    ``labels`` maps each index to the smallest index in its component. Initialize it with
    ``arange(n)``. Edges can be applied incrementally.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _merge_local_components(links: DataFrame, seed: int, batch_bytes: int) -> DataFrame:
    """Return every batch-local ``root`` of each ``node``, with the smallest as ``component``."""
    partition_key_sql = (
        f"least(xxhash64({seed}, source), xxhash64({seed}, target)) AS pivot"
    )
    partitioned = (
        links.selectExpr("*", partition_key_sql)
        .hint("rebalance", "pivot")
        .sortWithinPartitions("pivot")
    )
    roots = map_batches(
        partitioned.drop("pivot"),
        partial(_find_batch_roots, batch_bytes),
        links.toDF("node", "root").schema,
    )
    return (
        roots.groupBy("node")
        .agg(collect_set("root").alias("roots"), F.min("root").alias("component"))
        .selectExpr("node", "explode(roots) AS root", "component")
    )


def _find_batch_roots(batch_bytes: int, batches: Batches) -> Batches:
    for links in rebatch(batches, batch_bytes):
        nodes = pc.unique(
            pa.chunked_array(links["source"].chunks + links["target"].chunks)
        ).sort()
        left, right = (
            pc.index_in(endpoint, nodes).to_numpy() for endpoint in links.columns
        )
        roots = merge_component_labels(np.arange(len(nodes)), left, right)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})
