"""Connected components by iterative local contraction.

Each task finds the components of its own edges and picks a root for each. When a node is assigned
several roots, edges between those roots form the next, much smaller graph. Roots are chosen by a hash
that is reseeded in each iteration, so even a long chain needs only logarithmically many iterations (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from floortally.workspace import staged

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by one of its nodes.

    Each task buffers at most about ``links_in_memory`` edges at a time, regardless of component size.
    """
    edges = staged(edges.select("a", "b"))
    levels = []
    for seed in count():
        # Larger partitions contract more nodes, so give each task as many edges as fit in memory.
        num_partitions = 2 * edges.count() // links_in_memory + 1
        roots = staged(_find_local_roots(edges, seed, num_partitions, links_in_memory))
        if num_partitions == 1:
            levels.append(roots.withColumnRenamed("root", "component"))
            break
        parents = staged(
            roots.groupBy("node").agg(
                min_by("root", _priority("root", seed)).alias("component")
            )
        )
        levels.append(parents)
        edges = staged(
            roots.join(parents, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("a"), col("component").alias("b"))
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = components.toDF("component", "merged")
        components = level.join(merged, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node)
    return rows.join(components, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def _priority(node: str, seed: int) -> Column:
    return struct(xxhash64(node, lit(seed)), node)


def _find_local_roots(
    edges: DataFrame, seed: int, num_partitions: int, links_in_memory: int
) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= links_in_memory:
                yield _find_batch_roots(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffer:
            yield _find_batch_roots(pa.concat_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    # Range partitioning co-locates a node's neighbours, but still splits a high-degree node across tasks.
    return (
        edges.union(edges.select("b", "a"))
        .repartitionByRange("a", "b")
        .coalesce(num_partitions)
        .select(
            "a",
            "b",
            *(
                xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_priority")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}")
    )


def _find_batch_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node of its connected component within this batch of edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[codes], 2)
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(merge_components(np.arange(len(priority)), src, dst)),
        }
    )


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return updated ``roots`` (the lowest node in each node's component) after adding edges ``(src[i], dst[i])``."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
