"""Find near-duplicate embeddings: generate candidates by lattice hashing and verify by exact cosine similarity."""

from collections.abc import Iterator
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from floortally.llm.batches import get_offsets
from floortally.llm.cells import (
    ComparisonSpec,
    LinkPredicate,
    find_linked_components,
    sum_linked_weights,
)
from floortally.llm.lattice import LatticeHash
from floortally.llm.vectors import validate_embeddings, to_matrix, normalize_rows
from floortally.workspace import staged

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.998
CELL_ROWS = 256
TILE_ROWS = 2048

_KEY_BATCH_SIZE = 1 << 14


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag per ``vec_id``.

    A pair exactly at the cosine ``threshold`` is found with probability ``recall``, and a more similar pair
    almost always. Pairs below the threshold are never linked. Links within a component are then counted exactly.

    Null, empty and zero vectors and those with null or non-finite elements are never linked, nor are
    two vectors of different lengths. Rows that share an id count as one vector, rows with a null id
    are dropped, and other columns are ignored.
    """
    rows = staged(validate_embeddings(embeddings))
    # Collapse exact duplicates into one node, weighted by their count.
    nodes = staged(
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("weight"))
    )

    def make_cosine_predicate(batch: pa.RecordBatch) -> LinkPredicate:
        unit_vectors = _normalize_vectors(batch["vector"])
        return (
            lambda queries, candidates: unit_vectors[queries]
            @ unit_vectors[candidates].T
            >= threshold
        )

    index = staged(
        _build_lattice_index(nodes, LatticeHash.tuned(threshold, recall, nodes.count()))
    )
    components = find_linked_components(
        index, ComparisonSpec(make_cosine_predicate, cell_rows, nodes)
    )
    members = staged(_mark_core_members(nodes.join(components, "node"), threshold))
    component_stats = members.groupBy("cell").agg(
        F.min("node").alias("component_id"),
        F.sum(expr("if(is_settled, weight, 0)")).alias("core_weight"),
    )
    linked_nodes = (
        members.join(staged(component_stats), "cell")
        .join(
            sum_linked_weights(
                members, ComparisonSpec(make_cosine_predicate, tile_rows, nodes)
            ),
            "node",
            "left",
        )
        .select(
            "node",
            "component_id",
            expr("if(is_settled, core_weight, 0) + nvl(linked_weight, 0) AS reach"),
        )
    )
    duplicate_stats = nodes.join(linked_nodes, "node", "left").select(
        _vector_key(),
        coalesce("reach", "weight").alias("reach"),
        coalesce("component_id", "node").alias("first"),
    )
    duplicate_stats = staged(duplicate_stats.filter(col("reach") > 1))
    return (
        rows.select("vec_id", _vector_key())
        .join(duplicate_stats, "vector_key", "left")
        .select(
            "vec_id",
            expr("nvl(reach - 1, 0) AS n_links"),
            coalesce("first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _vector_key() -> Column:
    return struct(*(xxhash64(lit(seed), "vector") for seed in (0, 1))).alias(
        "vector_key"
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix of unit vectors, zero-padding the shorter ones."""
    lengths = np.diff(get_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return normalize_rows(matrix)


def _build_lattice_index(nodes: DataFrame, hasher: LatticeHash) -> DataFrame:
    """Return the cells that each node is indexed in or probes. The index does not include the vectors."""
    step = max(_KEY_BATCH_SIZE // (hasher.tables * hasher.blocks), 1)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            lengths = np.diff(get_offsets(chunk["vector"]))
            for same_length_rows in (
                chunk.filter(lengths == length) for length in np.unique(lengths)
            ):
                keys = hasher.cells(
                    normalize_rows(to_matrix(same_length_rows["vector"]))
                )
                is_listed = np.arange(keys.size) % keys.shape[-1] == 0
                node_ids = np.repeat(same_length_rows["node"], keys[0].size)
                yield pa.record_batch(
                    {"cell": keys.ravel(), "node": node_ids, "is_listed": is_listed}
                )

    return nodes.select("node", "vector").mapInArrow(
        assign_cells, "cell long, node long, is_listed boolean"
    )


def _mark_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Treat each component as a ``cell`` and mark members within half the threshold angle of its centroid as settled.

    Any two such members are linked by the triangle inequality, so a dense cluster needs no pairwise comparison.
    """

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded, lengths = _normalize_vectors(batch["vector"]), np.diff(
                get_offsets(batch["vector"])
            )
            unit_vectors = pa.array(
                [row[:length] for row, length in zip(padded, lengths)]
            )
            yield batch.drop_columns("vector").append_column("unit", unit_vectors)

    members = members.select(col("component").alias("cell"), "node", "weight", "vector")
    members = staged(
        members.mapInArrow(
            normalize_batches, "cell long, node long, weight long, unit array<double>"
        )
    )
    sums = (
        members.select("cell", posexplode("unit"))
        .groupBy("cell", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("cell").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    )
    unit_vector = col("unit")
    centroid = col("centre")
    is_settled = dot(unit_vector, centroid) > (cos(acos(threshold) / 2) + 1e-9) * sqrt(
        dot(centroid, centroid)
    )
    return members.join(staged(centroids), "cell").select(
        "cell", "node", "weight", is_settled.alias("is_settled")
    )
