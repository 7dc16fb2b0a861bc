"""Approximate nearest neighbour search using random rotation and one-bit quantization.

A vector's code stores the signs of its randomly rotated residual from the centroid. Together with two
scalars, the residual's norm and its cosine similarity to the code, this gives an unbiased inner product
estimate with an error bound. Only candidates that the bound cannot prune are reranked by exact
distance (Gao and Long, "RaBitQ", 2024).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from floortally.llm.batches import to_byte_buffer, from_byte_buffer, get_offsets
from floortally.llm.vectors import validate_embeddings, to_matrix
from floortally.workspace import staged

# Error bound in standard deviations: a neighbour right at the cutoff is missed about 1 time in 700.
CONFIDENCE = 3.0
# Target number of vector components per index or query block.
BLOCK_VALUES = 1 << 20

_MIN_CODE_BITS = 128
_VALUES_PER_BATCH = 1 << 20
# The top (factor * k) candidates by estimated distance set the pruning threshold.
_INITIAL_CANDIDATE_FACTOR = 4
# Lookup table from a byte value to the eight signs it encodes.
_BYTE_TO_SIGNS = (
    2
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    - 1
)


class Quantizer:
    """Quantizes vectors of a fixed dimension relative to the centroid ``centre``."""

    def __init__(self, centre: np.ndarray, seed: int):
        self.centre = centre
        self.bits = max(_MIN_CODE_BITS, 64 * ceil(len(centre) / 64))
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(self.bits, len(centre)))
        )[0].T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed code, residual norm, and cosine similarity between residual and code."""
        directions, radii = self._directions(vectors)
        alignments = np.where(
            directions.any(axis=1),
            np.abs(directions).sum(axis=1) / sqrt(self.bits),
            1.0,
        )
        return np.packbits(directions > 0, axis=1), radii, np.minimum(alignments, 1.0)

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radii: np.ndarray,
        alignments: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the squared distance from each query (row) to each encoded vector, with its standard error."""
        directions, query_radii = self._directions(queries)
        directions = directions.astype(np.float32)
        dot_products = np.zeros((len(codes), len(queries)), np.float32)
        for byte_idx, byte_values in enumerate(codes.T):
            dot_products += (
                _BYTE_TO_SIGNS @ directions[:, 8 * byte_idx : 8 * byte_idx + 8].T
            )[byte_values]
        scales = 2 * np.outer(query_radii, radii / alignments)
        sq_distances = (
            query_radii[:, None] ** 2
            + radii**2
            - scales * dot_products.T / sqrt(self.bits)
        )
        return sq_distances, scales * (
            np.sqrt((1 - alignments**2) / (self.bits - 1)) + 1e-6
        )

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(radii > 0, radii, 1)[:, None] @ self._rotation,
            radii,
        )


@dataclass(frozen=True)
class CodeIndex:
    """Staged ``rows`` of ``vec_id``, ``vector``, ``code``, ``radius`` and ``alignment``, plus a centroid per vector size."""

    rows: DataFrame
    centres: Mapping[int, np.ndarray]
    seed: int


def build_index(embeddings: DataFrame, seed: int = 0) -> CodeIndex:
    """Quantize each valid vector relative to the centroid of all vectors with the same dimension.

    Null, empty and zero vectors, vectors with null or non-finite components, and rows with a null id
    are dropped. Rows are deduplicated by id, and other columns are ignored.
    """
    vectors = staged(validate_embeddings(embeddings).dropna())
    components = vectors.select(size("vector").alias("length"), posexplode("vector"))
    means = (
        components.groupBy("length", "pos")
        .agg(avg("col").alias("mean"))
        .toArrow()
        .sort_by("pos")
    )
    dims, means = means["length"].to_numpy(), means["mean"].to_numpy()
    centroids = {int(dim): means[dims == dim] for dim in np.unique(dims)}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_dims = np.diff(get_offsets(batch["vector"]))
            for dim in np.unique(batch_dims):
                group = batch.filter(batch_dims == dim)
                codes, radii, alignments = Quantizer(centroids[dim], seed).encode(
                    to_matrix(group["vector"])
                )
                code_array = from_byte_buffer(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                yield pa.record_batch(
                    [*group.columns, code_array, radii, alignments], schema.names
                )

    schema = (
        StructType([*vectors.schema])
        .add("code", "binary")
        .add("radius", "double")
        .add("alignment", "double")
    )
    return CodeIndex(
        staged(vectors.mapInArrow(encode_batches, schema)), centroids, seed
    )


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    Each row has ``query_id``, ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``.
    Queries are validated like the indexed vectors. A query never matches its own id or a vector of a
    different dimension. All candidates are returned if there are fewer than k, and ties are broken by
    ascending id. Query and index blocks are cogrouped into tiles, so neither side has to fit in memory.
    """
    queries = staged(validate_embeddings(queries).dropna())
    centroids, seed = index.centres, index.seed
    rows_per_block = max(block_values // max(centroids, default=1), 1)
    n_query_blocks, n_index_blocks = (
        max(ceil(df.count() / rows_per_block), 1) for df in (queries, index.rows)
    )

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if query_block.num_rows and index_block.num_rows:
            quantizer = Quantizer(centroids[index_block["length"][0].as_py()], seed)
            results += find_nearest_in_block(
                quantizer, query_block, index_block, k, confidence
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    tile_keys = ["length", "down", "across"]
    dim = size("vector").alias("length")
    query_df = queries.select(
        "*",
        dim,
        assign_block(n_query_blocks).alias("down"),
        explode_blocks(n_index_blocks).alias("across"),
    )
    index_df = index.rows.select(
        "*",
        dim,
        explode_blocks(n_query_blocks).alias("down"),
        assign_block(n_index_blocks).alias("across"),
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        query_df.groupBy(*tile_keys)
        .cogroup(index_df.groupBy(*tile_keys))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def find_nearest_in_block(
    quantizer: Quantizer, queries: pa.Table, block: pa.Table, k: int, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, neighbour ids and distances for each query's k nearest neighbours in one index block."""
    ids, radii, alignments = (
        block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    codes = to_byte_buffer(block["code"].combine_chunks())[0].reshape(len(ids), -1)
    vectors = to_matrix(block["vector"].combine_chunks())
    for batch in queries.to_batches(max(_VALUES_PER_BATCH // len(ids), 1)):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = to_matrix(batch["vector"])
        sq_distances, std_errors = quantizer.estimate(
            query_vectors, codes, radii, alignments
        )
        is_candidate = query_ids[:, None] != ids
        if len(ids) > _INITIAL_CANDIDATE_FACTOR * k:
            shortlist = np.argpartition(
                np.where(is_candidate, sq_distances, np.inf),
                _INITIAL_CANDIDATE_FACTOR * k,
                axis=1,
            )
            shortlist = shortlist[:, : _INITIAL_CANDIDATE_FACTOR * k]
            query_idx = np.repeat(np.arange(len(query_vectors)), shortlist.shape[1])
            exact_distances = _distances(
                query_vectors, query_idx, vectors, shortlist.ravel()
            ).reshape(shortlist.shape)
            is_pruned = (
                sq_distances - confidence * std_errors
                > np.sort(exact_distances)[:, [k - 1]] ** 2
            )
            is_pruned[query_idx, shortlist.ravel()] = False
            is_candidate &= ~is_pruned
        query_idx, vector_idx = is_candidate.nonzero()
        distances = _distances(query_vectors, query_idx, vectors, vector_idx)
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((ids[vector_idx], distances, query_idx))[ranks < k]
        yield query_ids[query_idx[top_k]], ids[vector_idx[top_k]], distances[top_k]


def _distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    distances = np.zeros(len(query_idx))
    batch_size = max(_VALUES_PER_BATCH // vectors.shape[1], 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        distances[batch] = np.linalg.norm(
            queries[query_idx[batch]] - vectors[vector_idx[batch]], axis=1
        )
    return distances
