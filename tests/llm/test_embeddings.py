"""Test embedding deduplication and nearest-neighbour search against brute force on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from floortally.llm import embedding_dedup, neighbours, queries
from floortally.llm.corpus import Corpus
from floortally.llm.lattice import E8_ROOTS, LatticeHash, find_nearest_points
from floortally.llm.vectors import normalize_rows
from tests.llm.support import reference_components, table
from tests.support import assert_same_rows, get_sample_folder, to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", list(rows))


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_neighbours(ids, vectors, query_indices, k=10):
    for i in query_indices:
        candidates = sorted(
            zip(np.linalg.norm(vectors - vectors[i], axis=1).tolist(), ids)
        )
        candidates = [
            (vec_id, distance) for distance, vec_id in candidates if vec_id != ids[i]
        ]
        yield from (
            (ids[i], rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:k], 1)
        )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest = find_nearest_points(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all()
    assert ((nearest % 1 == 0).all(axis=1) | (nearest % 1 == 0.5).all(axis=1)).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize(
    ("threshold", "n_vectors"), [(0.95, 1000), (0.95, 10**7), (0.9, 1000)]
)
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    threshold, n_vectors
):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.tuned(threshold, 0.998, n_vectors)
    unit_vectors = normalize_rows(rng.normal(size=(1000, 64)))

    def compute_collision_rate(paired_vectors):
        left_cells = lsh.cells(unit_vectors)
        right_cells = lsh.cells(paired_vectors)
        return (
            (
                (left_cells[..., :1] == right_cells)
                | (left_cells == right_cells[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(make_vectors_at_cosine(rng, unit_vectors, threshold))
        >= 0.99
    )
    assert (
        compute_collision_rate(make_vectors_at_cosine(rng, unit_vectors, 0.0)) <= 0.005
    )


@pytest.mark.parametrize(("cell_rows", "tile_rows"), [(256, 2048), (12, 25)])
def test_degrees_and_components_match_brute_force(spark, cell_rows, tile_rows):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(60, 32)))
    chain = [unit_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.965))
    clusters = [
        make_vectors_at_cosine(rng, unit_vectors[[centre] * 70], cosine)
        for centre, cosine in ((1, 0.995), (1, 0.96), (2, 0.975))
    ]
    pairs = make_vectors_at_cosine(
        rng, unit_vectors[3:30], 0.96
    ), make_vectors_at_cosine(rng, unit_vectors[30:], 0.9499)
    vectors = np.vstack(
        [
            unit_vectors,
            *chain,
            *clusters,
            *pairs,
            clusters[0][:5],
            clusters[2][:5],
            8 * unit_vectors[40:45],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = reference_components(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    input_df = embeddings(spark, zip(ids, vectors.tolist()))
    assert to_sorted_tuples(
        embedding_dedup.near_duplicates(
            input_df, cell_rows=cell_rows, tile_rows=tile_rows
        )
    ) == to_sorted_tuples(expected)


def test_invalid_vectors_have_no_near_duplicates(spark):
    mixed_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, None),
        (21, [1e300, 1e300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    input_df = embeddings(
        spark, [*enumerate(INVALID_VECTORS * 2), *mixed_rows, (None, [1.0, 1.0])]
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
    assert to_sorted_tuples(
        embedding_dedup.near_duplicates(input_df)
    ) == to_sorted_tuples([*singletons, (20, 1, 20, True), (21, 1, 20, False)])


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(3)
    vectors = rng.normal(1, 2, (2000, 48))
    query_vectors = rng.normal(1, 2, (20, 48))
    quantizer = neighbours.Quantizer(vectors.mean(axis=0), seed=0)
    squared_distances, error_scales = quantizer.estimate(
        query_vectors, *quantizer.encode(vectors)
    )
    normalized_errors = (
        squared_distances - np.square(query_vectors[:, None] - vectors).sum(axis=2)
    ) / error_scales
    assert abs(normalized_errors.mean()) < 0.05
    assert (np.abs(normalized_errors) < neighbours.CONFIDENCE).mean() > 0.99


def test_error_bound_prunes_most_exact_distance_computations(monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(8000, 128))
    reranked = []
    original_distances = neighbours._distances
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda *args: reranked.extend(args[1]) or original_distances(*args),
    )
    quantizer = neighbours.Quantizer(np.zeros(128), seed=0)
    codes, radii, alignments = quantizer.encode(vectors)
    columns = [
        np.arange(8000),
        list(vectors),
        list(map(bytes, codes)),
        radii,
        alignments,
    ]
    block = pa.table(columns, ["vec_id", "vector", "code", "radius", "alignment"])
    ((query_ids, ids, _),) = neighbours.find_nearest_in_block(
        quantizer, block[:30], block, 10, neighbours.CONFIDENCE
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            range(8000), vectors, range(30)
        )
    }
    assert len(expected & set(zip(query_ids, ids))) >= 0.99 * len(expected)
    assert len(reranked) < 0.3 * 30 * 8000


@pytest.mark.parametrize("block_values", [1 << 20, 1000])
def test_tiled_search_matches_brute_force_with_many_ties(spark, block_values):
    rng = np.random.default_rng(5)
    vectors = rng.normal(3, 1, (400, 16)) * rng.uniform(0.5, 2, (400, 1))
    vectors = np.vstack([vectors, vectors[[0] * 200]])
    ids = rng.permutation(600).tolist()
    input_df = embeddings(spark, zip(ids, vectors.tolist()))
    actual_df = neighbours.search(
        neighbours.build_index(input_df),
        input_df.filter("vec_id % 4 = 0"),
        10,
        6.0,
        block_values,
    )
    assert_same_rows(
        actual_df,
        brute_force_neighbours(
            ids, vectors, [i for i in range(600) if ids[i] % 4 == 0]
        ),
    )


def test_search_excludes_invalid_vectors(spark):
    mixed_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [4.0, 5.0]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    input_df = embeddings(spark, [*enumerate(INVALID_VECTORS), *mixed_rows])
    queries_df = input_df.union(embeddings(spark, [(30, [1.0])]))
    assert to_sorted_tuples(
        neighbours.search(neighbours.build_index(input_df), queries_df)
    ) == [(20, 1, 21, 5.0), (21, 1, 20, 5.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert embedding_dedup.near_duplicates(empty_df).count() == 0
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).count() == 0


def test_search_recall_and_duplicate_components_on_sample_data(spark):
    folder = get_sample_folder("sf0.1")
    ids, vectors = zip(
        *to_sorted_tuples(
            Corpus(spark, folder).table("embeddings"), "vec_id", "embedding"
        )
    )
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 100 == 0]
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            ids, np.array(vectors), query_indices
        )
    }
    actual = to_sorted_tuples(
        queries.nearest_embeddings(spark, folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.98 * len(expected)

    unit_vectors = normalize_rows(np.array(vectors))
    components = to_sorted_tuples(
        queries.embedding_duplicates(spark, folder), "vec_id", "component_id"
    )
    assert components == list(
        zip(ids, reference_components(ids, unit_vectors @ unit_vectors.T >= 0.95))
    )
