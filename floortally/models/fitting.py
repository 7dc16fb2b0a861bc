"""In-memory numerical routines that the models run on aggregated data."""

import numpy as np

# Newton's method needs about ten iterations. A fit that has not converged after this many raises an error.
_NEWTON_STEPS = 200
_TOLERANCE = 1e-6
_ROUNDING_EPSILON = 1e-12


def compute_principal_axes(gram_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``X @ X.T``, return the left singular vectors (as columns) and singular values of ``X``, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    return eigenvectors[:, ::-1], np.sqrt(np.maximum(eigenvalues[::-1], 0))


def fit_logistic_probabilities(
    features: np.ndarray, signs: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one ridge logistic regression per row of ``signs`` and return the probability that each entry is 1.

    ``features`` has a row for each column of ``signs``. Entries are 1 or -1, or 0 to exclude them from the fit.
    """
    design = np.column_stack([np.ones(len(features)), features])
    num_params = design.shape[1]
    outer_products = (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)
    observed_mask, outcome = np.abs(signs), signs > 0
    weights = np.zeros((len(signs), num_params))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(weights @ design.T)
        gradient = (observed_mask * (outcome - probs)) @ design - penalty * weights
        hessian = ((observed_mask * probs * (1 - probs)) @ outer_products).reshape(
            -1, num_params, num_params
        ) + penalty * np.eye(num_params)
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        weights += step
        if np.abs(step).max(initial=0) < _TOLERANCE:
            return _sigmoid(weights @ design.T)
    raise ArithmeticError("A logistic regression did not converge.")


def k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, starts: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and centres of the best of several seeded runs of Lloyd's algorithm on distinct ``points``."""
    rng = np.random.default_rng(0)
    num_clusters = min(num_clusters, len(points))
    results = [
        run_lloyd(
            points, weights, _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        )
        for _ in range(starts)
    ]
    _, labels, centres = min(results, key=lambda result: result[0])
    return labels, centres


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until no point has a nearer centre, and return the inertia, labels and centres.

    Every reassignment lowers the inertia, which guarantees termination. An empty cluster is
    reinitialized with the point farthest from its assigned centre.
    """
    point_indices = np.arange(len(points))
    cluster_ids = np.arange(len(centres))
    distances = _squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    while True:
        for empty_cluster in np.setdiff1d(cluster_ids, labels):
            is_non_singleton = np.bincount(labels)[labels] > 1
            labels[
                np.where(
                    is_non_singleton, distances[point_indices, labels], -1
                ).argmax()
            ] = empty_cluster
        membership_weights = (labels == cluster_ids[:, None]) * weights
        centres = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )
        distances = _squared_distances(points, centres)
        should_reassign = (
            distances.min(axis=1)
            < distances[point_indices, labels] - _ROUNDING_EPSILON * distances.max()
        )
        if not should_reassign.any():
            return weights @ distances[point_indices, labels], labels, centres
        labels[should_reassign] = distances[should_reassign].argmin(axis=1)


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1),
        0,
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres with k-means++, which favours points far from the centres already chosen."""
    centres = []
    min_distances = np.inf
    sampling_weights = weights
    for _ in range(num_clusters):
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_distances = np.minimum(
            min_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_distances
    return np.array(centres)
