"""K-means clustering of members and roll calls."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, floor, lit, struct

from floortally.analysis.parties import compute_yes_shares
from floortally.models.fitting import k_means, compute_principal_axes
from floortally.operators.vote_matrix import (
    ColumnData,
    Products,
    reduce_products,
    with_sign,
)
from floortally.workspace import checkpoint

_SHARE_COLUMNS = ("d_yes_share", "r_yes_share")
# Initial centres are fitted on a grid with this many steps per share, giving at most 101 * 101 cells.
GRID_STEPS = 100
GRID_STARTS = 50


def member_factions(votes: DataFrame, num_factions: int = 5) -> DataFrame:
    """Cluster each congress's members by their vote vectors, ignoring party.

    The vectors grow with the number of roll calls, but their Gram matrix determines all pairwise distances.
    Members are clustered in an embedding derived from that matrix, which preserves the distances exactly.
    """

    def cluster_members(products: Products) -> ColumnData:
        gram_matrix = products.matrices["net"]
        _, unique_indices, inverse_indices, counts = np.unique(
            gram_matrix,
            axis=0,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        axes, singular_values = compute_principal_axes(
            gram_matrix[np.ix_(unique_indices, unique_indices)]
        )
        points = axes * singular_values
        labels, centres = k_means(points, counts, num_factions)
        return {
            "member_id": products.members,
            "votes_cast": products.votes_cast,
            "faction": labels[inverse_indices],
            "squared_distance": ((points - centres[labels]) ** 2).sum(axis=1)[
                inverse_indices
            ],
        }

    schema = "member_id string, votes_cast long, faction int, squared_distance double"
    return reduce_products(
        with_sign(votes), ["congress"], ["net"], cluster_members, schema
    )


def roll_call_types(votes: DataFrame, num_types: int = 5) -> DataFrame:
    """Cluster the roll calls by the two major parties' yes shares.

    Runs k-means from several initializations on a 2D histogram of the shares, then refines the best
    result with Lloyd's algorithm over all roll calls until the centres converge.
    """
    shares = checkpoint(compute_yes_shares(votes))
    means = [avg(share).alias(share) for share in _SHARE_COLUMNS]
    cell = struct(*(floor(col(share) * GRID_STEPS) for share in _SHARE_COLUMNS)).alias(
        "cell"
    )
    cells = sorted(
        shares.groupBy(cell).agg(count("*").alias("weight"), *means).collect()
    )
    if not cells:
        return shares.withColumn("vote_type", lit(0))
    _, centres = k_means(
        _to_feature_matrix(cells),
        np.array([cell["weight"] for cell in cells]),
        num_types,
        GRID_STARTS,
    )

    while True:
        farthest = F.max(struct("nearest.distance", *_SHARE_COLUMNS)).alias("farthest")
        assignments = shares.withColumn("nearest", _nearest(centres))
        clusters = sorted(
            assignments.groupBy("nearest.vote_type").agg(*means, farthest).collect()
        )
        new_centres = _to_feature_matrix(clusters)
        outlier = max(cluster["farthest"] for cluster in clusters)
        if len(clusters) < num_types and outlier["distance"] > 1e-24:
            new_centres = _to_feature_matrix([*clusters, outlier])
        if new_centres.shape == centres.shape and np.allclose(
            new_centres, centres, rtol=0, atol=1e-9
        ):
            return shares.withColumn("vote_type", _nearest(centres)["vote_type"])
        centres = new_centres


def _to_feature_matrix(rows: list[Row]) -> np.ndarray:
    return np.array([[row[share] for share in _SHARE_COLUMNS] for row in rows])


def _nearest(centres: np.ndarray) -> Column:
    candidates = [
        struct(
            sum(
                (col(share) - value) ** 2
                for share, value in zip(_SHARE_COLUMNS, centre)
            ).alias("distance"),
            lit(cluster_id).alias("vote_type"),
        )
        for cluster_id, centre in enumerate(centres.tolist())
    ]
    return array_min(array(*candidates))
