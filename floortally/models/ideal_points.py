"""Estimate members' ideal points from the principal axes of the vote matrix."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from floortally.models.fitting import compute_principal_axes
from floortally.operators.vote_matrix import (
    ColumnData,
    Products,
    reduce_products,
    with_sign,
)


def ideal_points(
    votes: DataFrame, group_cols: Sequence[str] = ("congress",)
) -> DataFrame:
    """Return each member's ``score`` in the leading singular vector of the group's centred vote matrix.

    Party is used only to orient the axis so that the Republicans' scores have a positive sum.
    """

    def compute_scores(products: Products) -> ColumnData:
        axes, _ = compute_principal_axes(products.matrices["centred"])
        return {
            "member_id": products.members,
            "votes_cast": products.votes_cast,
            "score": axes[:, 0],
        }

    member_keys = [*group_cols, "member_id"]
    schema = "member_id string, votes_cast long, score double"
    republicans = (
        votes.filter(col("party") == "R")
        .select(*member_keys, lit(True).alias("is_republican"))
        .distinct()
    )
    republican_score_sum = F.sum(when(col("is_republican"), col("score"))).over(
        Window.partitionBy(*group_cols)
    )
    return (
        reduce_products(
            with_sign(votes), group_cols, ["centred"], compute_scores, schema
        )
        .join(republicans, member_keys, "left")
        .withColumn(
            "score",
            when(republican_score_sum < 0, -col("score")).otherwise(col("score")),
        )
        .drop("is_republican")
    )


def compute_member_coordinates(
    signs: DataFrame, group_cols: Sequence[str], dimensions: int
) -> DataFrame:
    """Return each member's ``coordinates`` on the group's principal axes, scaled so the first has unit variance."""

    def project_members(products: Products) -> ColumnData:
        axes, singular_values = compute_principal_axes(products.matrices["centred"])
        votes_cast = products.votes_cast
        # Missed votes are mean-imputed, which would otherwise bias low-attendance members towards the origin.
        attendance = (votes_cast + 1) / (votes_cast.mean() + 1)
        coordinates = (
            (axes * singular_values)[:, :dimensions]
            / attendance[:, None]
            * np.sqrt(len(votes_cast))
            / max(singular_values[0], 1)
        )
        coordinates = np.pad(
            coordinates, [(0, 0), (0, dimensions - coordinates.shape[1])]
        )
        return {
            "member_id": products.members,
            "votes_cast": votes_cast,
            "coordinates": list(coordinates),
        }

    schema = "member_id string, votes_cast long, coordinates array<double>"
    return reduce_products(signs, group_cols, ["centred"], project_members, schema)
