"""Estimate ideal points on a common scale across chambers and congresses, and detect member drift.

Each term of a chamber is scaled independently from its own votes. The scales are then equated using bridge
members, who serve in one term and the next. Their mean and standard deviation are assumed constant, so drift
is relative to a member's colleagues. Few members change chamber, so the cross-chamber link is the weakest.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hypot,
    lag,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
)

from floortally.models.ideal_points import ideal_points
from floortally.operators.lookups import broadcast_if_small
from floortally.operators.vote_matrix import with_sign
from floortally.workspace import checkpoint, staged

_TERM_KEYS = ["chamber", "congress"]
# Keeps a link between two perfectly fitted terms from getting infinite weight.
_MIN_VARIANCE = 1e-4


def ideal_point_drift(votes: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return each member's ``position`` per term and its ``drift`` since their previous term, with standard errors.

    ``moved`` is true if the drift exceeds ``threshold`` standard errors. The errors reflect only the member's
    own votes and treat the scales as fixed. Members who voted only on unanimous roll calls get a null position.
    """
    term_positions = checkpoint(_estimate_term_positions(votes))
    transforms = votes.sparkSession.createDataFrame(
        _fit_term_transforms(_build_term_links(term_positions).toPandas())
    )
    member_window = Window.partitionBy("member_id").orderBy("congress", "chamber")
    position = col("position")
    standard_error = col("standard_error")
    return (
        term_positions.join(transforms, _TERM_KEYS, "left")
        .fillna({"stretch": 1.0, "shift": 0.0})
        .select(
            "member_id",
            *_TERM_KEYS,
            "votes_cast",
            (col("shift") + col("stretch") * position).alias("position"),
            (col("stretch") * sqrt("variance")).alias("standard_error"),
        )
        .withColumns(
            {
                "drift": position - lag(position).over(member_window),
                "drift_error": hypot(
                    standard_error, lag(standard_error).over(member_window)
                ),
            }
        )
        .withColumn("moved", F.abs("drift") > threshold * col("drift_error"))
    )


def _estimate_term_positions(votes: DataFrame) -> DataFrame:
    """Regress each roll call on the ideal points, then each member on the roll calls they voted on.

    The second step yields a variance, and estimates low-attendance members from only the votes they cast.
    """
    standardized = col("score") * sqrt(count("*").over(Window.partitionBy(*_TERM_KEYS)))
    points = ideal_points(votes, _TERM_KEYS).select(
        *_TERM_KEYS, "member_id", standardized.alias("point")
    )
    cast_votes = with_sign(votes).where(col("sign") != 0)
    roll_call_fits = (
        cast_votes.join(
            broadcast_if_small(staged(points)), [*_TERM_KEYS, "member_id"], "left"
        )
        .groupBy("roll_call_id")
        .agg(
            regr_intercept("sign", "point").alias("intercept"),
            regr_slope("sign", "point").alias("slope"),
            greatest(var_pop("sign") * (1 - regr_r2("sign", "point")), lit(0.0)).alias(
                "noise"
            ),
        )
    )
    slope = col("slope")
    information = F.sum(slope * slope)
    return (
        cast_votes.join(staged(roll_call_fits), "roll_call_id", "left")
        .groupBy(*_TERM_KEYS, "member_id")
        .agg(
            count("*").alias("votes_cast"),
            try_divide(
                F.sum(slope * (col("sign") - col("intercept"))), information
            ).alias("position"),
            try_divide(
                F.sum(slope * slope * col("noise")), information * information
            ).alias("variance"),
        )
    )


def _build_term_links(term_positions: DataFrame) -> DataFrame:
    """Return one row per pair of terms linked by bridge members, which is only a few rows per congress."""
    member_window = Window.partitionBy("member_id").orderBy("congress", "chamber")
    return (
        term_positions.dropna()
        .withColumn(
            "before",
            lag(struct(*_TERM_KEYS, "position", "variance")).over(member_window),
        )
        .dropna()
        .groupBy(
            *_TERM_KEYS,
            *(col("before")[key].alias(f"{key}_before") for key in _TERM_KEYS),
        )
        .agg(
            (
                count("*")
                / (avg(col("variance") + col("before.variance")) + _MIN_VARIANCE)
            ).alias("weight"),
            avg("position").alias("centre"),
            avg("before.position").alias("centre_before"),
            stddev_pop("position").alias("spread"),
            stddev_pop("before.position").alias("spread_before"),
        )
    )


def _fit_term_transforms(links: pd.DataFrame) -> pa.Table:
    """Fit each linked term's scale (``stretch``) and ``shift`` by weighted least squares over all links."""
    current_terms = list(zip(links["chamber"], links["congress"]))
    prev_terms = list(zip(links["chamber_before"], links["congress_before"]))
    terms = sorted({*current_terms, *prev_terms})
    current_one_hot, prev_one_hot = (
        np.eye(len(terms))[[terms.index(term) for term in endpoints]]
        for endpoints in (current_terms, prev_terms)
    )

    def solve(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
        # The identity adds a weak ridge penalty towards leaving each scale unchanged, which fixes the common origin.
        weighted_design = (current_one_hot - prev_one_hot).T * weights
        return np.linalg.solve(
            weighted_design @ (current_one_hot - prev_one_hot) + np.eye(len(terms)),
            weighted_design @ differences,
        )

    weight, mean, prev_mean = (
        links[name].to_numpy(float) for name in ("weight", "centre", "centre_before")
    )
    stddev, prev_stddev = (
        links[name].to_numpy(float) + _MIN_VARIANCE
        for name in ("spread", "spread_before")
    )
    scale = np.exp(solve(np.log(prev_stddev / stddev), weight * stddev * prev_stddev))
    shift = solve(
        prev_one_hot @ scale * prev_mean - current_one_hot @ scale * mean, weight
    )
    chambers = pa.array([chamber for chamber, _ in terms], pa.string())
    congresses = pa.array([congress for _, congress in terms], pa.int32())
    return pa.table(
        {"chamber": chambers, "congress": congresses, "stretch": scale, "shift": shift}
    )
