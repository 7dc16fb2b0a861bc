"""Predict parties and votes from members' coordinates on the principal axes of their congress."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from floortally.functions.members import MAJOR_PARTIES
from floortally.functions.votes import SIDES, count_stance, leading_side
from floortally.models.fitting import fit_logistic_probabilities
from floortally.models.ideal_points import compute_member_coordinates
from floortally.operators.vote_matrix import (
    ColumnData,
    VoteBlock,
    apply_to_blocks,
    with_sign,
)

DIMENSIONS = 6
L2_PENALTY = 0.1


def party_from_votes(votes: DataFrame) -> DataFrame:
    """Estimate from votes alone the probability that each member is a Republican.

    Covers members with exactly one party, which must be a major party. Scoring is leave-one-out:
    each member's model is fitted to the parties of all the others in the congress.
    """

    def predict_leave_one_out(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("member_id")
        training_labels = np.where(members["party"] == "R", 1.0, -1.0) * (
            1 - np.eye(len(members))
        )
        probs = fit_logistic_probabilities(
            np.stack(members.pop("coordinates")), training_labels, L2_PENALTY
        )
        return members.assign(p_republican=probs.diagonal().round(9))

    member_keys = ["congress", "member_id"]
    parties = (
        votes.select(*member_keys, "party")
        .distinct()
        .groupBy(*member_keys)
        .agg(when(count("party") == 1, F.min("party")).alias("party"))
        .where(col("party").isin(*MAJOR_PARTIES))
    )
    schema = "congress int, member_id string, party string, votes_cast long, p_republican double"
    return (
        compute_member_coordinates(with_sign(votes), ["congress"], DIMENSIONS)
        .join(parties, member_keys)
        .groupBy("congress")
        .applyInPandas(predict_leave_one_out, schema)
        .withColumn(
            "predicted_party", when(col("p_republican") >= 0.5, "R").otherwise("D")
        )
    )


def predict_votes(
    votes: DataFrame, is_target: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Predict ``p_yes`` for the ballots matching ``is_target``. Their votes are masked before fitting to avoid leakage.

    Each roll call gets a logistic regression on the coordinates of the members who voted on it. A
    member with no observed votes is placed at the origin.
    """
    signs = with_sign(votes).select(
        *group_cols,
        "roll_call_id",
        "member_id",
        when(is_target, 0).otherwise(col("sign")).alias("sign"),
        is_target.alias("wanted"),
    )
    coordinates = compute_member_coordinates(signs, group_cols, DIMENSIONS)
    return apply_to_blocks(
        signs,
        coordinates,
        group_cols,
        _predict_block,
        "roll_call_id string, member_id string, p_yes double",
    )


def predict_held_out_votes(
    house_votes: DataFrame, holdout_interval: int = 10
) -> DataFrame:
    """Hold out one in ``holdout_interval`` of each member's yes/no votes and predict them from the remaining votes."""
    cast_votes = house_votes.where(col("stance").isin(*SIDES))
    is_held_out = (
        col("vote_number") + substring("member_id", 2, 6).cast("long")
    ) % holdout_interval == 0
    return (
        predict_votes(cast_votes, is_held_out, ["congress"])
        .join(
            cast_votes.where(is_held_out).hint("merge"), ["roll_call_id", "member_id"]
        )
        .select(
            "roll_call_id",
            "member_id",
            col("stance").alias("actual"),
            "p_yes",
            when(col("p_yes") >= 0.5, "yes").otherwise("no").alias("predicted"),
        )
    )


def absent_vote_estimates(votes: DataFrame) -> DataFrame:
    """Return one row per absence from a yes/no roll call, with the member's ``p_yes`` and the roll call's ``p_flip``.

    ``p_flip`` is the probability that the leading side would have changed if all absent members had
    voted, each independently with their own ``p_yes``.
    """
    tallies = (
        votes.where(col("stance").isin(*SIDES))
        .groupBy("roll_call_id")
        .agg(*(count_stance(side).alias(f"{side}_count") for side in SIDES))
        .withColumn("leader", leading_side("yes_count", "no_count"))
    )
    absent_predictions = (
        predict_votes(votes, col("stance") == "absent", ["chamber", "congress"])
        .groupBy("roll_call_id", "chamber", "congress")
        .agg(sort_array(collect_list(struct("member_id", "p_yes"))).alias("absent"))
    )
    roll_call_cols = ("chamber", "congress", "yes_count", "no_count", "leader")
    return (
        absent_predictions.join(tallies, "roll_call_id")
        .withColumns(
            {
                "absent_count": size("absent").cast("bigint"),
                "p_flip": _flip_probability(col("absent.p_yes")),
            }
        )
        .select(
            "roll_call_id", inline("absent"), *roll_call_cols, "absent_count", "p_flip"
        )
    )


def _predict_block(block: VoteBlock, members: pa.Table) -> ColumnData:
    block_indices = block.places(members["member_id"])
    coordinates = np.reshape(members["coordinates"].to_pylist(), (-1, DIMENSIONS))
    features = np.zeros((len(block.members), DIMENSIONS))
    features[block_indices[block_indices >= 0]] = coordinates[block_indices >= 0]
    probs = fit_logistic_probabilities(features, block.matrix(), L2_PENALTY)
    roll_call_indices, member_indices = np.nonzero(block.matrix("wanted"))
    return {
        "roll_call_id": block.roll_calls[roll_call_indices],
        "member_id": block.members[member_indices],
        "p_yes": probs[roll_call_indices, member_indices],
    }


def _flip_probability(p_yes: Column) -> Column:
    """Sum the exact Poisson binomial distribution of extra yes votes over the counts that change the leading side."""
    zero = lit(0.0)

    def convolve_bernoulli(pmf: Column, prob: Column) -> Column:
        return zip_with(
            array_append(pmf, zero),
            array_prepend(pmf, zero),
            lambda mass_if_no, mass_if_yes: mass_if_no * (1 - prob)
            + mass_if_yes * prob,
        )

    def keep_if_flipped(prob: Column, extra_yes_count: Column) -> Column:
        new_leader = leading_side(
            col("yes_count") + extra_yes_count,
            col("no_count") + size(p_yes) - extra_yes_count,
        )
        return when(new_leader != col("leader"), prob).otherwise(zero)

    distribution = aggregate(p_yes, array(lit(1.0)), convolve_bernoulli)
    return least(
        aggregate(
            transform(distribution, keep_if_flipped), zero, lambda acc, x: acc + x
        ),
        lit(1.0),
    )
