"""Co-voting network analysis. Each graph has one node per seat, regardless of the number of roll calls."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    max_by,
    row_number,
    stack,
    struct,
)

from floortally.functions.members import MAJOR_PARTIES
from floortally.operators.components import with_component
from floortally.operators.senate import YEA_OR_NAY
from floortally.operators.vote_matrix import (
    ColumnData,
    Products,
    count_pairwise_agreement,
    reduce_products,
    with_sign,
)


def agreement(votes: DataFrame) -> DataFrame:
    """Compute the agreement rate on shared votes for each pair of members in the same chamber and congress."""
    return count_pairwise_agreement(with_sign(votes)).withColumn(
        "agreement", col("agreed_votes") / col("shared_votes")
    )


def find_cross_party_allies(senate_votes: DataFrame, top_n: int = 3) -> DataFrame:
    """Find each senator's ``top_n`` allies in the other major party, ranked by agreement rate.

    Only colleagues who also voted on at least half of the senator's votes are considered.
    """
    cast_votes = senate_votes.filter(
        col("party").isin(*MAJOR_PARTIES) & col("vote").isin(*YEA_OR_NAY)
    )
    member_key = ["congress", "member_id"]
    senators = (
        cast_votes.groupBy(*member_key, "party")
        .agg(count("*").alias("votes"))
        .groupBy(*member_key)
        .agg(
            max_by("party", struct("votes", "party")).alias("party"),
            F.sum("votes").alias("votes_cast"),
        )
    )
    colleagues = senators.select("congress", "member_id", "party").toDF(
        "congress", "ally_id", "ally_party"
    )
    window = Window.partitionBy(*member_key).orderBy(
        desc("agreement"), desc("shared_votes"), "ally_id"
    )
    symmetric_pairs = stack(
        lit(2), "member_a", "member_b", "member_b", "member_a"
    ).alias("member_id", "ally_id")
    return (
        agreement(cast_votes)
        .select("congress", symmetric_pairs, "shared_votes", "agreement")
        .join(senators, member_key)
        .join(colleagues, ["congress", "ally_id"])
        .filter(
            (col("party") != col("ally_party"))
            & (2 * col("shared_votes") >= col("votes_cast"))
        )
        .select(
            *member_key,
            row_number().over(window).alias("place"),
            "party",
            "ally_id",
            "shared_votes",
            "agreement",
        )
        .filter(col("place") <= top_n)
    )


def voting_blocs(
    votes: DataFrame, roll_calls: DataFrame, min_agreement_pct: int = 95
) -> DataFrame:
    """Assign each member to a bloc: a connected component, identified by its smallest member id.

    Two members share an edge if both voted yes or no on at least half of the congress's ``roll_calls``
    and agreed on at least ``min_agreement_pct`` percent of those shared votes.
    """
    roll_call_counts = roll_calls.groupBy("congress").agg(
        count("*").alias("roll_calls")
    )
    shared_votes = col("shared_votes")
    edges = (
        count_pairwise_agreement(with_sign(votes))
        .join(roll_call_counts, "congress")
        .filter(
            (2 * shared_votes >= col("roll_calls"))
            & (100 * col("agreed_votes") >= min_agreement_pct * shared_votes)
        )
        .select(
            *(
                concat_ws(":", "congress", f"member_{endpoint}").alias(endpoint)
                for endpoint in "ab"
            )
        )
    )
    bloc_window = Window.partitionBy("component")
    return (
        votes.select("congress", "member_id")
        .distinct()
        .withColumn("seat", concat_ws(":", "congress", "member_id"))
        .transform(with_component, "seat", edges)
        .select(
            "congress",
            "member_id",
            F.min("member_id").over(bloc_window).alias("bloc_id"),
            count("*").over(bloc_window).alias("bloc_size"),
        )
    )


def compute_centrality(
    votes: DataFrame, num_neighbors: int = 5, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the graph linking each member to their top ``num_neighbors`` by positive net agreement."""

    def score_members(products: Products) -> ColumnData:
        is_node = np.count_nonzero(products.matrices["shared"], axis=1) > 1
        net_agreement = products.matrices["net"][np.ix_(is_node, is_node)]
        np.fill_diagonal(net_agreement, 0)
        neighbor_rank = np.argsort(-net_agreement, axis=1, kind="stable").argsort(
            axis=1
        )
        adjacency = (neighbor_rank < num_neighbors) & (net_agreement > 0)
        return {
            "member_id": products.members[is_node],
            "in_degree": adjacency.sum(axis=0),
            "score": _compute_page_rank(adjacency, damping),
        }

    schema = "member_id string, in_degree bigint, score double"
    return reduce_products(
        with_sign(votes), ["congress"], ["shared", "net"], score_members, schema
    )


def _compute_page_rank(adjacency: np.ndarray, damping: float) -> np.ndarray:
    """Solve for the exact PageRank vector. Dangling nodes distribute their score evenly across all nodes."""
    out_links = adjacency | ~adjacency.any(axis=1, keepdims=True)
    transition = out_links / out_links.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(transition)) - damping * transition.T, np.ones(len(transition))
    )
    return scores / scores.sum()
