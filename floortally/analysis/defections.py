"""Analyze votes against the party line, defined as the side most of the party's members voted for."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    signum,
    size,
    sort_array,
    when,
)

from floortally.functions.members import MAJOR_PARTIES
from floortally.functions.votes import SIDES, count_stance, leading_side, party_line
from floortally.operators.vote_matrix import (
    ColumnData,
    VoteBlock,
    apply_to_blocks,
    count_pairwise_agreement,
)
from floortally.workspace import checkpoint


def compute_party_loyalty(votes: DataFrame) -> DataFrame:
    """Compute how often each member votes with their party when the two major parties' lines differ."""
    window = Window.partitionBy("roll_call_id")
    counts = {
        f"{party}_{side}": count_stance(side, party).over(window)
        for party in MAJOR_PARTIES
        for side in SIDES
    }
    d_line = party_line("D_yes", "D_no")
    r_line = party_line("R_yes", "R_no")
    own_line = when(col("party") == "D", d_line).otherwise(r_line)
    return (
        votes.filter(col("stance").isin(*SIDES) & col("party").isin(*MAJOR_PARTIES))
        .withColumns(counts)
        .filter(d_line != r_line)
        .groupBy("congress", "member_id", "party")
        .agg(
            count("*").alias("unity_votes"),
            count_if(col("stance") == own_line).alias("with_party"),
        )
        .withColumn("loyalty", col("with_party") / col("unity_votes"))
    )


def compute_party_splits(votes: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Compute ``lead`` (yes minus no) and the minority side's sorted ``defector_ids`` per roll call and party."""
    yes_ids, no_ids = col("yes"), col("no")
    lead = (size(yes_ids) - size(no_ids)).cast("bigint")
    return (
        votes.filter(col("stance").isin(*SIDES))
        .groupBy("roll_call_id", *extra_cols, "party")
        .agg(
            *(
                collect_list(when(col("stance") == side, col("member_id"))).alias(side)
                for side in SIDES
            )
        )
        .select(
            "roll_call_id",
            *extra_cols,
            "party",
            lead.alias("lead"),
            sort_array(
                when(lead > 0, no_ids).when(lead < 0, yes_ids).otherwise(array())
            ).alias("defector_ids"),
        )
    )


def defections(votes: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return one row per ballot against a major party's line; ``alone`` flags the party's only defector."""
    return compute_party_splits(
        votes.filter(col("party").isin(*MAJOR_PARTIES)), extra_cols
    ).select(
        "roll_call_id",
        *extra_cols,
        "party",
        (size("defector_ids") == 1).alias("alone"),
        explode("defector_ids").alias("member_id"),
    )


def rank_top_defectors(votes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent defectors per chamber, congress and major party."""
    group_cols = ("chamber", "congress", "party")
    window = Window.partitionBy(*group_cols).orderBy(desc("defections"), "member_id")
    return (
        defections(votes, ["chamber", "congress"])
        .groupBy(*group_cols, "member_id")
        .agg(count("*").alias("defections"), count_if("alone").alias("lone_defections"))
        .select(
            *group_cols,
            row_number().over(window).alias("place"),
            "member_id",
            "defections",
            "lone_defections",
        )
        .filter(col("place") <= top_n)
    )


def find_decisive_defectors(votes: DataFrame) -> DataFrame:
    """Find a major party's defectors who would have changed a roll call's leading side by voting the party line."""
    margin, zero = col("margin"), lit(0)
    defector_count = size("defector_ids").cast("bigint")
    margin_if_loyal = margin + 2 * signum("lead") * defector_count
    return (
        compute_party_splits(votes, ["chamber"])
        .withColumn("margin", F.sum("lead").over(Window.partitionBy("roll_call_id")))
        .withColumns(
            {"leader": leading_side(margin, zero), "defectors": defector_count}
        )
        .filter(
            col("party").isin(*MAJOR_PARTIES)
            & (col("leader") != leading_side(margin_if_loyal, zero))
        )
        .select(
            "roll_call_id",
            "party",
            "chamber",
            "leader",
            "margin",
            "defectors",
            "defector_ids",
        )
    )


def find_defector_groups(
    votes: DataFrame, roll_calls: DataFrame, min_pct: int = 5, min_count: int = 2
) -> DataFrame:
    """Find pairs and trios of members who frequently defect together (frequent itemsets).

    The minimum support is the greater of ``min_count`` and ``min_pct`` percent of the congress's ``roll_calls``.
    Combinations are never enumerated per roll call. Pairs are counted with a matrix product, and a second
    pass counts only the trios whose three pairs are all frequent (Apriori pruning).
    """
    group_cols = ["congress", "party"]
    min_support = roll_calls.groupBy("congress").agg(
        greatest(ceil(count("*") * min_pct / 100), lit(min_count)).alias("needed")
    )

    def filter_frequent(itemsets: DataFrame) -> DataFrame:
        return itemsets.join(min_support, "congress").filter(
            col("together") >= col("needed")
        )

    def format_output(itemsets: DataFrame, *member_cols: str) -> DataFrame:
        member_ids = concat_ws(",", *member_cols).alias("member_ids")
        return itemsets.select(
            *group_cols,
            member_ids,
            lit(len(member_cols)).alias("group_size"),
            "together",
        )

    defectors = checkpoint(
        defections(votes, ["congress"]).drop("alone").withColumn("sign", lit(1))
    )
    pairs = checkpoint(
        filter_frequent(
            count_pairwise_agreement(defectors, group_cols).withColumnRenamed(
                "shared_votes", "together"
            )
        )
    )
    trio_cols = ("member_a", "member_b", "member_c")
    schema = "member_a string, member_b string, member_c string, together long"
    trios = (
        apply_to_blocks(defectors, pairs, group_cols, _count_trios, schema)
        .groupBy(*group_cols, *trio_cols)
        .agg(F.sum("together").alias("together"))
    )
    return format_output(pairs, *trio_cols[:2]).union(
        format_output(filter_frequent(trios), *trio_cols)
    )


def _count_trios(block: VoteBlock, pairs: pa.Table) -> ColumnData:
    defection_matrix = block.matrix()
    a_idx = block.places(pairs["member_a"])
    b_idx = block.places(pairs["member_b"])
    in_block = (a_idx >= 0) & (b_idx >= 0)
    is_frequent = np.zeros((len(block.members),) * 2, bool)
    is_frequent[a_idx[in_block], b_idx[in_block]] = True

    chunks = [np.empty((4, 0), np.int64)]
    for first, partners in enumerate(map(np.flatnonzero, is_frequent)):
        submatrix = defection_matrix[np.ix_(defection_matrix[:, first] > 0, partners)]
        counts = (submatrix.T @ submatrix).astype(np.int64) * is_frequent[
            np.ix_(partners, partners)
        ]
        second, third = np.nonzero(counts)
        trios = [np.full_like(second, first), partners[second], partners[third]]
        chunks.append(np.stack([*trios, counts[second, third]]))
    *indices, counts = np.concatenate(chunks, axis=1)
    members = pa.array(block.members)
    return {
        f"member_{suffix}": members.take(idx) for suffix, idx in zip("abc", indices)
    } | {"together": counts}
