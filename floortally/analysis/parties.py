"""Party-level voting reports: unity, polarization and decisive absences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    try_divide,
    when,
)

from floortally.functions.members import MAJOR_PARTIES
from floortally.functions.votes import SIDES, count_stance, leading_side, party_line
from floortally.operators.sequences import Ordering, with_running_sums
from floortally.workspace import checkpoint

_GAP_BUCKETS = 4096


def count_major_party_votes(
    votes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``d_yes``, ``d_no``, ``r_yes`` and ``r_no`` per roll call."""
    counts = [
        count_stance(side, party).alias(f"{party.lower()}_{side}")
        for party in MAJOR_PARTIES
        for side in SIDES
    ]
    return votes.groupBy("roll_call_id", *extra_cols).agg(*counts)


def compute_yes_shares(votes: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``d_yes_share`` and ``r_yes_share`` for roll calls where both major parties cast yes or no votes."""
    shares = {
        f"{party}_yes_share": try_divide(f"{party}_yes", _yes_no_total(party))
        for party in "dr"
    }
    return (
        count_major_party_votes(votes, extra_cols)
        .withColumns(shares)
        .select("roll_call_id", *extra_cols, *shares)
        .dropna()
    )


def unity_votes(votes: DataFrame) -> DataFrame:
    """Classify roll calls as ``party_line``, ``bipartisan``, ``unanimous`` or ``no_line``, and add party cohesion."""
    d_line = party_line("d_yes", "d_no")
    r_line = party_line("r_yes", "r_no")
    cohesion = {
        f"{party}_cohesion": try_divide(
            F.abs(col(f"{party}_yes") - col(f"{party}_no")), _yes_no_total(party)
        )
        for party in "dr"
    }
    category = (
        when(d_line.isNull() | r_line.isNull(), "no_line")
        .when(d_line != r_line, "party_line")
        .when(
            least(col("d_yes") + col("r_yes"), col("d_no") + col("r_no")) == 0,
            "unanimous",
        )
        .otherwise("bipartisan")
    )
    return count_major_party_votes(votes, ["chamber", "congress"]).withColumns(
        {**cohesion, "kind": category}
    )


def compute_polarization_by_year(house_votes: DataFrame) -> DataFrame:
    """Compute the yearly mean and exact median gap in major-party yes shares, and the mean's year-over-year change."""
    d_share = col("d_yes_share")
    r_share = col("r_yes_share")
    gaps = (
        compute_yes_shares(house_votes, ["vote_year"])
        .groupBy("vote_year", F.abs(d_share - r_share).alias("gap"))
        .agg(
            count("*").alias("votes"),
            count_if((d_share - 0.5) * (r_share - 0.5) < 0).alias("opposed"),
        )
    )
    # Rank with running sums, because Spark's built-in median would collect a whole year in a single task.
    gap_ordering = Ordering(["vote_year"], ["gap"], floor(col("gap") * _GAP_BUCKETS))
    ranked = with_running_sums(gaps, gap_ordering, rank=col("votes"))
    yearly_stats = checkpoint(
        ranked.groupBy("vote_year").agg(
            F.sum("votes").alias("roll_calls"),
            F.sum("opposed").alias("opposed"),
            (F.sum(col("gap") * col("votes")) / F.sum("votes")).alias("mean_gap"),
        )
    )
    medians = (
        ranked.join(yearly_stats, "vote_year")
        .filter(
            (col("roll_calls") / 2).between(col("rank") - col("votes"), col("rank"))
        )
        .groupBy("vote_year")
        .agg(avg("gap").alias("median_gap"))
    )
    prev_year = yearly_stats.select(
        (col("vote_year") + 1).alias("vote_year"), col("mean_gap").alias("gap_before")
    )
    return (
        yearly_stats.join(medians, "vote_year")
        .join(prev_year, "vote_year", "left")
        .withColumn("gap_change", col("mean_gap") - col("gap_before"))
        .drop("gap_before")
    )


def find_decisive_absences(votes: DataFrame) -> DataFrame:
    """Find roll calls whose leading side would have changed if absent members had voted the party line."""
    line = when(col("party").isNotNull(), party_line("yes", "no"))
    leader_if_present = leading_side(
        *(col(f"{side}_count") + col(f"absent_for_{side}") for side in SIDES)
    )
    return (
        votes.groupBy("roll_call_id", "chamber", "party")
        .agg(*(count_stance(stance).alias(stance) for stance in (*SIDES, "absent")))
        .groupBy("roll_call_id", "chamber")
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in SIDES),
            leading_side(F.sum("yes"), F.sum("no")).alias("leader"),
            *(
                F.sum(when(line == side, col("absent")).otherwise(0)).alias(
                    f"absent_for_{side}"
                )
                for side in SIDES
            ),
        )
        .filter(col("leader") != leader_if_present)
    )


def _yes_no_total(party: str) -> Column:
    return col(f"{party}_yes") + col(f"{party}_no")
