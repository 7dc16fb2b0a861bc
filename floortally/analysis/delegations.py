"""Vote aggregates by state delegation, and rollups from the state level up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, when

from floortally.functions.members import extract_bracketed_party, bracketed_state
from floortally.functions.text import is_blank
from floortally.functions.votes import SIDES, count_stance, party_line
from floortally.operators.fetches import first_rows, in_newest_fetch
from floortally.operators.partitions import partitioned_by
from floortally.operators.senate import YEA_OR_NAY
from floortally.operators.states import with_state_code


def compute_house_delegation_votes(
    house_votes: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Classify each state delegation's vote on each roll call as ``yes``, ``no``, ``split`` or ``none``."""
    yes, no = col("yes_count"), col("no_count")
    return (
        house_votes.filter(~is_blank("state_name"))
        .groupBy("roll_call_id", "state_name")
        .agg(
            F.count("*").alias("members"),
            *(count_stance(side).alias(f"{side}_count") for side in SIDES),
        )
        .transform(with_state_code, state_codes)
        .select(
            "roll_call_id",
            "state_name",
            coalesce("state_code", lit("")).alias("state_code"),
            "members",
            yes,
            no,
            coalesce(
                party_line(yes, no), when(yes == 0, "none").otherwise("split")
            ).alias("delegation"),
            ((yes == 0) != (no == 0)).alias("unanimous"),
        )
    )


def count_split_senate_delegations(scraped: DataFrame) -> DataFrame:
    """Count how often a state's two senators vote on opposite sides, using the party and state on their ballots."""
    return (
        first_rows(scraped, ["fetch_id", "ballot_name"], "ballot_pos", "vote")
        .withColumns(
            {
                "party": F.ascii(extract_bracketed_party("ballot_name")),
                "state_code": bracketed_state("ballot_name"),
            }
        )
        .filter(col("vote").isin(*YEA_OR_NAY) & (col("state_code") != ""))
        .transform(in_newest_fetch, scraped)
        .groupBy("fetch_id", "congress", "state_code")
        .agg(
            F.count("*").alias("senators"),
            count_if(col("vote") == "Yea").alias("yeas"),
            (F.min("party") == F.max("party")).alias("same_party"),
        )
        .filter(col("senators") == 2)
        .groupBy("congress", "state_code", "same_party")
        .agg(
            F.count("*").alias("paired_votes"),
            count_if(col("yeas") == 1).alias("split_votes"),
        )
        .withColumn("split_rate", col("split_votes") / col("paired_votes"))
    )


def vote_rollup(votes: DataFrame) -> DataFrame:
    """Count ballots, members and roll calls by chamber, congress, party and state, with subtotals at each ``depth``.

    A plain rollup with two distinct counts would expand every ballot into fifteen rows. Instead, ballots
    are pre-aggregated per member and per roll call, and only those aggregates are rolled up. They are
    partitioned by member or roll call before being exploded by depth, so the exploded rows are never shuffled.
    """
    levels = ["chamber", "congress", "party", "state_code"]
    id_cols = ["member_id", "roll_call_id"]
    stance_counts = {
        f"{stance}_count": count_stance(stance) for stance in (*SIDES, "absent")
    }
    is_member_row = col("per_member")
    unit_cols = ["per_member", "unit"]
    return (
        votes.fillna("unknown", ["party", "state_code"])
        .groupingSets([[*levels, column] for column in id_cols], *levels, *id_cols)
        .agg(
            F.count("*").alias("ballots"),
            *(count.alias(name) for name, count in stance_counts.items()),
        )
        .withColumns(
            {"per_member": col("member_id").isNotNull(), "unit": coalesce(*id_cols)}
        )
        .select(*levels, *unit_cols, "ballots", *stance_counts)
        .transform(partitioned_by, "unit")
        .withColumn("depth", explode(lit(list(range(len(levels) + 1)))))
        .withColumns(
            {
                level: when(col("depth") > i, col(level))
                for i, level in enumerate(levels)
            }
        )
        .groupBy(*levels, *unit_cols)
        .agg(*(F.sum(name).alias(name) for name in ("ballots", *stance_counts)))
        .groupBy(
            sum(col(level).isNotNull().cast("int") for level in levels).alias("depth"),
            *levels,
        )
        .agg(
            F.sum(when(is_member_row, col("ballots"))).alias("ballots"),
            count_if(is_member_row).alias("members"),
            count_if(~is_member_row).alias("roll_calls"),
            *(
                F.sum(when(is_member_row, col(name))).alias(name)
                for name in stance_counts
            ),
        )
    )
