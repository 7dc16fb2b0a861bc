"""Entity resolution checks that compare House ballots with the rosters and with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    stack,
    to_json,
    when,
)

from floortally.functions.members import (
    BALLOT_LINK_PREFIX,
    ROSTER_LINK_PREFIX,
    linked_id,
    party_letter,
    trailing_id,
)
from floortally.functions.text import before_bracket, is_blank
from floortally.operators.components import with_component
from floortally.operators.fetches import get_latest_fetch_rows, first_rows
from floortally.operators.groups import with_group_totals
from floortally.workspace import checkpoint


def measure_stale_roster_loss(scraped: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the ballots that match a roster member, for every pair of ballot congress and roster congress.

    ``plain_matches`` match on the member link, and ``recovered`` only on its trailing id. Ballots are
    pre-aggregated by link, so only distinct links are joined to the rosters.
    """
    roster_congresses = roster.agg(collect_set("congress")).scalar()
    links = (
        get_latest_fetch_rows(scraped, "ballot_pos", "member_link")
        .groupBy("congress", "member_link")
        .agg(count("*").alias("ballots"))
        .withColumns(
            {
                "plain": linked_id("member_link", BALLOT_LINK_PREFIX),
                "ending": trailing_id("member_link"),
            }
        )
        .withColumn("rosters", roster_congresses)
        .withColumn("roster_congress", explode("rosters"))
    )
    join_keys = {
        "plain": linked_id("profile_link", ROSTER_LINK_PREFIX),
        "ending": trailing_id("profile_link"),
    }
    for key, member_id in join_keys.items():
        roster_ids = roster.select(
            col("congress").alias("roster_congress"), member_id.alias(key)
        ).distinct()
        links = links.join(
            roster_ids.withColumn(f"by_{key}", lit(True)),
            ["roster_congress", key],
            "left",
        )
    match_type = (
        when(col("by_plain"), "plain_matches")
        .when(col("by_ending"), "recovered")
        .otherwise("unmatched")
    )
    return (
        links.groupBy("congress", "roster_congress")
        .agg(
            F.sum("ballots").alias("ballots"),
            *(
                F.sum(when(match_type == name, col("ballots")).otherwise(0)).alias(name)
                for name in ("plain_matches", "recovered", "unmatched")
            ),
        )
        .withColumn("unmatched_share", col("unmatched") / col("ballots"))
    )


def find_roster_conflicts(votes: DataFrame, roster: DataFrame) -> DataFrame:
    """Find party and state values on House members' ballots that conflict with the roster for that congress."""
    member_key = ["congress", "member_id"]
    parsed_roster = roster.withColumns(
        {
            "member_id": trailing_id("profile_link"),
            "roster_party": party_letter("party"),
            "roster_state": before_bracket("state_label"),
        }
    )
    unpivoted_fields = stack(
        lit(2),
        lit("party"),
        "party",
        "roster_party",
        lit("state"),
        "state_name",
        "roster_state",
    ).alias("field", "ballot_value", "roster_value")
    ballot_value = col("ballot_value")
    roster_value = col("roster_value")
    return (
        votes.groupBy(*member_key, "party", "state_name", "vote_year")
        .agg(count("*").alias("ballots"))
        .join(
            first_rows(
                parsed_roster, member_key, "member_pos", "roster_party", "roster_state"
            ),
            member_key,
        )
        .select(*member_key, "vote_year", "ballots", unpivoted_fields)
        .filter(
            (ballot_value != "") & (roster_value != "") & (ballot_value != roster_value)
        )
        .groupBy(*member_key, "field", "ballot_value", "roster_value")
        .agg(
            F.sum("ballots").alias("ballots"),
            F.min("vote_year").alias("first_year"),
            F.max("vote_year").alias("last_year"),
        )
    )


def build_identity_clusters(scraped: DataFrame) -> DataFrame:
    """Cluster aliases (name and state pairs) that share a member id, directly or transitively.

    ``cluster_id`` is the member id to assign to an alias's unlinked ballots. ``cluster_ids`` greater
    than one means that different people have shared an alias.
    """
    alias_cols = ("ballot_name", "state_name")
    alias_counts = checkpoint(
        scraped.filter(~is_blank("ballot_name") & ~is_blank("state_name"))
        .select(
            "fetch_id",
            "ballot_pos",
            *alias_cols,
            trailing_id("member_link").alias("member_id"),
        )
        .distinct()
        .groupBy(*alias_cols, "member_id")
        .agg(count("*").alias("ballots"))
        .withColumn("alias", to_json(array(*alias_cols)))
    )
    alias_counts = with_component(
        alias_counts,
        "alias",
        alias_counts.select("alias", "member_id").dropna().toDF("a", "b"),
    )
    cluster_aggs = {
        "cluster_id": F.min("member_id"),
        "cluster_aliases": count_distinct("alias"),
        "cluster_ids": count_distinct("member_id"),
    }
    unlinked_ballots = when(col("member_id").isNull(), col("ballots")).otherwise(0)
    return (
        with_group_totals(alias_counts, ["component"], "alias", **cluster_aggs)
        .groupBy(*alias_cols, *cluster_aggs)
        .agg(
            F.sum("ballots").alias("ballots"),
            F.sum(unlinked_ballots).alias("unlinked_ballots"),
        )
        .select(*alias_cols, "ballots", "unlinked_ballots", *cluster_aggs)
    )
