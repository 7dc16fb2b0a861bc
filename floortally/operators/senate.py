"""Match Senate ballots, which have no member ID, to senators by name and aggregate the votes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    length,
    levenshtein,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from floortally.functions.members import (
    PARTY_NAMES,
    ballot_name_key,
    bracketed_state,
    full_name_key,
    surname_key,
)
from floortally.functions.text import is_blank
from floortally.functions.votes import CHAMBER_SEATS, leading_side, mark_winner
from floortally.operators.fetches import get_latest_fetch_rows, first_rows
from floortally.operators.lookups import broadcast_if_small
from floortally.operators.partitions import partitioned_by
from floortally.operators.screening import with_columns_evaluated_once

BY_FULL_NAME, BY_SURNAME = 1, 2
YEA_OR_NAY = ("Yea", "Nay")
MEMBER_COLUMNS = ("member_id", "last_name", "first_name", "party", "state_code")
DETAIL_COLUMNS = (
    "roll_call_id",
    "ballot_pos",
    "member_pos",
    "match_tier",
    *MEMBER_COLUMNS,
    "vote",
    "cleaned_name",
)

_ANY_STATE = ""


def get_latest_ballots(scraped_df: DataFrame) -> DataFrame:
    """Return the deduplicated ballots from each roll call's latest fetch."""
    return get_latest_fetch_rows(scraped_df, "ballot_pos", "ballot_name", "vote")


def build_name_keys(ballots: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return every distinct ballot name, full name and surname with its join key."""

    def select_name_keys(df: DataFrame, name_col: str, key_expr: Column) -> DataFrame:
        names_df = df.select(name_col).dropna().distinct()
        return names_df.select(
            lit(name_col).alias("kind"),
            col(name_col).alias("raw_name"),
            key_expr.alias("name_key"),
        )

    return (
        select_name_keys(ballots, "ballot_name", ballot_name_key("ballot_name"))
        .union(select_name_keys(roster_df, "full_name", full_name_key("full_name")))
        .union(select_name_keys(roster_df, "last_name", surname_key("last_name")))
    )


def match_by_name(
    ballots: DataFrame, roster_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Match ballots to senators by full name, falling back to surname, and return one row per match.

    The roster is indexed by both names first, so the ballots are joined only once. Unmatched ballots are
    retained with null roster columns. Senators who share a name match each other's ballots;
    :func:`match_by_state` disambiguates them.
    """
    join_keys = [*within, "cleaned_name"]
    lookup_df = _filter_best_tier(_explode_name_keys(roster_df), join_keys).select(
        *join_keys, "match_tier", "member_pos", *MEMBER_COLUMNS
    )
    keyed_df = with_columns_evaluated_once(
        ballots, cleaned_name=ballot_name_key("ballot_name")
    )
    return keyed_df.join(broadcast_if_small(lookup_df), join_keys, "left").fillna(
        BY_SURNAME, ["match_tier"]
    )


def match_by_state(
    ballots: DataFrame,
    roster_df: DataFrame,
    within: Sequence[str] = (),
    apply_join_hint: Callable[[DataFrame], DataFrame] = broadcast_if_small,
) -> DataFrame:
    """Match ballots to senators by name and, if present, bracketed state, and return one row per ballot.

    Roster columns are populated only if ``candidate_count`` is 1. ``apply_join_hint`` sets the roster's join strategy.
    """
    join_keys = [*within, "cleaned_name", "ballot_state"]
    state_keys = explode(array(lit(_ANY_STATE), "state_code"))
    member_cols = ("member_pos", *MEMBER_COLUMNS)
    candidate_count = size(collect_set("member_id"))
    lookup_df = (
        _filter_best_tier(
            _explode_name_keys(roster_df).withColumn("ballot_state", state_keys),
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(
            F.min("match_tier").alias("match_tier"),
            candidate_count.alias("candidate_count"),
            *(
                when(candidate_count == 1, min_by(column, "member_pos")).alias(column)
                for column in member_cols
            ),
        )
    )
    keyed_df = with_columns_evaluated_once(
        ballots,
        cleaned_name=ballot_name_key("ballot_name"),
        ballot_state=bracketed_state("ballot_name"),
    )
    matches_df = keyed_df.join(apply_join_hint(lookup_df), join_keys, "left")
    return matches_df.fillna({"candidate_count": 0, "match_tier": BY_SURNAME}).drop(
        "ballot_state"
    )


def unmatched(matches_df: DataFrame) -> DataFrame:
    """Return the ballots that were not matched to a senator."""
    return matches_df.filter(col("member_id").isNull())


def find_unmatched_scraped_ballots(
    scraped_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Return the latest ballots with no match in their congress, matching first to shuffle only unmatched rows."""
    unmatched_df = unmatched(match_by_name(scraped_df, roster_df, within=["congress"]))
    ballot_cols = ("ballot_name", "cleaned_name", "vote")
    latest_df = get_latest_fetch_rows(
        scraped_df, "ballot_pos", *ballot_cols, among=unmatched_df
    )
    return latest_df.select("roll_call_id", "ballot_pos", "congress", *ballot_cols)


def deduplicate_member_matches(matches_df: DataFrame) -> DataFrame:
    """Keep each member's first match per roll call. All unmatched ballots are treated as a single member.

    The result is partitioned by page, so downstream aggregations need no further shuffle.
    """
    window = Window.partitionBy(*_page_key_columns(matches_df), "member_id").orderBy(
        "match_tier", "ballot_pos", "member_pos"
    )
    ranked_df = _partition_by_page(matches_df).withColumn(
        "match_no", row_number().over(window)
    )
    return ranked_df.filter(col("match_no") == 1).drop("match_no")


def head_counts(
    matches_df: DataFrame, seats: int = CHAMBER_SEATS["senate"]
) -> DataFrame:
    """Count members per roll call. The caucus and vote breakdown is null unless the total equals ``seats``."""
    has_expected_size = count("*") == seats
    conditions = {
        "democrats_and_independents": col("party").isin("D", "I"),
        "republicans": col("party") == "R",
        "yea_count": col("vote") == "Yea",
        "nay_count": col("vote") == "Nay",
        "not_voting": col("vote") == "Not Voting",
    }
    return (
        deduplicate_member_matches(matches_df)
        .groupBy(*_page_key_columns(matches_df))
        .agg(
            count("*").alias("total_members"),
            has_expected_size.alias("size_ok"),
            *(
                when(has_expected_size, count_if(condition)).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .drop("fetch_id")
    )


def count_member_id_frequency(
    matches_df: DataFrame, seats: int = CHAMBER_SEATS["senate"]
) -> DataFrame:
    """Count each member's matches on roll calls whose member count differs from ``seats``."""
    page_keys = _page_key_columns(matches_df)
    return (
        _partition_by_page(matches_df)
        .groupBy(*page_keys, "member_id")
        .agg(
            count("*").alias("matched_rows"),
            count_distinct("ballot_pos").alias("ballots"),
        )
        .withColumn("total_members", count("*").over(Window.partitionBy(*page_keys)))
        .filter((col("total_members") != seats) & col("member_id").isNotNull())
        .select("roll_call_id", "member_id", "total_members", "matched_rows", "ballots")
    )


def party_vote_counts(matches_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Count ``members`` by roll call, party and vote, excluding rows with a null party or vote."""
    return _count_party_votes(matches_df).select(
        "roll_call_id", "party", "vote", *keep, "members"
    )


def party_summary(
    matches_df: DataFrame, party_names: Mapping[str, str] | None = PARTY_NAMES
) -> DataFrame:
    """Return one row per roll call and vote, with a count column for each named party and the leading side flagged.

    If ``party_names`` is None, all party counts are returned in a single ``by_party`` map column instead.
    """

    def sum_members_if(condition: Column) -> Column:
        return F.sum(when(condition, col("members")).otherwise(0))

    if party_names is None:
        party_aggs = {
            "by_party": map_from_entries(collect_list(struct("party", "members")))
        }
    else:
        party_aggs = {
            name.lower(): sum_members_if(col("party") == code)
            for code, name in party_names.items()
        }
        party_aggs["other_parties"] = sum_members_if(~col("party").isin(*party_names))
    page_keys = _page_key_columns(matches_df)
    roll_call_window = Window.partitionBy(*page_keys)
    yeas, nays = (
        sum_members_if(col("label") == side).over(roll_call_window)
        for side in YEA_OR_NAY
    )
    return (
        _count_party_votes(matches_df)
        .groupBy(*page_keys, col("vote").alias("label"))
        .agg(
            *(expr.alias(name) for name, expr in party_aggs.items()),
            F.sum("members").alias("members"),
        )
        .withColumn("is_winner", col("label") == leading_side(yeas, nays, YEA_OR_NAY))
        .select(
            "roll_call_id",
            "label",
            mark_winner("label", "is_winner").alias("vote"),
            *party_aggs,
            "is_winner",
            row_number()
            .over(roll_call_window.orderBy(desc("label")))
            .alias("sort_pos"),
        )
    )


def find_namesake_miscounts(
    name_matches_df: DataFrame, state_matches_df: DataFrame
) -> DataFrame:
    """Return the senators whose vote differs between matching by name alone and by name and state."""
    join_keys = ["roll_call_id", "member_id"]
    counted_df = (
        deduplicate_member_matches(name_matches_df)
        .select(*join_keys, "ballot_pos", "vote")
        .toDF(*join_keys, "counted_pos", "counted_vote")
    )
    expected_df = first_rows(
        state_matches_df, join_keys, "ballot_pos", "ballot_pos", "vote"
    ).toDF(*join_keys, "own_pos", "own_vote")
    return counted_df.join(expected_df, join_keys).filter(
        ~col("counted_vote").eqNullSafe(col("own_vote"))
    )


def suggest_name_matches(
    unmatched_df: DataFrame, roster_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the senator with the closest surname, by Levenshtein distance, for each unmatched name in a congress.

    Each distinct name is compared once, and only with surnames whose length differs by at most ``max_distance``.
    """
    names_df = (
        unmatched_df.filter(~is_blank("cleaned_name"))
        .groupBy("congress", "cleaned_name")
        .agg(count("*").alias("ballots"))
    )
    surnames_df = (
        roster_df.dropna(subset=["member_id", "last_name"])
        .withColumn("surname", surname_key("last_name"))
        .withColumn("slack", explode(sequence(lit(-max_distance), lit(max_distance))))
        .withColumnRenamed("congress", "roster_congress")
    )
    distance = levenshtein("cleaned_name", "surname")
    join_condition = (
        (col("congress") == col("roster_congress"))
        & (length("cleaned_name") == length("surname") + col("slack"))
        & (distance <= max_distance)
    )
    return (
        names_df.join(broadcast_if_small(surnames_df), join_condition, "left")
        .groupBy(*names_df.columns)
        .agg(
            F.min(
                struct(
                    distance.alias("distance"), "member_pos", "member_id", "last_name"
                )
            ).alias("nearest")
        )
        .select(
            *names_df.columns,
            "nearest.member_id",
            "nearest.last_name",
            "nearest.distance",
        )
    )


def _page_key_columns(matches_df: DataFrame) -> list[str]:
    """Return the columns that identify a roll call. Scraped ballots are already partitioned by the selected fetch."""
    return [
        column
        for column in ("fetch_id", "roll_call_id")
        if column in matches_df.columns
    ]


def _partition_by_page(matches_df: DataFrame) -> DataFrame:
    return (
        matches_df
        if "fetch_id" in matches_df.columns
        else partitioned_by(matches_df, "roll_call_id")
    )


def _count_party_votes(matches_df: DataFrame) -> DataFrame:
    votes_df = deduplicate_member_matches(matches_df).dropna(subset=["party", "vote"])
    return votes_df.groupBy(*_page_key_columns(matches_df), "party", "vote").agg(
        count("*").alias("members")
    )


def _explode_name_keys(roster_df: DataFrame) -> DataFrame:
    keys_by_tier = create_map(
        lit(BY_FULL_NAME),
        full_name_key("full_name"),
        lit(BY_SURNAME),
        surname_key("last_name"),
    )
    return roster_df.filter(col("member_id").isNotNull()).select(
        "*", explode(keys_by_tier).alias("match_tier", "cleaned_name")
    )


def _filter_best_tier(lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    best_tier = F.min("match_tier").over(Window.partitionBy(*join_keys))
    return lookup_df.withColumn("best_tier", best_tier).filter(
        col("match_tier") == col("best_tier")
    )
