"""Data quality checks on the scraped archive: duplicates, gaps, corrections and totals reconciliation."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, max_by, stack

from floortally.functions.members import (
    MAJOR_PARTIES,
    PARTY_NAMES,
    is_member_id,
    extract_link_suffix,
)
from floortally.functions.text import is_blank
from floortally.functions.times import is_late_arrival, fetch_order, time_bucket
from floortally.functions.votes import matches_stance, stance_name, stance_index
from floortally.operators.fetches import count_ballots, first_rows, in_newest_fetch
from floortally.operators.groups import with_group_totals
from floortally.operators.sequences import (
    SEQUENCE_NUMBERS_PER_BLOCK,
    Ordering,
    find_runs,
    with_previous_row,
)
from floortally.workspace import staged


def build_quality_profile(raw_ballots: DataFrame, chamber: str) -> DataFrame:
    """Count duplicate, superseded, late-arriving, blank and unknown-vote rows per congress.

    Aggregates a single scan from ballot level up to fetch, roll call and congress level.
    """
    quality_checks = {
        "late": is_late_arrival(),
        "blank_names": is_blank("ballot_name"),
        "blank_votes": is_blank("vote"),
        "unknown_votes": ~is_blank("vote")
        & (stance_name(stance_index("vote")) == "other"),
    }
    fetch_keys = ("congress", "roll_call_id", "fetched_at", "fetch_id")
    sums = [
        F.sum(column).alias(column)
        for column in ("raw_rows", "ballots", *quality_checks)
    ]
    return (
        count_ballots(raw_ballots, fetch_keys, ballots=lit(True), **quality_checks)
        .groupBy("congress", "roll_call_id")
        .agg(
            *sums,
            count("*").alias("fetches"),
            max_by("ballots", fetch_order()).alias("current"),
        )
        .groupBy("congress")
        .agg(
            *sums,
            count("*").alias("roll_calls"),
            *(F.sum(name).alias(name) for name in ("fetches", "current")),
        )
        .select(
            lit(chamber).alias("chamber"),
            "congress",
            "raw_rows",
            "roll_calls",
            "fetches",
            "ballots",
            (col("raw_rows") - col("ballots")).alias("repeated_rows"),
            (col("ballots") - col("current")).alias("superseded"),
            *quality_checks,
        )
    )


def roll_call_gaps(house_ballots: DataFrame, senate_ballots: DataFrame) -> DataFrame:
    """Return the ranges of missing vote numbers below the maximum of each year or session."""
    partition_keys = ("chamber", "congress", "period")
    vote_numbers = (
        house_ballots.select(lit("house"), "congress", "vote_year", "vote_number")
        .union(
            senate_ballots.select(
                lit("senate"), "congress", "session_no", "vote_number"
            )
        )
        .toDF(*partition_keys, "vote_number")
        .filter(col("vote_number") > 0)
        .distinct()
    )
    ordering = Ordering(
        partition_keys,
        ["vote_number"],
        floor(col("vote_number") / SEQUENCE_NUMBERS_PER_BLOCK),
    )
    return (
        with_previous_row(vote_numbers, ordering)
        .select(
            *partition_keys,
            (coalesce("previous.vote_number", lit(0)) + 1).alias("first_missing"),
            (col("vote_number") - 1).alias("last_missing"),
        )
        .withColumn("missing", col("last_missing") - col("first_missing") + 1)
        .filter(col("missing") > 0)
    )


def find_ballot_corrections(raw_ballots: DataFrame) -> DataFrame:
    """Return House votes that differ from the same member's vote in the previous fetch that listed them."""
    # Most roll calls are fetched once. As long as refetches are few, Spark applies the semi join before aggregating.
    fetches = raw_ballots.select("roll_call_id", "fetch_id").distinct()
    refetches = with_group_totals(
        fetches, ["roll_call_id"], "fetch_id", refetched=count("*") > 1
    ).filter("refetched")
    ballot_keys = ["member_id", "roll_call_id"]
    refetched_ballots = (
        raw_ballots.withColumn("member_id", extract_link_suffix("member_link"))
        .filter(is_member_id("member_id"))
        .transform(
            first_rows, ["fetch_id", "fetched_at", *ballot_keys], "ballot_pos", "vote"
        )
        .join(staged(refetches.select("fetch_id")), "fetch_id", "left_semi")
    )
    return (
        find_runs(
            refetched_ballots,
            Ordering.of_fetches(*ballot_keys, block=time_bucket("fetched_at", 60)),
            col("vote"),
        )
        .filter(col("previous").isNotNull())
        .select(
            "roll_call_id",
            "member_id",
            "first.fetch_id",
            "first.fetched_at",
            col("previous.last.fetch_id").alias("previous_fetch_id"),
            col("previous.value").alias("old_vote"),
            col("value").alias("new_vote"),
        )
    )


def reconcile_totals(raw_ballots: DataFrame, totals: DataFrame) -> DataFrame:
    """Return mismatches between a House page's ballot counts and its published totals, by party and stance."""
    stance_totals = {
        "yes": coalesce("yeas", "ayes"),
        "no": coalesce("nays", "noes"),
        "present": col("present"),
        "absent": col("not_voting"),
    }
    published = first_rows(
        totals.withColumns(stance_totals),
        ["fetch_id", "party"],
        "row_pos",
        *stance_totals,
    ).unpivot(["fetch_id", "party"], list(stance_totals), "stance", "published")
    conditions, stack_args = {}, []
    for party, stance in product(MAJOR_PARTIES, stance_totals):
        conditions[f"{party}_{stance}"] = col("party").startswith(
            party
        ) & matches_stance("vote", stance)
        stack_args += [lit(PARTY_NAMES[party]), lit(stance), f"{party}_{stance}"]
    return (
        count_ballots(raw_ballots, ["fetch_id"], **conditions)
        .transform(in_newest_fetch, raw_ballots)
        .select(
            "roll_call_id",
            "fetch_id",
            stack(lit(len(conditions)), *stack_args).alias(
                "party", "stance", "counted"
            ),
        )
        .join(published, ["fetch_id", "party", "stance"], "left")
        .filter(~col("counted").eqNullSafe(col("published")))
        .withColumn("difference", col("counted") - col("published"))
        .select(
            "roll_call_id",
            "party",
            "stance",
            "fetch_id",
            "counted",
            "published",
            "difference",
        )
    )
