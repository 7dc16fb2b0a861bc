"""Per-member reports: voting records, attendance, party switches and careers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    rank,
    size,
    sort_array,
    when,
)

from floortally.functions.votes import STANCES, count_stance
from floortally.operators.sequences import Ordering, find_runs, with_running_sums
from floortally.workspace import checkpoint


def summarize_vote_records(votes: DataFrame) -> DataFrame:
    """Count each member's stances per chamber and congress, and rank members by absence rate."""
    absence_window = Window.partitionBy("chamber", "congress").orderBy(
        desc("absence_rate")
    )
    return (
        votes.groupBy("chamber", "congress", "member_id")
        .agg(
            count("*").alias("roll_calls"),
            *(count_stance(stance).alias(f"{stance}_count") for stance in STANCES),
        )
        .withColumn("absence_rate", col("absent_count") / col("roll_calls"))
        .withColumn("absence_rank", rank().over(absence_window))
    )


def find_absence_streaks(house_votes: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each member's streaks of consecutive absences across years; ``ongoing`` if they have not voted since."""
    return (
        find_runs(
            house_votes, Ordering.of_ballots("vote_year"), col("stance") == "absent"
        )
        .filter(col("value") & (col("length") >= min_length))
        .select(
            "member_id",
            col("first.roll_call_id").alias("first_roll_call"),
            col("last.roll_call_id").alias("last_roll_call"),
            col("length").alias("missed"),
            col("is_final").alias("ongoing"),
        )
    )


def find_party_switches(house_votes: DataFrame) -> DataFrame:
    """Find ballots whose party differs from the member's previous non-null party."""
    return (
        find_runs(
            house_votes.dropna(subset=["party"]),
            Ordering.of_ballots("vote_year"),
            col("party"),
        )
        .filter(col("previous").isNotNull())
        .select(
            "member_id",
            "first.roll_call_id",
            col("previous.last.roll_call_id").alias("previous_roll_call"),
            col("previous.value").alias("old_party"),
            col("value").alias("new_party"),
        )
    )


def compute_rolling_attendance(
    senate_votes: DataFrame, window_size: int = 20
) -> DataFrame:
    """Compute a senator's attendance over the last ``window_size`` ballots and cumulative absences at each ballot.

    Absences in the window are the running total minus the total ``window_size`` ballots earlier,
    looked up with a self-join.
    """
    ordering = Ordering.of_ballots("congress", "session_no")
    running_totals = with_running_sums(
        senate_votes.select(
            "member_id",
            *ordering.order,
            (col("stance") == "absent").cast("int").alias("missed"),
        ),
        ordering,
        ballot_no=lit(1),
        career_missed=col("missed"),
    )
    lagged_totals = running_totals.select(
        "member_id",
        (col("ballot_no") + window_size).alias("ballot_no"),
        col("career_missed").alias("missed_before"),
    )
    recent_ballots = least("ballot_no", lit(window_size))
    recent_missed = col("career_missed") - coalesce("missed_before", lit(0))
    return running_totals.join(
        lagged_totals, ["member_id", "ballot_no"], "left"
    ).select(
        "roll_call_id",
        "member_id",
        recent_ballots.alias("recent_ballots"),
        recent_missed.alias("recent_missed"),
        ((recent_ballots - recent_missed) / recent_ballots).alias("attendance"),
        "career_missed",
    )


def build_member_careers(votes: DataFrame) -> DataFrame:
    """Return one row per member and term, with their parties, arrival type and whether they left afterwards.

    ``arrival`` is ``unknown`` in a chamber's earliest congress, otherwise ``stayed``, ``moved`` (from the
    other chamber), ``returned`` or ``new``. ``departs`` is null in a chamber's latest congress.
    """
    term_key = ("member_id", "congress", "chamber")
    terms = checkpoint(
        votes.groupBy(*term_key, "party")
        .agg(count("*").alias("ballots"))
        .groupBy(*term_key)
        .agg(
            F.sum("ballots").alias("ballots"),
            sort_array(collect_list("party")).alias("parties"),
        )
    )
    bounds = terms.groupBy("chamber").agg(
        F.min("congress").alias("earliest"), F.max("congress").alias("latest")
    )
    congress = col("congress")
    career_window = Window.partitionBy("member_id").orderBy("congress")

    def chambers_at_offset(offset: int) -> Column:
        return collect_list("chamber").over(career_window.rangeBetween(offset, offset))

    return terms.join(bounds, "chamber").select(
        *terms.columns,
        when(congress == col("earliest"), "unknown")
        .when(array_contains(chambers_at_offset(-1), col("chamber")), "stayed")
        .when(size(chambers_at_offset(-1)) > 0, "moved")
        .when(F.min("congress").over(career_window) < congress, "returned")
        .otherwise("new")
        .alias("arrival"),
        when(
            congress < col("latest"),
            ~array_contains(chambers_at_offset(1), col("chamber")),
        ).alias("departs"),
    )
