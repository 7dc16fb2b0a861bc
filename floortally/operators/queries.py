"""Detail, head count and summary queries over the scraped ballots in the archive at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from floortally.operators import senate
from floortally.sources.archive import Archive


def senate_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key of every ballot name, full name and surname."""
    archive = Archive(spark, data_dir)
    return senate.build_name_keys(
        archive.table("senate_ballots"), archive.table("senate_roster")
    )


def senate_vote_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the latest Senate ballots to senators by full name, falling back to surname."""
    return _load_matches_by_name(spark, data_dir).select(*senate.DETAIL_COLUMNS)


def senate_unmatched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Senate ballots that match no senator by either full name or surname."""
    archive = Archive(spark, data_dir)
    return senate.find_unmatched_scraped_ballots(
        archive.table("senate_ballots"), archive.table("senate_roster")
    )


def senate_head_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Senate roll call has 100 members and, if so, report its caucus and vote counts."""
    return senate.head_counts(_load_matches_by_name(spark, data_dir))


def senate_id_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each senator's matches on roll calls with an unexpected member count."""
    return senate.count_member_id_frequency(_load_matches_by_name(spark, data_dir))


def party_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senators by roll call, party and vote, in long format to support any number of parties."""
    return senate.party_vote_counts(_load_matches_by_name(spark, data_dir))


def senate_partisan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each Senate roll call by vote and party, and flag the leading side."""
    return senate.party_summary(_load_matches_by_name(spark, data_dir))


def senate_match_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the latest Senate ballots by name and state to disambiguate senators who share a name."""
    matches_df = _load_matches_by_state(spark, data_dir)
    return matches_df.select(
        "roll_call_id",
        "ballot_pos",
        "vote",
        "candidate_count",
        "member_id",
        "party",
        "state_code",
    )


def namesake_miscounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senators who are assigned another senator's vote when matched by name alone."""
    return senate.find_namesake_miscounts(
        _load_matches_by_name(spark, data_dir), _load_matches_by_state(spark, data_dir)
    )


def senate_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching senator for each misspelled ballot name."""
    roster_df = Archive(spark, data_dir).table("senate_roster")
    return senate.suggest_name_matches(
        senate_unmatched_report(spark, data_dir), roster_df
    )


def _load_matches_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    ballots_df = senate.get_latest_ballots(archive.table("senate_ballots"))
    return senate.match_by_name(
        ballots_df, archive.table("senate_roster"), within=["congress"]
    )


def _load_matches_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    ballots_df = senate.get_latest_ballots(archive.table("senate_ballots"))
    return senate.match_by_state(
        ballots_df, archive.table("senate_roster"), within=["congress"]
    )
