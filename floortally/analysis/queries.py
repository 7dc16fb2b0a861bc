"""Analysis queries over the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from floortally.analysis import (
    defections,
    delegations,
    estimates,
    identity,
    members,
    networks,
    parties,
    quality,
    similarity,
)
from floortally.operators.fetches import get_latest_fetches
from floortally.operators.member_votes import (
    house_votes,
    senate_votes,
    build_unified_votes,
)
from floortally.sources.archive import Archive
from floortally.workspace import new_run_folder, staged


def ballot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, late-arriving, blank and unknown-vote rows per chamber and congress."""
    archive = Archive(spark, data_dir)
    house_profile = quality.build_quality_profile(
        archive.table("house_ballots"), "house"
    )
    return house_profile.union(
        quality.build_quality_profile(archive.table("senate_ballots"), "senate")
    )


def roll_call_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote numbers missing from the scraped archive, as ranges to backfill."""
    archive = Archive(spark, data_dir)
    return quality.roll_call_gaps(
        archive.table("house_ballots"), archive.table("senate_ballots")
    )


def ballot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return House votes that changed between fetches of the same roll call."""
    return quality.find_ballot_corrections(_load_house_ballots(spark, data_dir))


def house_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between House ballot counts and the totals published on the same page."""
    return quality.reconcile_totals(
        _load_house_ballots(spark, data_dir),
        Archive(spark, data_dir).table("house_totals"),
    )


def stale_roster_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the House ballots left unmatched when joined to the roster of another congress."""
    return identity.measure_stale_roster_loss(
        _load_house_ballots(spark, data_dir),
        Archive(spark, data_dir).table("house_roster"),
    )


def ballot_roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return House members whose party or state on the ballots conflicts with the roster."""
    votes = house_votes(_load_house_ballots(spark, data_dir), carry=["state_name"])
    return identity.find_roster_conflicts(
        votes, Archive(spark, data_dir).table("house_roster")
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the name variants of each House member, linked by shared member IDs."""
    return identity.build_identity_clusters(_load_house_ballots(spark, data_dir))


def member_vote_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's votes and attendance per congress, ranked by missed votes."""
    return members.summarize_vote_records(build_unified_votes(Archive(spark, data_dir)))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive roll calls missed by a House member."""
    return members.find_absence_streaks(_load_house_votes(spark, data_dir))


def rolling_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each senator's attendance over a rolling window of 20 roll calls."""
    return members.compute_rolling_attendance(_load_senate_votes(spark, data_dir))


def party_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ballots at which a House member changed party."""
    return members.find_party_switches(_load_house_votes(spark, data_dir))


def member_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member arrivals, retention, chamber changes and departures per congress."""
    return members.build_member_careers(build_unified_votes(Archive(spark, data_dir)))


def party_unity_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each roll call as party-line, bipartisan or unanimous, with each major party's cohesion."""
    return parties.unity_votes(build_unified_votes(Archive(spark, data_dir)))


def polarization_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly polarization between the two major parties in the House."""
    return parties.compute_polarization_by_year(_load_house_votes(spark, data_dir))


def decisive_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roll calls whose outcome absent members could have changed by voting with their parties."""
    return parties.find_decisive_absences(build_unified_votes(Archive(spark, data_dir)))


def member_party_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each House member votes with their party on party-line votes."""
    return defections.compute_party_loyalty(_load_house_votes(spark, data_dir))


def top_party_defectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten members of each major party who most often vote against it."""
    return defections.rank_top_defectors(build_unified_votes(Archive(spark, data_dir)))


def decisive_defectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose votes against their own party determined which side had more votes."""
    return defections.find_decisive_defectors(
        build_unified_votes(Archive(spark, data_dir))
    )


def defector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs and triples of House members who frequently vote against their party together."""
    return defections.find_defector_groups(
        _load_house_votes(spark, data_dir),
        get_latest_fetches(_load_house_ballots(spark, data_dir)),
    )


def state_delegation_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate House votes by state delegation and roll call."""
    votes = house_votes(_load_house_ballots(spark, data_dir), carry=["state_name"])
    return delegations.compute_house_delegation_votes(
        votes, Archive(spark, data_dir).table("state_codes")
    )


def senate_split_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a state's two senators vote on opposite sides."""
    return delegations.count_split_senate_delegations(
        Archive(spark, data_dir).table("senate_ballots")
    )


def vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up House and Senate ballots by chamber, congress, party and state, with subtotals."""
    return delegations.vote_rollup(build_unified_votes(Archive(spark, data_dir)))


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise voting agreement between House members."""
    return networks.agreement(_load_house_votes(spark, data_dir))


def cross_party_allies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three senators of the other major party that each senator agrees with most."""
    return networks.find_cross_party_allies(staged(_load_senate_votes(spark, data_dir)))


def voting_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voting blocs: connected components of House members linked by near-perfect agreement."""
    return networks.voting_blocs(
        _load_house_stances(spark, data_dir),
        get_latest_fetches(_load_house_ballots(spark, data_dir)),
    )


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each House member's centrality in the nearest-neighbor voting graph."""
    return networks.compute_centrality(_load_house_votes(spark, data_dir))


def identical_roll_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return House roll calls with exactly the same members on each side."""
    return similarity.find_identical_roll_calls(_load_house_votes(spark, data_dir))


def vote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby House roll calls with near-identical votes into series, so a contested issue counts once."""
    return similarity.build_vote_series(_load_house_stances(spark, data_dir))


def similar_roll_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each House roll call to another in the same congress with near-identical votes."""
    return similarity.similar_roll_calls(_load_house_stances(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of House vote margins per congress."""
    return estimates.estimate_margin_quantiles(_load_house_ballots(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct roll call and ballot counts in the raw House feed per month, per year and overall."""
    return estimates.estimate_distinct_counts(_load_house_ballots(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of House ballots, stratified by congress and party."""
    return estimates.audit_sample(_load_house_ballots(spark, data_dir))


def _load_house_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("house_ballots")


def _load_house_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_votes(_load_house_ballots(spark, data_dir))


def _load_house_stances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned House votes to avoid recomputation in queries that read them twice."""
    return staged(_load_house_votes(spark, data_dir).drop("party", "chamber"))


def _load_senate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return senate_votes(archive.table("senate_ballots"), archive.table("senate_roster"))
