"""Populate each streaming table by replaying the archive in ``data_dir`` as a stream, and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from floortally.sources.archive import Archive
from floortally.streaming import ballots, pages
from floortally.streaming.feeds import replay_table
from floortally.streaming.fulfilment import request_fulfilment
from floortally.workspace import new_run_folder


def stream_house_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each House roll call's result, updated as new and corrected pages arrive."""
    return pages.house_results(
        _feed(spark, data_dir, "vote_pages"), new_run_folder(spark, "house_results")
    ).catch_up()


def stream_senate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Senate ballots by party and vote, replacing a roll call when a newer fetch arrives."""
    ballots_df = _feed(spark, data_dir, "senate_ballots")
    roster_df = Archive(spark, data_dir).table("senate_roster")
    return ballots.senate_summaries(
        ballots_df, roster_df, new_run_folder(spark, "senate_summaries")
    ).catch_up()


def stream_ballot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each Senate ballot exactly once, as either accepted or quarantined."""
    ballots_df = _feed(spark, data_dir, "senate_ballots")
    return ballots.senate_ballot_ingest(
        ballots_df, new_run_folder(spark, "ballot_ingest")
    ).catch_up()


def stream_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per House member, retracting superseded votes when a correction arrives."""
    ballots_df = _feed(spark, data_dir, "house_ballots")
    return ballots.member_totals(
        ballots_df, new_run_folder(spark, "member_totals")
    ).catch_up()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of failed fetches, empty bodies and late arrivals in the page stream."""
    return pages.fetch_health(
        _feed(spark, data_dir, "vote_pages"), new_run_folder(spark, "fetch_health")
    ).catch_up()


def stream_request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requests were fulfilled within an hour, and their latency."""
    requests_df = _feed(spark, data_dir, "vote_requests")
    fetches_df = _feed(spark, data_dir, "vote_pages")
    return request_fulfilment(
        requests_df, fetches_df, new_run_folder(spark, "fulfilment")
    ).catch_up()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's polling sessions to help identify redundant polling."""
    return pages.poll_sessions(
        _feed(spark, data_dir, "vote_pages"), new_run_folder(spark, "poll_sessions")
    ).catch_up()


def stream_size_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for Senate pages with the wrong senator count. A newer complete fetch closes the alert."""
    return pages.size_alerts(
        _feed(spark, data_dir, "vote_pages"), new_run_folder(spark, "size_alerts")
    ).catch_up()


def _feed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table(Archive(spark, data_dir), table_name)
