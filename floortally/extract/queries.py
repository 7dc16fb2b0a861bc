"""Extraction queries over the archive in ``data_dir``. Output and quarantine tables are written to a new run folder."""

from pyspark.sql import DataFrame, SparkSession

from floortally.extract import (
    house_pages,
    lookup,
    manifest,
    refetch,
    rosters,
    senate_pages,
)
from floortally.operators.screening import accepted
from floortally.sinks.tables import Table, write_with_quarantine
from floortally.sources.archive import Archive
from floortally.workspace import new_run_folder, staged


def vote_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, URL and filename stems of every requested roll call. Invalid requests are quarantined."""
    requests = Archive(spark, data_dir).table("vote_requests")
    Table(spark, new_run_folder(spark, "invalid_requests"), ["request_id"]).write(
        manifest.invalid_requests(requests)
    )
    return manifest.build_manifest(requests).drop("short_stem")


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid requests with their rejection reason."""
    return manifest.invalid_requests(Archive(spark, data_dir).table("vote_requests"))


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored page of every requested roll call, or the reason it must be refetched."""
    archive = Archive(spark, data_dir)
    roll_calls = manifest.build_manifest(archive.table("vote_requests"))
    page_statuses = lookup.add_page_status(roll_calls, archive.table("vote_pages"))
    return page_statuses.select("roll_call_id", "url", "fetches", "fetch_id", "status")


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored page of every requested roll call, with its raw response body."""
    archive = Archive(spark, data_dir)
    fetches = archive.table("vote_pages")
    latest_pages = lookup.get_latest_pages(
        manifest.build_manifest(archive.table("vote_requests")), fetches
    )
    return lookup.join_page_bodies(staged(latest_pages), fetches).select(
        "roll_call_id", "url", "fetch_id", "body"
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested roll calls whose page is missing, unparseable or truncated, with pending request counts."""
    return refetch.refetch_queue(Archive(spark, data_dir))


def house_ballots_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ballots from every stored House page. Malformed rows and pages are quarantined."""
    parsed_pages = house_pages.parse(Archive(spark, data_dir).house_pages())
    return _store(house_pages.ballots(parsed_pages), "house_ballots")


def house_ballots_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only each ballot's name and vote from every stored House page, as read by the job for both chambers."""
    ballots = accepted(
        house_pages.ballots(house_pages.parse(Archive(spark, data_dir).house_pages()))
    )
    return ballots.select("fetch_id", "ballot_pos", "ballot_name", "vote")


def house_totals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the published totals from every stored House page. Pages without them are quarantined."""
    parsed_pages = house_pages.parse(Archive(spark, data_dir).house_pages())
    return _store(house_pages.totals(parsed_pages), "house_totals")


def house_roster_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract members from every stored House roster, with parsed names and state codes. Invalid rows are quarantined."""
    archive = Archive(spark, data_dir)
    return _store(
        rosters.house_members(
            archive.house_member_lists(), archive.table("state_codes")
        ),
        "house_members",
    )


def house_roster_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every stored House roster in compact form. Incomplete rows are quarantined."""
    return _store(
        rosters.house_members_compact(Archive(spark, data_dir).house_member_lists()),
        "house_members",
    )


def senate_block_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and raw ballot block from every stored Senate page, for debugging parse errors."""
    pages = Archive(spark, data_dir).senate_pages().dropna(subset=["body"])
    return senate_pages.blocks(pages).select("fetch_id", "title", "block")


def senate_ballots_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ballots from every stored Senate page. Unavailable and unparseable pages are quarantined."""
    parsed_pages = senate_pages.parse(Archive(spark, data_dir).senate_pages())
    return _store(senate_pages.ballots(parsed_pages), "senate_ballots")


def senate_roster_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract senators from every stored roster. Malformed rosters and incomplete member records are quarantined."""
    return _store(
        rosters.senators(Archive(spark, data_dir).senate_member_lists()), "senators"
    )


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the table headers of House pages over time to detect breaking schema drift."""
    return house_pages.summarize_table_layouts(Archive(spark, data_dir).house_pages())


def _store(validated_df: DataFrame, name: str) -> DataFrame:
    return write_with_quarantine(
        validated_df, new_run_folder(validated_df.sparkSession, name), key="fetch_id"
    )
