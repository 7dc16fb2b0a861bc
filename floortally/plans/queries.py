"""Job entry points for the archive in ``data_dir``. Each writes to a new run folder and returns its main result."""

from pyspark.sql import DataFrame, SparkSession

from floortally.plans.backfill import Backfill
from floortally.plans.ballot_store import BallotStore, split_into_yearly_batches
from floortally.plans.both_chambers import run_both_chambers
from floortally.plans.buckets import BucketConfig
from floortally.plans.chamber_jobs import HouseJob, SenateJob
from floortally.plans.page_archive import compact_pages
from floortally.plans.publishing import publish, write_and_publish
from floortally.plans.roster_history import RosterHistory
from floortally.sources.archive import Archive
from floortally.workspace import new_run_folder

RELEASE_PREFIX = "releases/votes/"


def house_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detail, summary and head count of every requested House roll call; return the detail."""
    return HouseJob(Archive(spark, data_dir)).run(new_run_folder(spark, "house_job"))


def house_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the published totals by party for every requested House roll call."""
    return HouseJob(Archive(spark, data_dir)).run_summaries(
        new_run_folder(spark, "house_summaries")
    )


def senate_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detail, summary, head count and unmatched names of every requested Senate roll call; return the detail."""
    return SenateJob(Archive(spark, data_dir)).run(new_run_folder(spark, "senate_job"))


def senate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ballot counts by party for every requested Senate roll call."""
    return SenateJob(Archive(spark, data_dir)).run_summaries(
        new_run_folder(spark, "senate_summaries")
    )


def both_chambers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ballots by name for both chambers' requested roll calls, check the chamber size and write them as CSV."""
    return run_both_chambers(
        Archive(spark, data_dir), new_run_folder(spark, "both_chambers")
    )


def publish_vote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each roll call's four files to the requested buckets and list the published objects."""
    return publish(
        Archive(spark, data_dir), BucketConfig(new_run_folder(spark, "buckets"))
    )


def write_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both chambers' files, with a column per Senate party, and publish them under a prefix in the same run."""
    buckets = BucketConfig(new_run_folder(spark, "buckets"), RELEASE_PREFIX)
    return write_and_publish(
        Archive(spark, data_dir), new_run_folder(spark, "release"), buckets
    )


def resume_vote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the requested roll calls, stop, resume in a second run, and return the ledger."""
    archive = Archive(spark, data_dir)
    folder = new_run_folder(spark, "backfill")
    Backfill(spark, folder).run(archive, batches=2, stop_after=1)
    return Backfill(spark, folder).run(archive, batches=1)


def ballot_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the House fetches into a table of current ballots, in yearly batches by ingestion time."""
    store = BallotStore(spark, new_run_folder(spark, "ballot_store"))
    ballot_cols = ("ballot_name", "member_link", "party", "state_name", "vote")
    for batch in split_into_yearly_batches(
        Archive(spark, data_dir).table("house_ballots")
    ):
        store.merge(
            batch.select(
                "roll_call_id", "ballot_pos", "fetch_id", "fetched_at", *ballot_cols
            )
        )
    return store.table.read()


def roster_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the member lists into an SCD Type 2 roster history, in yearly batches by ingestion time."""
    history = RosterHistory(spark, new_run_folder(spark, "roster_history"))
    for batch in split_into_yearly_batches(
        Archive(spark, data_dir).table("roster_pages")
    ):
        history.merge(batch)
    return history.read()


def page_archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one body per page version; return each version's first/last seen times, size and checksum."""
    fetches = Archive(spark, data_dir).table("vote_pages")
    return compact_pages(fetches, new_run_folder(spark, "page_versions")).drop("body")
