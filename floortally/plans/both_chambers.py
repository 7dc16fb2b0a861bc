"""A combined job for both chambers' requests, with a shared name-matching rule and file layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from floortally.extract import house_pages, lookup, manifest, rosters, senate_pages
from floortally.operators import either_chamber
from floortally.operators.screening import accepted, filter_rejected
from floortally.plans.buckets import BucketConfig
from floortally.plans.chamber_jobs import quarantine_requests
from floortally.sinks import layouts
from floortally.sinks.files import file_path, files_of, render_files, write_files
from floortally.sinks.tables import Table
from floortally.sources.archive import Archive
from floortally.workspace import checkpoint, run_concurrently, staged

_BALLOT_COLUMNS = ("roll_call_id", "chamber", "ballot_pos", "ballot_name", "vote")


def load_selected_ballots(archive: Archive, roll_calls: DataFrame) -> DataFrame:
    """Parse and validate ballots for each roll call's ``fetch_id``. Senate ballots have no member id, party or state."""
    passthrough_cols = ("roll_call_id", "chamber", "fetch_id")
    house = house_pages.ballots(
        house_pages.parse(lookup.join_page_bodies(roll_calls, archive.house_pages())),
        passthrough_cols,
    )
    senate = senate_pages.ballots(
        senate_pages.parse(lookup.join_page_bodies(roll_calls, archive.senate_pages())),
        passthrough_cols,
    )
    return house.unionByName(senate, allowMissingColumns=True)


def run_both_chambers(
    archive: Archive, output: str, buckets: BucketConfig | None = None
) -> DataFrame:
    """Match, validate and write every requested roll call to ``{output}/votes``, and return the matches.

    Chamber size mismatches are recorded in ``tables/size_checks`` without failing the job. Unparseable input goes to
    ``quarantine``. The files are also published to the requested ``buckets``, by default in ``{output}/buckets``.
    A rerun truncates the file of a roll call that no longer has ballots.
    """
    spark, sites = archive.spark, archive.sites
    requests = archive.table("vote_requests")
    normalized_url = {"url": sites.without_view(col("url"))}
    requested = (
        manifest.build_manifest(requests, sites)
        .drop("requests")
        .withColumns(normalized_url)
    )
    roll_calls = staged(
        lookup.get_latest_pages(
            requested, archive.table("vote_pages").withColumns(normalized_url)
        )
    )
    ballots, house_roster, senate_roster, _ = run_concurrently(
        spark,
        lambda: staged(
            load_selected_ballots(archive, roll_calls).select(
                *_BALLOT_COLUMNS, "fetch_id", "reason"
            )
        ),
        lambda: rosters.extract_latest_roster(
            archive.house_member_lists(), rosters.house_members_compact
        ),
        lambda: rosters.extract_latest_roster(
            archive.senate_member_lists(), rosters.senators
        ),
        lambda: quarantine_requests(requests, f"{output}/quarantine/requests"),
    )
    members = accepted(rosters.both_chambers(house_roster, senate_roster))
    matches = either_chamber.match_by_name_key(
        accepted(ballots).select(*_BALLOT_COLUMNS), members
    )
    matches = staged(
        either_chamber.with_size_check(matches).select(
            "roll_call_id",
            "ballot_pos",
            "member_pos",
            "chamber",
            "ballot_name",
            "vote",
            "cleaned_name",
            "member_id",
            *rosters.SEAT_COLUMNS,
            "size_ok",
        )
    )

    files = files_of(
        roll_calls,
        render_files(matches, layouts.EITHER_CHAMBER, formats=["csv"]),
        ["csv"],
    )
    files = checkpoint(
        files.select(
            "roll_call_id",
            file_path(lit("votes"), "short_stem").alias("path"),
            "content",
        )
    )
    rejected = filter_rejected(ballots).select(
        "roll_call_id", "fetch_id", col("ballot_pos").alias("row_pos"), "reason"
    )
    buckets = buckets or BucketConfig(f"{output}/buckets")
    size_checks = matches.select("roll_call_id", "chamber", "size_ok").distinct()
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/tables/size_checks", ["roll_call_id"]).write(
            size_checks, clear=roll_calls
        ),
        lambda: Table(spark, f"{output}/quarantine/pages", ["roll_call_id"]).write(
            rejected, clear=roll_calls
        ),
        lambda: write_files(files, output),
        lambda: write_files(buckets.objects(files, requests), buckets.base),
    )
    return matches
