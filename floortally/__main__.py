"""Run a job or a query over an archive: ``python -m floortally --help``."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from floortally.catalog import discover_queries
from floortally.plans.backfill import Backfill
from floortally.plans.both_chambers import run_both_chambers
from floortally.plans.buckets import BucketConfig
from floortally.plans.chamber_jobs import HouseJob, SenateJob
from floortally.plans.exports import export_house_csv, export_senate_json
from floortally.plans.page_archive import compact_pages
from floortally.plans.publishing import publish, write_and_publish
from floortally.plans.unified import build_unified_table, build_vote_history
from floortally.session import build_session
from floortally.sources.archive import Archive
from floortally.sources.schemas import SCHEMAS
from floortally.sources.sites import SiteConfig
from floortally.sources.us_states import us_state_codes

JOBS = {
    "house": "write detail, summary and head count of the requested House roll calls",
    "senate": "write detail, summary, head count and unmatched names of the requested Senate roll calls",
    "both": "write one CSV file for each requested roll call of either chamber",
    "publish": "publish to the requested buckets; --output is their base, such as s3://",
    "release": "write both chambers' files, with a column per Senate party, and publish them in the same run",
    "backfill": "extract the ballots of the requested roll calls, carrying on from any earlier run",
    "unify": "build the table of clean votes",
    "history": "build the table of clean votes from stored pages, scraped rows and saved files together",
    "export-house": "write every scraped House roll call as CSV",
    "export-senate": "write every scraped Senate roll call as JSON",
    "compact": "keep one body per change of a page",
}

# Per chamber, maps the CLI options that identify a roll call to their vote_requests columns.
ROLL_CALL_OPTIONS = {
    "house": {"--year": "vote_year"},
    "senate": {"--congress": "congress", "--session": "session_no"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command in JOBS:
        _build_job(_create_archive(spark, args), args)(args.output)
    elif args.output:
        discover_queries()[args.name](spark, args.archive).write.parquet(args.output)
    else:
        discover_queries()[args.name](spark, args.archive).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floortally", description="Process an archive of roll-call votes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    query = subparsers.add_parser(
        "query", help="show a query's first rows, or store them all as Parquet"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--archive", required=True, help="the folder of the input tables"
    )
    query.add_argument("--output", help="a new folder for the result")

    jobs = {
        name: subparsers.add_parser(name, help=help_text)
        for name, help_text in JOBS.items()
    }
    for job in jobs.values():
        job.add_argument(
            "--archive", required=True, help="the folder of the input tables"
        )
        job.add_argument("--output", required=True, help="the folder to write to")
        job.add_argument(
            "--sites",
            type=json.loads,
            default={},
            help="the fields of Sites to change, as JSON",
        )
        job.add_argument(
            "--us-states",
            action="store_true",
            help="use the US states instead of the table state_codes",
        )
    for chamber, option_columns in ROLL_CALL_OPTIONS.items():
        jobs[chamber].add_argument(
            "--number",
            type=int,
            nargs="+",
            help="vote numbers to take instead of the requests",
        )
        for option, column in option_columns.items():
            jobs[chamber].add_argument(
                option, dest=column, type=int, help="goes with --number"
            )
    for name in ("house", "senate", "both", "release"):
        jobs[name].add_argument(
            "--buckets",
            required=name == "release",
            help="publish below this base, such as s3://",
        )
    for name in ("house", "senate", "both", "release", "publish"):
        jobs[name].add_argument(
            "--prefix", default="", help="what each published key starts with"
        )
    jobs["senate"].add_argument(
        "--all-parties", action="store_true", help="give each party a summary column"
    )
    jobs["house"].add_argument(
        "--recover-ids", action="store_true", help="also match links to other sites"
    )
    jobs["senate"].add_argument(
        "--by-state", action="store_true", help="tell namesakes apart by their state"
    )
    return parser


def _create_archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    archive = Archive(spark, args.archive, SiteConfig(**args.sites))
    if args.us_states:
        archive = archive.with_tables(state_codes=us_state_codes(spark))
    if args.command in ROLL_CALL_OPTIONS and args.number:
        archive = archive.with_tables(vote_requests=_requests(spark, args))
    return archive


def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    keys = {
        column: getattr(args, column)
        for column in ROLL_CALL_OPTIONS[args.command].values()
    }
    if None in keys.values():
        raise SystemExit(
            f"--number needs {' and '.join(ROLL_CALL_OPTIONS[args.command])}."
        )
    common_fields = {
        "chamber": args.command,
        "requested_at": datetime.now(timezone.utc).replace(tzinfo=None),
        **keys,
    }
    rows = [
        {"request_id": number, "vote_number": number, **common_fields}
        for number in args.number
    ]
    return spark.createDataFrame(rows, SCHEMAS["vote_requests"])


def _build_job(
    archive: Archive, args: argparse.Namespace
) -> Callable[[str], DataFrame]:
    """Return the selected job as a callable that takes the output directory."""
    buckets = (
        BucketConfig(args.buckets, args.prefix)
        if getattr(args, "buckets", None)
        else None
    )
    return {
        "house": lambda output: HouseJob(archive, args.recover_ids).run(
            output, buckets
        ),
        "senate": lambda output: SenateJob(
            archive, args.by_state, args.all_parties
        ).run(output, buckets),
        "both": lambda output: run_both_chambers(archive, output, buckets),
        "publish": lambda output: publish(archive, BucketConfig(output, args.prefix)),
        "release": lambda output: write_and_publish(archive, output, buckets),
        "backfill": lambda output: Backfill(archive.spark, output).run(archive),
        "unify": lambda output: build_unified_table(archive, output),
        "history": lambda output: build_vote_history(archive, output),
        "export-house": lambda output: export_house_csv(archive, output),
        "export-senate": lambda output: export_senate_json(archive, output),
        "compact": lambda output: compact_pages(archive.table("vote_pages"), output),
    }[args.command]


if __name__ == "__main__":
    main()
