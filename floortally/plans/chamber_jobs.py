"""House and Senate jobs that build output files from requests, archived pages and the current roster.

Each job writes the following under its output folder::

    {chamber}/{stem}.csv and .json       detail and party summary of each roll call
    tables/{chamber}_head_counts         one row per roll call
    tables/senate_unmatched              ballots that match no senator
    quarantine/{chamber}_requests        requests that don't identify a roll call
    quarantine/{chamber}_pages           invalid pages and ballot rows
    quarantine/{chamber}_roster          invalid member list rows

Bad input never fails a run, and a rerun overwrites only the requested roll calls. If one of
them no longer has records for a file, the existing file is truncated.
"""

from abc import ABC, abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from floortally.extract import (
    house_pages,
    lookup,
    manifest,
    quarantine,
    rosters,
    senate_pages,
)
from floortally.functions.members import PARTY_NAMES, trailing_id
from floortally.operators import house, senate
from floortally.operators.screening import accepted, filter_rejected
from floortally.plans.buckets import BucketConfig
from floortally.sinks import layouts
from floortally.sinks.files import (
    FileLayout,
    file_path,
    files_of,
    render_files,
    write_files,
)
from floortally.sinks.party_files import render_party_files
from floortally.sinks.tables import Table
from floortally.sources.archive import Archive
from floortally.workspace import run_concurrently, staged

_PAGE_COLUMNS = ("roll_call_id", "fetch_id", "url")
# A parsed page takes a few hundred bytes on disk, but over 100 KB while its files are rendered.
_PAGES_PER_TASK = 500


def quarantine_requests(requests: DataFrame, folder: str) -> None:
    """Quarantine the requests that don't identify a roll call, with the rejection reason."""
    Table(requests.sparkSession, folder, ["request_id"]).write(
        manifest.invalid_requests(requests)
    )


class ChamberJob(ABC):
    """Base job for one chamber's requests in an archive. Each page is parsed once and reused for all outputs."""

    chamber: str
    detail_layout: FileLayout
    summary_layout: FileLayout

    def __init__(self, archive: Archive):
        self.archive = archive
        self.spark = archive.spark
        self.requests = archive.table("vote_requests")

    @cached_property
    def pages(self) -> DataFrame:
        """The latest page of each requested roll call, parsed."""
        return staged(self._parse_pages())

    @cached_property
    def roster(self) -> DataFrame:
        """The rows of the latest parseable member list, with their validation results."""
        return self._read_roster()

    @abstractmethod
    def detail(self) -> DataFrame:
        """Return the ballots joined to their members."""

    @abstractmethod
    def summary(self) -> DataFrame:
        """Return vote counts by party, with the leading side flagged."""

    @abstractmethod
    def reports(self) -> dict[str, DataFrame]:
        """Return the per-roll-call report tables, keyed by output folder."""

    def load(self) -> None:
        """Parse the pages and the roster concurrently."""
        run_concurrently(self.spark, lambda: self.pages, lambda: self.roster)

    def files(self) -> DataFrame:
        """Return four files per roll call, with ``path``, ``output_kind``, ``has_records`` and nullable ``content``."""
        detail = _build_output_files(
            render_files(self.detail(), self.detail_layout), self.pages, "detail"
        )
        return detail.union(
            _build_output_files(
                self._summary_files(self.summary()), self.pages, "summary"
            )
        )

    def write(self, output: str, buckets: BucketConfig | None = None) -> DataFrame:
        """Write all files, tables and quarantined rows, publish the files to ``buckets`` if set, and return the files."""
        self.load()
        files = staged(self.files()) if buckets else self.files()
        uploads = (
            [lambda: write_files(buckets.objects(files, self.requests), buckets.base)]
            if buckets
            else []
        )
        roster_quarantine = Table(
            self.spark, f"{output}/quarantine/{self.chamber}_roster", ["fetch_id"]
        )
        run_concurrently(
            self.spark,
            lambda: write_files(files, output),
            *uploads,
            lambda: quarantine_requests(
                self.requests, f"{output}/quarantine/{self.chamber}_requests"
            ),
            lambda: roster_quarantine.write(filter_rejected(self.roster)),
            *(
                partial(_write_report, rows, self.pages, f"{output}/{name}")
                for name, rows in self.reports().items()
            ),
        )
        return files

    def run(self, output: str, buckets: BucketConfig | None = None) -> DataFrame:
        """Write all outputs with :meth:`write` and return the vote detail."""
        self.write(output, buckets)
        return self.detail()

    @cached_property
    def _spread_pages(self) -> DataFrame:
        """The pages in small partitions keyed by roll call, so that rendering the detail needs no further shuffle."""
        num_partitions = max(
            self.pages.count() // _PAGES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        # The House detail fills null strings, which preserves the partitioning only if the id is non-nullable.
        return self.pages.fillna("", ["roll_call_id"]).repartition(
            num_partitions, "roll_call_id"
        )

    def _summary_files(self, summary: DataFrame) -> DataFrame:
        return render_files(summary, self.summary_layout)

    def _requested(self, pages: DataFrame) -> DataFrame:
        roll_calls = manifest.build_manifest(self.requests, self.archive.sites)
        roll_calls = roll_calls.filter(col("chamber") == self.chamber).drop("requests")
        return lookup.join_page_bodies(
            staged(lookup.get_latest_pages(roll_calls, pages)), pages
        )

    @abstractmethod
    def _parse_pages(self) -> DataFrame: ...

    @abstractmethod
    def _read_roster(self) -> DataFrame: ...


class HouseJob(ChamberJob):
    """Matches House ballots by member id and builds the summary from the totals published on the page.

    A member link to another site stays unmatched, unless ``recover_ids`` is set to extract its trailing id.
    """

    chamber = "house"
    detail_layout = layouts.HOUSE_DETAIL
    summary_layout = layouts.HOUSE_SUMMARY

    def __init__(self, archive: Archive, recover_ids: bool = False):
        super().__init__(archive)
        self.recover_ids = recover_ids

    def detail(self) -> DataFrame:
        ballots = self._ballots(self._spread_pages)
        if self.recover_ids:
            ballots = ballots.withColumn("member_id", trailing_id("member_id"))
        return house.vote_detail(ballots, accepted(self.roster)).drop("matched")

    def summary(self) -> DataFrame:
        return house.party_summary(
            accepted(house_pages.totals(self.pages, ["roll_call_id"]))
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "tables/house_head_counts": house.head_counts(self._ballots(self.pages)),
            "quarantine/house_pages": quarantine.problems(
                self.pages, house_pages.page_problem(), _PAGE_COLUMNS
            ),
        }

    def run_summaries(self, output: str) -> DataFrame:
        """Write and return only the summaries, without reading the ballots or the roster."""
        pages = staged(self._parse_pages().drop("ballots"))
        totals = house_pages.totals(pages, _PAGE_COLUMNS)
        summary = house.party_summary(accepted(totals))
        rejected = filter_rejected(totals).select(*_PAGE_COLUMNS, "reason")
        run_concurrently(
            self.spark,
            lambda: write_files(
                _build_output_files(self._summary_files(summary), pages, "summary"),
                output,
            ),
            lambda: _write_report(rejected, pages, f"{output}/quarantine/house_totals"),
        )
        return summary

    def _ballots(self, pages: DataFrame) -> DataFrame:
        return accepted(house_pages.ballots(pages, ["roll_call_id"]))

    def _parse_pages(self) -> DataFrame:
        return house_pages.parse(self._requested(self.archive.house_pages()))

    def _read_roster(self) -> DataFrame:
        extract = partial(
            rosters.house_members, state_codes=self.archive.table("state_codes")
        )
        return rosters.extract_latest_roster(self.archive.house_member_lists(), extract)


class SenateJob(ChamberJob):
    """Matches Senate ballots by name and builds the summary by counting them.

    By default, senators who share a name all get the first one's vote. ``by_state`` disambiguates them by state.
    With ``all_parties``, a summary has a column for each party on its roll call instead of the fixed four.
    """

    chamber = "senate"
    detail_layout = layouts.SENATE_DETAIL
    summary_layout = layouts.SENATE_SUMMARY

    def __init__(
        self, archive: Archive, by_state: bool = False, all_parties: bool = False
    ):
        super().__init__(archive)
        self.by_state = by_state
        self.all_parties = all_parties

    def detail(self) -> DataFrame:
        return self._match(self._spread_pages).select(*senate.DETAIL_COLUMNS)

    def summary(self) -> DataFrame:
        return senate.party_summary(
            self._matches, None if self.all_parties else PARTY_NAMES
        )

    def reports(self) -> dict[str, DataFrame]:
        ballot_cols = (
            "roll_call_id",
            "ballot_pos",
            "ballot_name",
            "cleaned_name",
            "vote",
        )
        return {
            "tables/senate_head_counts": senate.head_counts(self._matches),
            "tables/senate_unmatched": senate.unmatched(self._matches).select(
                *ballot_cols
            ),
            "quarantine/senate_pages": quarantine.problems(
                self.pages, senate_pages.page_problem(), _PAGE_COLUMNS
            ),
        }

    def run_summaries(self, output: str) -> DataFrame:
        """Write and return only the summaries."""
        self.load()
        summary = staged(self.summary())
        write_files(
            _build_output_files(self._summary_files(summary), self.pages, "summary"),
            output,
        )
        return summary

    def _summary_files(self, summary: DataFrame) -> DataFrame:
        return (
            render_party_files(summary)
            if self.all_parties
            else super()._summary_files(summary)
        )

    @cached_property
    def _matches(self) -> DataFrame:
        return self._match(self.pages)

    def _match(self, pages: DataFrame) -> DataFrame:
        match = senate.match_by_state if self.by_state else senate.match_by_name
        return match(
            accepted(senate_pages.ballots(pages, ["roll_call_id"])),
            accepted(self.roster),
        )

    def _parse_pages(self) -> DataFrame:
        return senate_pages.parse(self._requested(self.archive.senate_pages()))

    def _read_roster(self) -> DataFrame:
        return rosters.extract_latest_roster(
            self.archive.senate_member_lists(), rosters.senators
        )


def _build_output_files(rendered: DataFrame, pages: DataFrame, kind: str) -> DataFrame:
    return files_of(
        pages.select("roll_call_id", "chamber", f"{kind}_stem"), rendered
    ).select(
        "roll_call_id",
        lit(kind).alias("output_kind"),
        "format",
        file_path("chamber", f"{kind}_stem").alias("path"),
        col("content").isNotNull().alias("has_records"),
        "content",
    )


def _write_report(rows: DataFrame, pages: DataFrame, folder: str) -> None:
    Table(rows.sparkSession, folder, ["roll_call_id"]).write(rows, clear=pages)
