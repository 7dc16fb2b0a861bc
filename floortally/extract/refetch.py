"""Build the download queue of requested roll calls whose stored page is missing or invalid."""

from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, size, when

from floortally.extract import house_pages, lookup, manifest, senate_pages
from floortally.functions import markup
from floortally.operators.house import GRAND_TOTAL
from floortally.operators.screening import with_columns_evaluated_once, filter_rejected
from floortally.sources.archive import Archive
from floortally.workspace import staged


def refetch_queue(archive: Archive) -> DataFrame:
    """Return each roll call to refetch, with its ``url``, number of pending ``requests`` and ``reason``.

    Besides a missing, failed, unavailable or unparseable page, the reason can be ``cut_short`` (the page
    is truncated within its ballots) or ``fewer_than_announced`` (an untruncated House page lists fewer
    members than its published grand total).
    """
    roll_calls = manifest.build_manifest(archive.table("vote_requests"), archive.sites)
    page_statuses = staged(
        lookup.add_page_status(roll_calls, archive.table("vote_pages"), archive.sites)
    )
    is_stored = col("status") == "ok"
    columns = ("roll_call_id", "url", "requests", "fetch_id")

    def validate_pages(
        pages: DataFrame, parser: ModuleType, *extra_checks: Column
    ) -> DataFrame:
        pages = with_columns_evaluated_once(
            lookup.join_page_bodies(page_statuses.filter(is_stored), pages),
            page=markup.normalize_html("body"),
        )
        parsed_pages = parser.parse(
            with_columns_evaluated_once(
                pages, is_cut=parser.is_cut_short(col("page"))
            ).drop("page")
        )
        reason = coalesce(
            parser.page_problem(), when(col("is_cut"), "cut_short"), *extra_checks
        )
        return with_columns_evaluated_once(parsed_pages, reason=reason).select(
            *columns, "reason"
        )

    grand_total = get(F.filter("totals", lambda row: row["party"] == GRAND_TOTAL), 0)
    expected_count = sum(grand_total[field] for field in house_pages.COUNT_HEADERS)
    return filter_rejected(
        validate_pages(
            archive.house_pages(),
            house_pages,
            when(size("ballots") < expected_count, "fewer_than_announced"),
        )
        .union(validate_pages(archive.senate_pages(), senate_pages))
        .union(page_statuses.filter(~is_stored).select(*columns, "status"))
    )
