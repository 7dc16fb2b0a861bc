"""Parse House vote pages: the first table holds the published totals, the second the ballots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    struct,
    transform,
    when,
)

from floortally.functions import markup
from floortally.functions.arrays import drop_header, find_header_index
from floortally.functions.members import BALLOT_LINK_PREFIX, linked_id
from floortally.operators.screening import (
    with_columns_evaluated_once,
    explode_page_rows,
)

# Expected number of cells in a ballot row, and the index of each field.
BALLOT_CELL_COUNT = 6
NAME_CELL = 0
PARTY_CELL = 2
STATE_CELL = 3
VOTE_CELL = 5

# Column headers of the totals table. A page uses one alias from each tuple.
PARTY_HEADER = "Party"
COUNT_HEADERS = {
    "yes_count": ("Yeas", "Ayes"),
    "no_count": ("Nays", "Noes"),
    "present": ("Present",),
    "not_voting": ("Not Voting",),
}


def parse(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with ``totals`` and ``ballots`` arrays, each null if its table is missing."""
    pages = with_columns_evaluated_once(
        pages, tables=markup.tables(markup.normalize_html("body"))
    )
    pages = with_columns_evaluated_once(
        pages, grid=transform(markup.rows(get("tables", 0)), markup.cell_texts)
    )
    return pages.withColumns(
        {"totals": _parse_totals(col("grid")), "ballots": _ballots(get("tables", 1))}
    ).drop("body", "tables", "grid")


def ballots(parsed_pages: DataFrame, keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Explode and validate the ballots. Rejection reasons: ``no_ballot_table``, or ``five_cells`` if a row lacks its vote."""
    return explode_page_rows(
        parsed_pages, keep, "ballots", "ballot_pos", _ballots_error_reason()
    )


def totals(parsed_pages: DataFrame, keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Explode and validate the published totals. Rejection reason: ``unknown_totals``."""
    return explode_page_rows(
        parsed_pages, keep, "totals", "row_pos", _totals_error_reason()
    )


def page_problem() -> Column:
    """Return the first page-level rejection reason for a parsed page, or null if there is none."""
    return coalesce(_ballots_error_reason(), _totals_error_reason())


def is_cut_short(page: Column) -> Column:
    """Return whether a parseable page is truncated inside its ballot table."""
    return markup.is_unclosed(page, "table", 1)


def summarize_table_layouts(pages: DataFrame) -> DataFrame:
    """Summarize each table's header variants: first and last seen, frequency, and rows with a mismatched cell count."""
    tables = pages.select(
        "url",
        "fetched_at",
        posexplode(markup.tables(markup.normalize_html("body"))).alias(
            "table_pos", "table"
        ),
    )
    tables = with_columns_evaluated_once(tables, rows=markup.rows("table")).filter(
        size("rows") > 0
    )
    tables = with_columns_evaluated_once(
        tables,
        names=markup.cell_texts(get("rows", 0)),
        widths=transform(
            drop_header("rows"), lambda row: size(markup.extract_all_cells(row))
        ),
    )
    return (
        tables.select(
            "table_pos",
            "url",
            "fetched_at",
            array_join("names", "|").alias("header"),
            size("widths").alias("data_rows"),
            size(array_remove("widths", size("names"))).alias("odd_rows"),
        )
        .groupBy("table_pos", "header")
        .agg(
            count("*").alias("fetches"),
            count_distinct("url").alias("urls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.sum("data_rows").alias("data_rows"),
            F.sum("odd_rows").alias("odd_rows"),
        )
    )


def _ballots_error_reason() -> Column:
    return when(col("ballots").isNull(), "no_ballot_table")


def _totals_error_reason() -> Column:
    return when(col("totals").isNull(), "unknown_totals")


def _ballots(table: Column) -> Column:
    def parse_ballot_row(cells: Column, position: Column) -> Column:
        name_cell = get(cells, NAME_CELL)
        fields = struct(
            position.cast("bigint").alias("ballot_pos"),
            markup.text(name_cell).alias("ballot_name"),
            linked_id(markup.extract_first_link(name_cell), BALLOT_LINK_PREFIX).alias(
                "member_id"
            ),
            markup.text(get(cells, PARTY_CELL)).alias("party"),
            markup.text(get(cells, STATE_CELL)).alias("state_name"),
            markup.text(get(cells, VOTE_CELL)).alias("vote"),
            when(size(cells) < BALLOT_CELL_COUNT, "five_cells").alias("reason"),
        )
        # Rows missing more than one cell are headings or spacers, not malformed ballots.
        return when(size(cells) >= BALLOT_CELL_COUNT - 1, fields)

    return array_compact(
        transform(
            transform(drop_header(markup.rows(table)), markup.data_cells),
            parse_ballot_row,
        )
    )


def _parse_totals(grid: Column) -> Column:
    header = get(grid, 0)

    def parse_totals_row(cells: Column, position: Column) -> Column:
        counts = [
            coalesce(
                *(
                    _parse_integer(get(cells, find_header_index(header, alias)))
                    for alias in aliases
                )
            ).alias(name)
            for name, aliases in COUNT_HEADERS.items()
        ]
        return struct(
            position.cast("bigint").alias("row_pos"),
            get(cells, find_header_index(header, PARTY_HEADER)).alias("party"),
            *counts,
            lit(None).cast("string").alias("reason"),
        )

    has_required_headers = array_contains(header, PARTY_HEADER)
    for aliases in COUNT_HEADERS.values():
        has_required_headers &= arrays_overlap(header, lit(list(aliases)))
    return when(has_required_headers, transform(drop_header(grid), parse_totals_row))


def _parse_integer(text: Column) -> Column:
    digits = regexp_extract(text, r"\A(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)\z", 0)
    return replace(digits, lit(","), lit("")).try_cast("bigint")
