"""Parse the chamber rosters: an HTML table for the House and an XML document for the Senate."""

from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    posexplode_outer,
    regexp_count,
    size,
    when,
)

from floortally.functions import markup
from floortally.functions.arrays import drop_header
from floortally.functions.members import (
    ROSTER_LINK_PREFIX,
    split_last_first_name,
    linked_id,
    party_letter,
)
from floortally.functions.text import before_bracket
from floortally.functions.times import fetch_order
from floortally.operators.screening import (
    WHOLE_PAGE_POSITION,
    accepted,
    with_columns_evaluated_once,
    explode_page_rows,
)
from floortally.operators.states import with_state_code
from floortally.workspace import staged

# CSS class of the House member table, expected cells per row, and the cell index of each field.
TABLE_CLASS = "library-table"
MEMBER_CELL_COUNT = 4
PARTY_CELL, STATE_CELL, DISTRICT_CELL = 1, 2, 3

# Maps each output column to a child tag of the Senate <member> element.
SENATOR_TAGS = {
    "member_id": "bioguide_id",
    "full_name": "member_full",
    "last_name": "last_name",
    "first_name": "first_name",
    "party": "party",
    "state_code": "state",
}

# Member columns in the combined House and Senate roster schema.
SEAT_COLUMNS = ("full_name", "party", "state", "district")

_RECENT_LIST_LIMIT = 16
# Keep batches small: as Python objects, parsed members use several times the memory of the raw text.
_PARSE_BATCH_SIZE = 32


def house_members(
    rosters_df: DataFrame, state_codes: DataFrame, keep: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Extract and validate House members, with first and last names and state codes.

    Rejection reasons: ``no_member_table``, ``too_few_cells``, ``no_link`` (a vacancy), and ``bad_state_label``
    if the state is not formatted as ``Name (ST)``.
    """
    name_element = coalesce(
        _find_name_element(),
        markup.extract_first_element("row", "span", css_class="name"),
    )
    members_df = _extract_member_rows(rosters_df, keep, name_element, markup.tight_text)
    last_name, first_name = split_last_first_name("name")
    is_valid_state_label = regexp_count("state_label", lit(r" \(")) == 1
    return with_state_code(members_df, state_codes).select(
        *keep,
        "member_pos",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        col("name").alias("representative"),
        "party",
        "state_name",
        coalesce("state_code", lit("")).alias("abbreviation"),
        "district",
        "member_id",
        coalesce("reason", when(~is_valid_state_label, "bad_state_label")).alias(
            "reason"
        ),
    )


def house_members_compact(
    rosters_df: DataFrame, keep: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Extract and validate House members, with full names and single-letter party codes.

    Rejection reasons: ``no_member_table``, ``too_few_cells``, ``no_link``, ``no_name``, ``no_party``.
    """
    missing_field_reason = when(col("name").isNull(), "no_name").when(
        col("party") == "", "no_party"
    )
    return _extract_member_rows(
        rosters_df, keep, _find_name_element(), markup.text
    ).select(
        *keep,
        "member_pos",
        "member_id",
        col("name").alias("full_name"),
        party_letter("party").alias("party"),
        "state_name",
        "district",
        coalesce("reason", missing_field_reason).alias("reason"),
    )


def senators(rosters_df: DataFrame, keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Extract and validate senators without trimming values. Rejection reasons: ``ill_formed``, ``missing_tag``.

    This step runs in Python because Spark's ``from_xml`` accepts malformed documents,
    and its ``xpath`` fails the job on them.
    """
    fields_ddl = ", ".join(f"{column} string" for column in (*SENATOR_TAGS, "reason"))
    members_placeholder = (
        lit(None)
        .cast(f"array<struct<member_pos bigint, {fields_ddl}>>")
        .alias("members")
    )
    documents_df = rosters_df.select(*keep, col("body").alias("document"))
    parsed_df = documents_df.mapInArrow(
        _parse_senator_batches, rosters_df.select(*keep, members_placeholder).schema
    )
    return explode_page_rows(
        parsed_df,
        keep,
        "members",
        "member_pos",
        when(col("members").isNull(), "ill_formed"),
    )


def both_chambers(compact_house_df: DataFrame, senate_df: DataFrame) -> DataFrame:
    """Union House and Senate members into a common schema with a ``chamber`` column."""
    house_df = compact_house_df.withColumnRenamed("state_name", "state").withColumn(
        "chamber", lit("house")
    )
    senate_df = senate_df.withColumnRenamed("state_code", "state").withColumn(
        "chamber", lit("senate")
    )
    return house_df.unionByName(
        senate_df.drop("last_name", "first_name"), allowMissingColumns=True
    )


def extract_latest_roster(
    rosters_df: DataFrame, extract_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return the output of ``extract_fn`` for the latest roster that has valid members.

    That is nearly always a recent fetch, so older rosters are parsed only as a fallback. The result
    is read from a staged table, so Spark can use its actual size to decide whether to broadcast it.
    """
    recent_fetches = (
        rosters_df.select("fetched_at", "fetch_id")
        .orderBy(fetch_order().desc())
        .take(_RECENT_LIST_LIMIT)
    )
    for candidates_df in (
        rosters_df.filter(
            col("fetch_id").isin([fetch.fetch_id for fetch in recent_fetches])
        ),
        rosters_df,
    ):
        members_df = staged(extract_fn(candidates_df, keep=("fetch_id", "fetched_at")))
        latest_fetch_id = (
            accepted(members_df).agg(max_by("fetch_id", fetch_order())).first()[0]
        )
        if latest_fetch_id is not None:
            break
    return members_df.filter(col("fetch_id") == lit(latest_fetch_id)).drop("fetched_at")


def _find_name_element() -> Column:
    return markup.extract_first_element("row", "span", attribute="data-name")


def _extract_member_rows(
    rosters_df: DataFrame,
    keep: Sequence[str],
    name_element: Column,
    text_fn: Callable[[Column], Column],
) -> DataFrame:
    table = get(
        markup.tables(
            markup.slice_from_first_tag(
                markup.normalize_html("body"), "table", css_class=TABLE_CLASS
            )
        ),
        0,
    )
    rows_df = (
        with_columns_evaluated_once(rosters_df, table=table)
        .select(*keep, "table", col("table").isNull().alias("no_table"))
        .select(
            *keep,
            "no_table",
            posexplode_outer(drop_header(markup.rows("table"))).alias(
                "position", "row"
            ),
        )
        .filter(col("no_table") | col("position").isNotNull())
    )
    rows_df = with_columns_evaluated_once(
        rows_df,
        cells=markup.data_cells("row"),
        link=markup.extract_first_link("row"),
        name=markup.text(name_element),
    )
    cell_indexes = {
        "party": PARTY_CELL,
        "state_label": STATE_CELL,
        "district": DISTRICT_CELL,
    }
    return with_columns_evaluated_once(
        rows_df,
        **{
            column: text_fn(get("cells", index))
            for column, index in cell_indexes.items()
        },
    ).withColumns(
        {
            "member_pos": coalesce("position", lit(WHOLE_PAGE_POSITION)).cast("bigint"),
            "member_id": linked_id("link", ROSTER_LINK_PREFIX),
            "state_name": before_bracket("state_label"),
            "reason": when(col("no_table"), "no_member_table")
            .when(size("cells") < MEMBER_CELL_COUNT, "too_few_cells")
            .when(col("link").isNull(), "no_link"),
        }
    )


def _parse_senator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PARSE_BATCH_SIZE):
            chunk = batch.slice(start, _PARSE_BATCH_SIZE)
            yield chunk.drop_columns("document").append_column(
                "members", _parse_senators(chunk["document"])
            )


def _parse_senators(documents: pa.Array) -> pa.Array:
    def parse_document(document: str | None) -> list[dict] | None:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        return [
            parse_member(position, member)
            for position, member in enumerate(root.iterfind("member"))
        ]

    def parse_member(position: int, member: ElementTree.Element) -> dict:
        values = {column: member.findtext(tag) for column, tag in SENATOR_TAGS.items()}
        reason = "missing_tag" if None in values.values() else None
        return {"member_pos": position, "reason": reason} | {
            column: value or None for column, value in values.items()
        }

    string_fields = [(column, pa.string()) for column in (*SENATOR_TAGS, "reason")]
    return pa.array(
        map(parse_document, documents.to_pylist()),
        pa.list_(pa.struct([("member_pos", pa.int64()), *string_fields])),
    )
