"""Parse Senate vote pages, which hold one text block with a line like ``Doe (I-VT), Yea`` per ballot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from floortally.functions import markup
from floortally.functions.text import strip
from floortally.operators.screening import (
    with_columns_evaluated_once,
    explode_page_rows,
)

# CSS classes of the outer div and the inner span that contain the ballots.
LIST_CLASS = "newspaperDisplay_3column"
BLOCK_CLASS = "contenttext"
# Appears in the page title when the vote has not been posted.
UNAVAILABLE_MARKER = "Unavailable"


def title(page: Column) -> Column:
    """Return the text of a normalized page's first title element, or null."""
    return markup.text(markup.extract_first_element(page, "title"))


def is_unavailable(page_title: Column) -> Column:
    """Check whether the title indicates that the vote has not been posted."""
    return page_title.contains(UNAVAILABLE_MARKER)


def is_cut_short(page: Column) -> Column:
    """Check whether a normalized page is truncated inside its ballot block."""
    container = markup.slice_from_first_tag(page, "div", css_class=LIST_CLASS)
    block = markup.slice_from_first_tag(container, "span", css_class=BLOCK_CLASS)
    return markup.is_unclosed(container, "div") & markup.is_unclosed(block, "span")


def blocks(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with its ``title`` and ballot ``block`` text, each null if missing."""
    pages = with_columns_evaluated_once(pages, page=markup.normalize_html("body"))
    container = markup.extract_first_element("page", "div", css_class=LIST_CLASS)
    block = markup.strip_tags(
        markup.extract_first_element(container, "span", css_class=BLOCK_CLASS)
    )
    return with_columns_evaluated_once(
        pages, title=title(col("page")), block=block
    ).drop("body", "page")


def parse(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` with a ``problem`` code if it is invalid, or a ``ballots`` array otherwise."""

    def parse_ballot(line: Column, position: Column) -> Column:
        name_and_vote = substring_index(line, ", ", 2)
        return struct(
            position.cast("bigint").alias("ballot_pos"),
            strip(substring_index(line, ", ", 1)).alias("ballot_name"),
            when(
                line.contains(", "), strip(substring_index(name_and_vote, ", ", -1))
            ).alias("vote"),
            lit(None).cast("string").alias("reason"),
        )

    problem = (
        when(col("title").isNull(), "no_title")
        .when(is_unavailable(col("title")), "unavailable")
        .when(col("block").isNull(), "no_block")
    )
    lines = F.filter(split("block", "\n"), lambda line: line.rlike(r"(?U)\S"))
    return (
        blocks(pages)
        .withColumns(
            {
                "problem": problem,
                "ballots": when(problem.isNull(), transform(lines, parse_ballot)),
            }
        )
        .drop("title", "block")
    )


def ballots(parsed_df: DataFrame, keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Explode parsed pages into ballot rows. Rejection reasons: ``no_title``, ``unavailable``, ``no_block``."""
    return explode_page_rows(parsed_df, keep, "ballots", "ballot_pos", page_problem())


def page_problem() -> Column:
    """Return a parsed page's first validation failure, or null if it is valid."""
    return col("problem")
