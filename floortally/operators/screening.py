"""Helpers for screened rows: the output of a validation step that must not fail on bad input.

Such a step returns valid and invalid rows together in a single pass. The ``reason`` column is null
for valid rows. A page-level or file-level error is reported as one row at position -1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

WHOLE_PAGE_POSITION = -1


def accepted(screened_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return screened_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(screened_df: DataFrame) -> DataFrame:
    """Return the invalid rows to be quarantined."""
    return screened_df.filter(col("reason").isNotNull())


def explode_page_rows(
    pages_df: DataFrame,
    page_cols: Sequence[str],
    rows: str,
    position_col: str,
    page_error: Column,
) -> DataFrame:
    """Explode each page's ``rows`` array into screened rows, or emit one error row if ``page_error`` is not null."""
    return (
        pages_df.select(*page_cols, rows, page_error.alias("problem"))
        .select(
            *page_cols,
            "problem",
            inline_outer(when(col("problem").isNull(), col(rows))),
        )
        .filter(col("problem").isNotNull() | col(position_col).isNotNull())
        .withColumns(
            {
                position_col: coalesce(position_col, lit(WHOLE_PAGE_POSITION)),
                "reason": coalesce("problem", "reason"),
            }
        )
        .drop("problem")
    )


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it,
    which would re-parse the page for each filter. A generator acts as a pushdown barrier.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
