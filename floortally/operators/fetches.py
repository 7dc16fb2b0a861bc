"""Select the latest fetch of each roll call and deduplicate its rows.

The latest fetch is found by aggregation, so the ballots from all fetches of a frequently polled
roll call are never shuffled into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    max_by,
    min_by,
    rank,
    row_number,
    shiftright,
    when,
)

from floortally.functions.times import fetch_order
from floortally.operators.partitions import partitioned_by

# Columns that are constant within a roll call. Each table has a subset of them.
ROLL_CALL_COLUMNS = (
    "roll_call_id",
    "congress",
    "vote_year",
    "session_no",
    "vote_number",
)
# Number of hot roll calls to prefilter before a shuffle by block. No other can hold a large share of all fetches.
MOST_POLLED = 10_000
# A ballot takes about 400 bytes during deduplication and match ranking, so this is about 100 MB per task.
BALLOTS_PER_TASK = 250_000


def get_latest_fetches(scraped_df: DataFrame) -> DataFrame:
    """Return one row per roll call, with the roll call columns and the ``fetch_id`` of its latest fetch."""
    roll_call_cols = [
        column for column in ROLL_CALL_COLUMNS if column in scraped_df.columns
    ]
    # Aggregate in two steps, since taking the max of a struct would make Spark sort every scraped row.
    return (
        scraped_df.groupBy(*roll_call_cols, "fetched_at")
        .agg(F.max("fetch_id").alias("fetch_id"))
        .groupBy(*roll_call_cols)
        .agg(max_by("fetch_id", "fetched_at").alias("fetch_id"))
    )


def by_fetch(rows: DataFrame) -> DataFrame:
    """Repartition by ``fetch_id``, so that all rows of a fetched page are in the same partition.

    Call this before deduplicating. Duplicates are rare, so map-side deduplication would only buffer,
    and spill, every row of a file.
    """
    return partitioned_by(rows, "fetch_id", rows_per_task=BALLOTS_PER_TASK)


def in_newest_fetch(rows: DataFrame, scraped_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the latest fetch of each roll call and add the roll call columns."""
    latest_df = get_latest_fetches(scraped_df).withColumnRenamed(
        "fetch_id", "newest_id"
    )
    # Spark estimates both sides from the same highly compressed files, so an inner join might broadcast the rows.
    # A shuffle hash join built on the latest fetches avoids sorting the rows.
    joined_df = rows.join(
        latest_df.hint("shuffle_hash"), col("fetch_id") == col("newest_id"), "left"
    )
    return joined_df.filter(col("fetch_id").eqNullSafe(col("newest_id"))).drop(
        "newest_id"
    )


def get_latest_fetch_rows(
    scraped_df: DataFrame,
    *columns: Column | str,
    among: DataFrame | None = None,
    block: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``columns`` of each roll call's latest fetch, with the roll call columns.

    Include the position to preserve a member who is listed twice. To reduce the shuffle, pass a subset
    of the scraped rows as ``among``; the latest fetch is still determined from all of ``scraped_df``.

    ``block`` names columns that group a bounded number of complete roll calls. They are retained, and
    the result is partitioned by them instead of by fetch.
    """
    source_df = scraped_df if among is None else among
    if block:
        if among is not None:
            raise ValueError(
                "A block's newest fetches are found among its own rows, so it needs all of them."
            )
        return _get_latest_rows_by_block(scraped_df, columns, block)
    return in_newest_fetch(
        by_fetch(source_df.select("fetch_id", *columns)).distinct(), scraped_df
    )


def count_ballots(
    scraped_df: DataFrame, fetch_keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count ``raw_rows`` and the distinct ballots that meet each named condition, grouped by ``fetch_keys``.

    Each ballot sets the bit for its position in a 64-bit bitmap, so duplicates count once and only
    one row is shuffled per 64 ballots.
    """
    position_bit = expr("shiftleft(1L, int(ballot_pos & 63))")
    return (
        scraped_df.groupBy(*fetch_keys, shiftright("ballot_pos", 6))
        .agg(
            count("*").alias("raw_rows"),
            *(
                bit_count(bit_or(when(cond, position_bit).otherwise(0))).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .groupBy(*fetch_keys)
        .agg(*(F.sum(name).alias(name) for name in ("raw_rows", *conditions)))
    )


def first_rows(
    rows: DataFrame, keys: Sequence[Column | str], position: str, *columns: str
) -> DataFrame:
    """Return the ``columns`` at the lowest ``position`` for each key. Tied rows must be duplicates."""
    return rows.groupBy(*keys).agg(
        *(min_by(column, position).alias(column) for column in columns)
    )


def _get_latest_rows_by_block(
    scraped_df: DataFrame, columns: Sequence[Column | str], block: Sequence[str]
) -> DataFrame:
    """Select and deduplicate each roll call's latest fetch with a single shuffle and sort."""
    roll_call_cols = [
        column for column in ROLL_CALL_COLUMNS if column in scraped_df.columns
    ]
    keys = list(dict.fromkeys([*block, *roll_call_cols]))
    selected_cols = scraped_df.select(*columns).columns
    fetch_cols = [
        column for column in ("fetched_at", "fetch_id") if column not in selected_cols
    ]
    latest_first = Window.partitionBy(*keys).orderBy(
        desc("fetched_at"), desc("fetch_id"), *selected_cols
    )
    latest_id = first("fetch_id").over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_occurrence = rank().over(latest_first) == row_number().over(latest_first)
    return (
        _prefilter_hot_roll_calls(scraped_df, roll_call_cols)
        .select(*keys, *fetch_cols, *columns)
        .transform(partitioned_by, *block)
        .withColumn(
            "is_current", col("fetch_id").eqNullSafe(latest_id) & is_first_occurrence
        )
        .filter("is_current")
        .select("fetch_id", *selected_cols, *keys)
    )


def _prefilter_hot_roll_calls(
    scraped_df: DataFrame, roll_call_cols: list[str]
) -> DataFrame:
    """Drop the older fetches of the :data:`MOST_POLLED` roll calls map-side, using a broadcast join."""
    hot_keys_df = (
        scraped_df.select(*roll_call_cols, "fetched_at", "fetch_id")
        .distinct()
        .groupBy(*roll_call_cols)
        .agg(
            count("*").alias("fetches"),
            max_by("fetch_id", fetch_order()).alias("newest_id"),
        )
        .filter(col("fetches") > 1)
        .orderBy(desc("fetches"))
        .limit(MOST_POLLED)
    )
    may_be_latest = col("newest_id").isNull() | (col("fetch_id") == col("newest_id"))
    return (
        scraped_df.join(broadcast(hot_keys_df), roll_call_cols, "left")
        .filter(may_be_latest)
        .select(*scraped_df.columns)
    )
