"""Skew-resistant ordered scans that never process a key's entire history in one task.

A window over a frequently polled page, or over all of a member's ballots, runs in a single task. These
operators split each key's rows into blocks, scan the blocks in parallel, and propagate state between
them through one summary row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from floortally.workspace import checkpoint

# Vote numbers per block, which also bounds the number of ballots per member in a block.
SEQUENCE_NUMBERS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Ordering:
    """Partitioning and sort order for a scan over the non-null ``keys``.

    The ``order`` columns uniquely identify a row within a key. By default, blocks are ranges of roughly
    equal size, found by sampling. To skip that pass, provide a ``block`` expression that is guaranteed
    to produce small blocks and is non-decreasing in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    @classmethod
    def of_fetches(cls, *keys: str, block: Column | None = None) -> "Ordering":
        """Order fetches from oldest to newest."""
        return cls(keys, ("fetched_at", "fetch_id"), block)

    @classmethod
    def of_ballots(cls, *period_cols: str) -> "Ordering":
        """Order each member's ballots by ``period_cols`` and vote number, in blocks of consecutive vote numbers."""
        block = struct(
            *period_cols,
            floor(col("vote_number") / SEQUENCE_NUMBERS_PER_BLOCK).alias("numbers"),
        )
        return cls(("member_id",), (*period_cols, "vote_number", "roll_call_id"), block)

    @property
    def block_key(self) -> list[str]:
        """The columns that identify one block of one key."""
        return [*self.keys, "block"]

    @property
    def within_block(self) -> WindowSpec:
        """A window over the rows of a block."""
        return Window.partitionBy(*self.block_key).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """A window over a key's block summaries."""
        return Window.partitionBy(*self.keys).orderBy("block")


def with_previous_row(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ordering columns; null on a key's first row."""
    df = checkpoint(_partition_into_blocks(df, ordering))
    sort_key = struct(*ordering.order)
    carryover_df = df.groupBy(*ordering.block_key).agg(
        lag(F.max(sort_key)).over(ordering.across_blocks).alias("carried")
    )
    return (
        df.join(carryover_df, ordering.block_key, "left")
        .withColumn(
            "previous", coalesce(lag(sort_key).over(ordering.within_block), "carried")
        )
        .drop("block", "carried")
    )


def with_running_sums(df: DataFrame, ordering: Ordering, **exprs: Column) -> DataFrame:
    """Add a running sum column for each named non-null expression, up to and including the current row."""
    df = checkpoint(_partition_into_blocks(df, ordering))
    preceding_blocks = ordering.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        coalesce(F.sum(F.sum(expr)).over(preceding_blocks), lit(0)).alias(name)
        for name, expr in exprs.items()
    ]
    carryover_df = df.groupBy(*ordering.block_key).agg(
        struct(*offsets).alias("carried")
    )
    window = ordering.within_block
    running_sums = {
        name: col("carried")[name] + F.sum(expr).over(window)
        for name, expr in exprs.items()
    }
    return (
        df.join(carryover_df, ordering.block_key, "left")
        .withColumns(running_sums)
        .drop("block", "carried")
    )


def forward_fill(df: DataFrame, ordering: Ordering, column: str) -> DataFrame:
    """Fill nulls in ``column`` with the last non-null value. On a union of two tables, this is an as-of join."""
    df = _partition_into_blocks(df, ordering)
    if ordering.block is None:
        # Sampled block boundaries would otherwise differ between the two reads below.
        df = checkpoint(df)
    last_non_null = max_by(
        column, when(col(column).isNotNull(), struct(*ordering.order))
    )
    preceding_blocks = ordering.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = df.groupBy(*ordering.block_key).agg(
        last(last_non_null, ignorenulls=True).over(preceding_blocks).alias("carried")
    )
    return (
        df.join(carryover_df, ordering.block_key, "left")
        .withColumn(
            column,
            coalesce(
                last(column, ignorenulls=True).over(ordering.within_block), "carried"
            ),
        )
        .drop("block", "carried")
    )


def find_runs(df: DataFrame, ordering: Ordering, value: Column) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value`` (null-safe gaps and islands).

    Each run has a 1-based ``run_no``, its ``value`` and ``length``, the ordering columns of its
    ``first`` and ``last`` rows, the ``value`` and ``last`` of the ``previous`` run, and an ``is_final`` flag.
    """
    partial_runs_df = checkpoint(_find_runs_within_blocks(df, ordering, value))
    blocks_df = partial_runs_df.groupBy(*ordering.block_key).agg(
        count("*").alias("pieces"),
        min_by("value", "piece_no").alias("opening"),
        max_by(struct("value", "last"), "piece_no").alias("closing"),
    )
    continues_previous_run = col("carried").isNotNull() & col(
        "carried.value"
    ).eqNullSafe(col("opening"))
    new_run_count = F.sum(col("pieces") - continues_previous_run.cast("long"))
    blocks_df = blocks_df.withColumn(
        "carried", lag("closing").over(ordering.across_blocks)
    ).select(
        *ordering.block_key,
        "carried",
        (new_run_count.over(ordering.across_blocks) - col("pieces")).alias(
            "runs_before"
        ),
        new_run_count.over(Window.partitionBy(*ordering.keys)).alias("all_runs"),
    )
    return (
        partial_runs_df.join(blocks_df, ordering.block_key, "left")
        .withColumn("run_no", col("runs_before") + col("piece_no"))
        .groupBy(
            *ordering.keys,
            "run_no",
            "value",
            (col("run_no") == col("all_runs")).alias("is_final"),
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            min_by(coalesce("previous", "carried"), "first").alias("previous"),
        )
    )


def _partition_into_blocks(df: DataFrame, ordering: Ordering) -> DataFrame:
    if ordering.block is not None:
        return df.withColumn("block", ordering.block)
    partitioned_df = checkpoint(df).repartitionByRange(*ordering.keys, *ordering.order)
    return partitioned_df.withColumn("block", spark_partition_id())


def _find_runs_within_blocks(
    df: DataFrame, ordering: Ordering, value: Column
) -> DataFrame:
    window = ordering.within_block
    # Wrap in a struct to distinguish a null value from the null that lag/lead return at a block boundary.
    value_struct = struct("value")
    sort_key = struct(*ordering.order)
    run_window = Window.partitionBy(*ordering.block_key).orderBy("piece_no")
    return (
        _partition_into_blocks(
            df.select(*ordering.keys, *ordering.order, value.alias("value")), ordering
        )
        .withColumns(
            {
                "row_no": row_number().over(window),
                "starts": ~lag(value_struct).over(window).eqNullSafe(value_struct),
                "ends": ~lead(value_struct).over(window).eqNullSafe(value_struct),
            }
        )
        .filter(col("starts") | col("ends"))
        .withColumn("piece_no", count_if("starts").over(window))
        .groupBy(*ordering.block_key, "piece_no")
        .agg(
            first("value").alias("value"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            (F.max("row_no") - F.min("row_no") + 1).alias("length"),
        )
        .withColumn("previous", lag(struct("value", "last")).over(run_window))
    )
