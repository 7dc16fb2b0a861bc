"""A table of each roll call's current ballots, updated incrementally as fetches arrive."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floortally.operators.fetches import ROLL_CALL_COLUMNS, get_latest_fetch_rows
from floortally.sinks.blocks import roll_call_block
from floortally.sinks.tables import BLOCK_COLUMN, Table


class BallotChangeSet(NamedTuple):
    """The ballots of a batch's roll calls, ``before`` and ``after`` the merge."""

    before: DataFrame
    after: DataFrame


class BallotStore:
    """Stores one row per roll call and position, from the latest fetch seen so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, ["roll_call_id"], block=roll_call_block())

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> BallotChangeSet:
        """Upsert scraped rows from either chamber into the table.

        A newer fetch replaces the entire roll call, additional rows from the stored fetch are added,
        and an older fetch is ignored. Batches can therefore be replayed or arrive out of order. Only the blocks
        containing the batch's roll calls are read.
        """
        before = self.table.matching(batch, ["roll_call_id"], before_batch=batch_id)
        ballot_cols = [
            column
            for column in batch.columns
            if column not in ("fetch_id", *ROLL_CALL_COLUMNS)
        ]
        merged = get_latest_fetch_rows(
            self.table.with_block(batch.union(before)),
            *ballot_cols,
            block=[BLOCK_COLUMN]
        )
        return BallotChangeSet(
            before,
            self.table.write(
                merged.select(*batch.columns, BLOCK_COLUMN), batch_id=batch_id
            ),
        )


def split_into_yearly_batches(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar year of ``stored_at``, oldest first. Empty input yields one empty batch."""
    year_col = F.year("stored_at")
    year_ranges = sorted(
        df.groupBy(year_col).agg(F.min("fetch_id"), F.max("fetch_id")).collect()
    )
    for year, min_id, max_id in year_ranges:
        # Filter on fetch_id for predicate pushdown: Parquet row groups can't be skipped by a TIMESTAMP_NTZ column.
        yield df.filter((year_col == year) & col("fetch_id").between(min_id, max_id))
    if not year_ranges:
        yield df
