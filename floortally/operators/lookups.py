"""Join hints for rosters and other lookup tables that are expected to be small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from floortally.folders import has_small_input

# A congress's roster is about 7 KB, so this limit fits many centuries of rosters.
MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_FILES = 64


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its input files are within the count and size limits.

    This avoids shuffling the ballots by state or name, either of which may be heavily skewed.
    Larger tables are left to Spark, which uses a shuffle join.
    """
    return (
        broadcast(lookup_df)
        if has_small_input(lookup_df, MAX_BROADCAST_FILES, MAX_BROADCAST_BYTES)
        else lookup_df
    )


def disable_broadcast(lookup_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``lookup_df``, regardless of its size on disk.

    Member list snapshots are nearly identical, so millions of rows compress into files that Spark would
    consider small enough to collect and broadcast. The same applies to tables with a row per roll call or file.
    """
    return lookup_df.hint("merge")
