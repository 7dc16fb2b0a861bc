"""Map state names to postal codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from floortally.operators.lookups import broadcast_if_small


def with_state_code(rows: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add ``state_code`` by a case-insensitive lookup of ``state_name``; null for territories."""
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join if state_code is unused.
    lookup_df = state_codes.groupBy(col("state_name").alias("upper_name")).agg(
        F.min("state_code").alias("state_code")
    )
    return rows.join(
        broadcast_if_small(lookup_df), upper("state_name") == col("upper_name"), "left"
    ).drop("upper_name")
