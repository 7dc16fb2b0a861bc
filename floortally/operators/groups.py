"""Add group-level aggregates to rows, using salting to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

# Maximum number of tasks that a single group's rows are spread across.
NUM_SALTS = 1024


def with_salt(rows: DataFrame, row_id_col: str) -> DataFrame:
    """Add a ``salt`` column that distributes a group's rows evenly and is deterministic across task retries."""
    return rows.withColumn("salt", pmod(xxhash64(row_id_col), lit(NUM_SALTS)))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], row_id_col: str, **totals: Column
) -> DataFrame:
    """Add a column for each aggregate in ``totals``, grouped by the non-null ``keys``.

    A window would put an entire group into one task. So would a plain join, since Spark can't split a
    skewed join against an aggregate. Instead, rows are salted by ``row_id_col``, and each group's totals
    are replicated only for the salts that occur in it.
    """
    salted_df = with_salt(rows, row_id_col)
    totals_df = (
        salted_df.groupBy(*keys)
        .agg(
            collect_set("salt").alias("salt"),
            *(total.alias(name) for name, total in totals.items())
        )
        .withColumn("salt", explode("salt"))
    )
    return salted_df.join(totals_df.hint("merge"), [*keys, "salt"]).drop("salt")
