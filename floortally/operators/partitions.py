"""Repartition data that is much larger in memory than on disk."""

import math

from pyspark.sql import DataFrame

from floortally.folders import input_bytes, estimate_input_rows

# Ballots can compress to less than a byte each, so this much Parquet may hold 100,000 of them.
FILE_BYTES_PER_TASK = 64 << 10
# Above this much Parquet, the ballots may not fit in a task's memory.
MAX_FILE_BYTES_PER_TASK = 2 << 20

_MAX_FILES_SAMPLED = 64


def partitioned_by(
    rows: DataFrame, *keys: str, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, so that grouping by them and any other columns needs no further shuffle.

    The partition count is explicit, since AQE would otherwise coalesce partitions by compressed size into
    tasks that spill. It defaults to ``spark.sql.shuffle.partitions``, and is lowered for inputs known to be
    small and raised for large ones, so that partition size doesn't grow with the archive.

    ``rows_per_task`` also scales the count by the number of rows in the input files, since file size is a
    poor proxy for row count. Unless the input is small, this eagerly runs a short Spark job to count them.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = input_bytes(rows, _MAX_FILES_SAMPLED)
    if size_bytes is not None:
        num_partitions = min(
            num_partitions,
            max(
                size_bytes // FILE_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
            ),
        )
        num_partitions = max(num_partitions, size_bytes // MAX_FILE_BYTES_PER_TASK)
        if rows_per_task and size_bytes // FILE_BYTES_PER_TASK > num_partitions:
            num_partitions = max(
                num_partitions,
                math.ceil(
                    estimate_input_rows(rows, _MAX_FILES_SAMPLED) / rows_per_task
                ),
            )
    return rows.repartition(num_partitions, *keys)
