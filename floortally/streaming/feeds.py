"""Streaming readers for archive tables, and a wrapper for tables maintained by a streaming query."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floortally.folders import count_input_files
from floortally.sources.archive import Archive
from floortally.sources.schemas import SCHEMAS
from floortally.workspace import new_run_folder


def read_table_stream(
    spark: SparkSession, table_name: str, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(input_dir)


def replay_table(archive: Archive, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay an archived table in roughly ``num_batches`` micro-batches to backfill a streaming table.

    The table is read in place. If it has fewer files than batches, a hash-partitioned copy is streamed instead.
    """
    spark = archive.spark
    df = archive.table(table_name)
    path = archive.location(table_name)
    if count_input_files(df) < num_batches:
        path = new_run_folder(spark, f"{table_name}_feed")
        hash_bucket = pmod(F.hash(df.columns[0]), lit(num_batches))
        df.withColumn("lot", hash_bucket).write.parquet(path, partitionBy="lot")
    num_files = count_input_files(spark.read.schema(SCHEMAS[table_name]).parquet(path))
    return read_table_stream(
        spark, table_name, path, max(ceil(num_files / num_batches), 1)
    )


@dataclass(frozen=True)
class StreamingTable:
    """Calls ``update`` on each micro-batch to maintain tables in ``folder``, which also holds the checkpoint.

    Spark may retry the last batch after a restart, so ``update`` must be idempotent.
    """

    stream: DataFrame
    folder: str
    update: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that triggers every ``interval`` until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.outputMode("update").foreachBatch(self.update)
