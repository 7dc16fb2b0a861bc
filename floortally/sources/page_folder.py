"""Ingest downloaded pages from a directory of ``{fetch_id}.html`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    is_valid_utf8,
    length,
    regexp_extract,
    sha2,
    when,
)

from floortally.sinks.tables import write_with_quarantine


def read_page_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and validate one row per file, decoding as UTF-8 with a fallback to Latin-1.

    Any byte sequence is valid Latin-1, so decoding never fails the job. Files whose name is not a valid
    fetch ID are flagged with the reason ``unknown_name``.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup=True)
        .load(input_dir)
    )
    utf8_text = col("content").cast("string")
    is_utf8 = is_valid_utf8(utf8_text)
    fetch_id = regexp_extract("path", r"/(-?[0-9]+)\.html\z", 1).try_cast("bigint")
    return files_df.select(
        "path",
        fetch_id.alias("fetch_id"),
        when(is_utf8, "utf-8").otherwise("latin-1").alias("encoding"),
        col("length").alias("file_bytes"),
        when(is_utf8, utf8_text)
        .otherwise(decode("content", "ISO-8859-1"))
        .alias("body"),
        when(fetch_id.isNull(), "unknown_name").alias("reason"),
    )


def ingest_page_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the decoded pages to a table and return each accepted page's encoding, sizes and checksum."""
    pages_df = write_with_quarantine(
        read_page_folder(spark, input_dir), output_dir, key="path"
    )
    return pages_df.select(
        "fetch_id",
        "encoding",
        "file_bytes",
        length("body").cast("bigint").alias("body_chars"),
        sha2("body", 256).alias("body_sha256"),
    )
