"""Compact the page archive by deduplicating consecutive identical bodies of each page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2

from floortally.extract.lookup import join_page_bodies
from floortally.operators.sequences import Ordering, find_runs
from floortally.sinks.tables import Table
from floortally.sources.sites import has_page
from floortally.workspace import staged


def page_versions(fetches: DataFrame) -> DataFrame:
    """Return one row per run of consecutive identical bodies at a URL, with the body and first/last seen times.

    Runs are detected by comparing SHA-256 checksums; bodies are only joined to the result.
    """
    pages = fetches.filter(has_page())
    versions = staged(find_runs(pages, Ordering.of_fetches("url"), sha2("body", 256)))
    return join_page_bodies(
        versions.withColumn("fetch_id", col("first.fetch_id")), pages
    ).select(
        "url",
        col("run_no").cast("int").alias("version_no"),
        col("fetch_id").alias("first_fetch_id"),
        col("first.fetched_at").alias("first_seen"),
        col("last.fetched_at").alias("last_seen"),
        col("length").alias("fetches"),
        octet_length("body").cast("bigint").alias("body_bytes"),
        col("value").alias("body_sha256"),
        "body",
    )


def compact_pages(fetches: DataFrame, folder: str) -> DataFrame:
    """Write the :func:`page_versions` to a table and return them. The source archive is not modified."""
    return Table(fetches.sparkSession, folder, ["url"]).replace_all(
        page_versions(fetches)
    )
