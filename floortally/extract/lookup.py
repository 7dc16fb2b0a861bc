"""Look up the stored page of each requested roll call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from floortally.extract.senate_pages import is_unavailable, title
from floortally.functions import markup
from floortally.functions.times import fetch_order
from floortally.sources.sites import DEFAULT_SITES, SiteConfig, has_page


def add_page_status(
    manifest: DataFrame, fetches: DataFrame, sites: SiteConfig = DEFAULT_SITES
) -> DataFrame:
    """Add each roll call's number of ``fetches``, the ``fetch_id`` of its latest page, and a ``status``.

    The status is ``missing`` (never fetched), ``failed`` (no fetch returned a page), ``unavailable``
    (the latest page says that the Senate has not posted the vote) or ``ok``. Page bodies are not shuffled,
    and are parsed only up to the end of the title.
    """
    html_head = markup.normalize_html(markup.truncate_at_closing_tag("body", "title"))
    unavailable = when(sites.is_senate_page(), is_unavailable(title(html_head)))
    page = when(
        has_page(), struct("fetched_at", "fetch_id", unavailable.alias("unavailable"))
    )
    latest_pages = (
        fetches.select("url", page.alias("page"))
        .groupBy("url")
        .agg(count("*").alias("fetches"), F.max("page").alias("page"))
    )
    return manifest.join(latest_pages, "url", "left").select(
        *manifest.columns,
        coalesce("fetches", lit(0)).alias("fetches"),
        "page.fetch_id",
        when(col("fetches").isNull(), "missing")
        .when(col("page").isNull(), "failed")
        .when(col("page.unavailable"), "unavailable")
        .otherwise("ok")
        .alias("status"),
    )


def get_latest_pages(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the roll calls that have a stored page, with the ``fetch_id`` of the latest one."""
    latest_pages = (
        fetches.filter(has_page())
        .groupBy("url")
        .agg(max_by("fetch_id", fetch_order()).alias("fetch_id"))
    )
    return manifest.join(latest_pages, "url")


def join_page_bodies(selected_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each page's ``body`` by ``fetch_id``. The join key is unique, so frequently polled URLs cannot cause skew.

    Pass ``selected_pages`` from a materialized table. Spark then has accurate size statistics and
    broadcasts it if it is small, which avoids shuffling the bodies.
    """
    return fetches.select("fetch_id", "body").join(selected_pages, "fetch_id")
