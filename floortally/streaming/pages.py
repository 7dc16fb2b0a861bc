"""Streaming tables over the page fetch stream. Page bodies are processed map-side and never shuffled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from floortally.extract import house_pages, senate_pages
from floortally.functions.text import is_blank
from floortally.functions.times import (
    MINUTES_PER_DAY,
    is_late_arrival,
    fetch_order,
    minutes_interval,
    time_bucket,
)
from floortally.functions.votes import CHAMBER_SEATS, leading_side
from floortally.operators import house
from floortally.operators.groups import with_salt
from floortally.operators.screening import accepted, with_columns_evaluated_once
from floortally.sinks.blocks import BLOCK_DAYS, roll_call_block, slot_block
from floortally.sinks.tables import Table
from floortally.sources.sites import DEFAULT_SITES, SiteConfig, has_page, is_http_ok
from floortally.streaming.feeds import StreamingTable

_SPAN_AGGREGATES = {"first_fetch": F.min, "last_fetch": F.max}


def house_results(
    fetches: DataFrame, folder: str, sites: SiteConfig = DEFAULT_SITES
) -> StreamingTable:
    """Track each House roll call's published yes/no totals and leading side from its latest parseable page."""
    schema = """
        roll_call_id string, fetched_at timestamp_ntz, fetch_id bigint, yes_total double, no_total double, leader string
    """
    results = Table(
        fetches.sparkSession,
        f"{folder}/results",
        ["roll_call_id"],
        schema=schema,
        block=roll_call_block(),
    )
    page_keys = ("roll_call_id", "fetched_at", "fetch_id")
    total_cols = {"yes_total": "yes_count", "no_total": "no_count"}

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.groupBy(*page_keys, "party")
            .agg(
                *(
                    avg(when(~is_blank("party"), col(count))).alias(total)
                    for total, count in total_cols.items()
                )
            )
            .groupBy(*page_keys)
            .agg(
                *(coalesce(F.sum(total), lit(0.0)).alias(total) for total in total_cols)
            )
            .withColumn("leader", leading_side(*total_cols, house.YES_OR_NO))
            .persist()
        )
        combined_df = updates_df.union(results.matching(updates_df, ["roll_call_id"]))
        latest_df = combined_df.groupBy("roll_call_id").agg(
            max_by(struct(*combined_df.columns), fetch_order()).alias("result")
        )
        results.write(latest_df.select("result.*"), batch_id=batch_id)
        updates_df.unpersist()

    pages_df = fetches.filter(is_http_ok()).withColumn(
        "roll_call_id", sites.house_roll_call_id(col("url"))
    )
    totals_df = accepted(
        house_pages.totals(
            house_pages.parse(pages_df.dropna(subset=["roll_call_id"])), page_keys
        )
    )
    return StreamingTable(
        house.without_closing_rows(totals_df),
        folder,
        upsert_batch,
        lambda: results.read().drop("fetched_at"),
    )


def fetch_health(
    fetches: DataFrame, folder: str, sites: SiteConfig = DEFAULT_SITES
) -> StreamingTable:
    """Aggregate failures, empty bodies, late arrivals and volume by day and chamber. State grows by three rows per day."""
    daily_metrics_df = fetches.groupBy(
        col("fetched_at").cast("date").alias("fetch_day"),
        sites.chamber(col("url")).alias("chamber"),
    ).agg(
        F.count("*").alias("fetches"),
        count_if(col("http_status").isNull()).alias("no_response"),
        count_if(col("http_status") != 200).alias("http_errors"),
        count_if(is_http_ok() & is_blank("body")).alias("empty_bodies"),
        count_if(is_late_arrival()).alias("late"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
    return _upsert_aggregates(
        daily_metrics_df, ["fetch_day", "chamber"], folder, "days"
    )


def size_alerts(
    fetches: DataFrame,
    folder: str,
    sites: SiteConfig = DEFAULT_SITES,
    seats: int = CHAMBER_SEATS["senate"],
) -> StreamingTable:
    """Track one alert per Senate page that ever had the wrong name count, open while its latest count is wrong."""
    parsed_df = senate_pages.parse(fetches.filter(sites.is_senate_page()))
    sizes_df = with_columns_evaluated_once(
        parsed_df, size=array_size(array_distinct("ballots.ballot_name"))
    ).filter(col("size") > 0)
    is_size_mismatch = col("size") != seats
    alerts_df = (
        sizes_df.groupBy("url")
        .agg(
            min_by("fetch_id", when(is_size_mismatch, fetch_order())).alias(
                "first_wrong_fetch_id"
            ),
            count_if(is_size_mismatch).alias("wrong_fetches"),
            max_by("fetch_id", fetch_order()).alias("latest_fetch_id"),
            max_by("size", fetch_order()).cast("bigint").alias("latest_size"),
        )
        .filter(col("wrong_fetches") > 0)
        .withColumn("is_open", col("latest_size") != seats)
    )
    return _upsert_aggregates(
        alerts_df, ["url"], folder, "alerts", roll_call_block("url")
    )


def poll_sessions(
    fetches: DataFrame, folder: str, gap_minutes: int = 30, block_days: int = BLOCK_DAYS
) -> StreamingTable:
    """Sessionize each page's fetches at gaps over ``gap_minutes`` and count distinct bodies per session.

    Sessions are stored per page and day, with one row per distinct body. Each micro-batch recomputes only
    the affected days, regardless of polling history, and reads only the ``block_days``-day blocks that
    contain them. Sessions that cross midnight are merged on read.
    """
    schema = """
        url string, day bigint, checksum string, first_fetch timestamp_ntz, last_fetch timestamp_ntz, fetches bigint
    """
    block = slot_block("day", MINUTES_PER_DAY, block_days)
    daily_sessions = Table(
        fetches.sparkSession,
        f"{folder}/days",
        ["url", "day"],
        schema=schema,
        block=block,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.union(
            daily_sessions.matching(batch_df, ["url", "day"], before_batch=batch_id)
        )
        checksum_groups = _sessionize(combined_df, ["url", "day"], gap_minutes).groupBy(
            "url", "day", "checksum", *_SPAN_AGGREGATES
        )
        daily_sessions.write(
            checksum_groups.agg(F.sum("fetches").alias("fetches")), batch_id=batch_id
        )

    def read_sessions() -> DataFrame:
        return (
            _sessionize(daily_sessions.read(), ["url"], gap_minutes)
            .groupBy("url", *_SPAN_AGGREGATES)
            .agg(
                F.sum("fetches").alias("fetches"),
                F.sum(
                    when(col("checksum").isNotNull(), col("fetches")).otherwise(0)
                ).alias("good_fetches"),
                count_distinct("checksum").alias("distinct_bodies"),
            )
        )

    events_df = fetches.select(
        "url",
        time_bucket("fetched_at", MINUTES_PER_DAY).alias("day"),
        when(has_page(), sha2("body", 256)).alias("checksum"),
        *(col("fetched_at").alias(col_name) for col_name in _SPAN_AGGREGATES),
        lit(1).cast("bigint").alias("fetches"),
    )
    return StreamingTable(events_df, folder, upsert_batch, read_sessions)


def _sessionize(events_df: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Replace each row's first and last fetch times with the bounds of its session.

    Intervals that start in the same ``gap_minutes`` time bucket always belong to the same session, so only
    the buckets need sorting, regardless of how often a page is polled.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max("last_fetch").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(*keys, "session_no")
    span_aggs = [
        agg_func(col_name).alias(col_name)
        for col_name, agg_func in _SPAN_AGGREGATES.items()
    ]
    events_df = events_df.groupBy(
        *keys, time_bucket("first_fetch", gap_minutes).alias("slot"), "checksum"
    )
    events_df = with_salt(
        events_df.agg(*span_aggs, F.sum("fetches").alias("fetches")), "checksum"
    )
    buckets_df = (
        events_df.groupBy(*keys, "slot")
        .agg(*span_aggs, collect_set("salt").alias("salts"))
        .withColumn(
            "after_gap",
            col("first_fetch") - previous_end > minutes_interval(gap_minutes),
        )
        .withColumn("session_no", count_if("after_gap").over(ordered_window))
        .withColumns(
            {
                col_name: agg_func(col_name).over(session_window)
                for col_name, agg_func in _SPAN_AGGREGATES.items()
            }
        )
        .select(*keys, "slot", explode("salts").alias("salt"), *_SPAN_AGGREGATES)
    )
    return events_df.drop(*_SPAN_AGGREGATES).join(buckets_df, [*keys, "slot", "salt"])


def _upsert_aggregates(
    aggregates_df: DataFrame,
    keys: list[str],
    folder: str,
    name: str,
    block: Column | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregation into a table. Each micro-batch holds the full new value of every changed key."""
    table = Table(
        aggregates_df.sparkSession,
        f"{folder}/{name}",
        keys,
        schema=aggregates_df.schema.toDDL(),
        block=block,
    )
    return StreamingTable(
        aggregates_df, folder, lambda updates_df, _: table.write(updates_df), table.read
    )
