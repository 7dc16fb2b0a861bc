"""Match the request stream to the fetch stream to track which requests were fulfilled on time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bitwise_not, coalesce, col, explode, when

from floortally.extract.manifest import get_valid_requests
from floortally.functions.times import (
    fetch_order,
    minutes_interval,
    seconds_between,
    interval_since_origin,
    time_bucket,
)
from floortally.operators.sequences import Ordering, forward_fill
from floortally.sinks.blocks import BLOCK_DAYS, slot_block
from floortally.sinks.tables import Table
from floortally.sources.sites import DEFAULT_SITES, SiteConfig, has_page
from floortally.streaming.feeds import StreamingTable


def request_fulfilment(
    requests: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    sites: SiteConfig = DEFAULT_SITES,
    wait_minutes: int = 60,
    block_days: int = BLOCK_DAYS,
) -> StreamingTable:
    """Match each valid request to the first fetch of its page within ``wait_minutes``, with nulls while unmatched.

    A stream-stream join would produce every request-fetch pair for a popular page and would drop
    late data. Instead, both streams are appended to one event log, grouped by URL and by time slot of
    ``wait_minutes``. Each batch recomputes only the requests in the slots it touches, and scans only
    the ``block_days`` partitions containing those slots.
    """
    spark = requests.sparkSession
    schema = "request_id bigint, roll_call_id string, fetch_id bigint, wait_seconds bigint, slot bigint"
    block = slot_block("slot", wait_minutes, block_days)
    event_log = Table(spark, f"{output_dir}/events", block=block)
    results_table = Table(
        spark, f"{output_dir}/answers", ["request_id"], schema=schema, block=block
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = event_log.write(batch_df.distinct(), batch_id=batch_id)
        results_table.write(
            _match_requests_to_fetches(
                event_log.matching(new_events_df, ["slot", "url"]), wait_minutes
            ),
            batch_id=batch_id,
        )

    request_events_df = get_valid_requests(requests, sites).select(
        time_bucket("requested_at", wait_minutes).alias("slot"),
        "url",
        "requested_at",
        "request_id",
        "roll_call_id",
    )
    # A fetch can match requests in its own time slot or the previous one, so emit it for both.
    slot = time_bucket("fetched_at", wait_minutes)
    fetch_events_df = fetches.filter(has_page()).select(
        explode(array(slot, slot - 1)).alias("slot"), "url", "fetched_at", "fetch_id"
    )
    events_df = request_events_df.unionByName(fetch_events_df, allowMissingColumns=True)
    return StreamingTable(
        events_df, output_dir, process_batch, lambda: results_table.read().drop("slot")
    )


def _match_requests_to_fetches(events_df: DataFrame, wait_minutes: int) -> DataFrame:
    is_request = col("request_id").isNotNull()
    # Sort in reverse chronological order so the forward fill gives each request the next fetch in time.
    sort_keys = {
        "age": -interval_since_origin(coalesce("requested_at", "fetched_at")),
        "is_request": is_request,
        "falling_id": bitwise_not(coalesce("request_id", "fetch_id")),
    }
    events_df = events_df.withColumns(
        {**sort_keys, "next": when(~is_request, fetch_order())}
    )
    is_on_time = col("next.fetched_at") - col("requested_at") <= minutes_interval(
        wait_minutes
    )
    ordering = Ordering(["slot", "url"], list(sort_keys), block=col("age").cast("long"))
    return (
        forward_fill(events_df, ordering, "next")
        .filter(is_request)
        .select(
            "request_id",
            "roll_call_id",
            when(is_on_time, col("next.fetch_id")).alias("fetch_id"),
            when(is_on_time, seconds_between("requested_at", "next.fetched_at")).alias(
                "wait_seconds"
            ),
            "slot",
        )
        .distinct()
    )
