"""Test that streaming output tables are unaffected by micro-batch boundaries and stream restarts."""

import pyarrow.parquet as pq
import pytest

from floortally.sources.archive import Archive
from floortally.streaming import ballots, pages
from floortally.streaming.feeds import read_table_stream, replay_table
from floortally.streaming.fulfilment import request_fulfilment
from tests import made_up
from tests.support import assert_same_rows, make_df, to_sorted_tuples

# Job name -> (job function, streaming input tables, static input tables, writes per micro-batch).
JOBS = {
    "stream_house_summaries": (pages.house_results, ["vote_pages"], [], 1),
    "stream_fetch_health": (pages.fetch_health, ["vote_pages"], [], 1),
    "stream_size_alerts": (pages.size_alerts, ["vote_pages"], [], 1),
    "stream_poll_sessions": (pages.poll_sessions, ["vote_pages"], [], 1),
    "stream_request_fulfilment": (
        request_fulfilment,
        ["vote_requests", "vote_pages"],
        [],
        2,
    ),
    "stream_senate_summaries": (
        ballots.senate_summaries,
        ["senate_ballots"],
        ["senate_roster"],
        2,
    ),
    "stream_ballot_ingest": (ballots.senate_ballot_ingest, ["senate_ballots"], [], 2),
    "stream_member_totals": (ballots.member_totals, ["house_ballots"], [], 2),
}


def test_running_stream_closes_alert_when_complete_page_arrives(spark, tmp_path):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    alerts = pages.size_alerts(
        read_table_stream(spark, "vote_pages", str(input_dir)),
        str(tmp_path / "live"),
        seats=2,
    )
    query = alerts.start("100 milliseconds")
    try:
        for fetch_id, lines in enumerate((["Doe, Yea"], ["Doe, Yea", "Roe, Nay"])):
            page = made_up.make_fetch(
                fetch_id, made_up.senate_url(1), made_up.make_senate_page(lines)
            )
            make_df(spark, "vote_pages", [page]).write.parquet(
                str(input_dir / str(fetch_id))
            )
            query.processAllAvailable()
            assert to_sorted_tuples(alerts.read(), "wrong_fetches", "is_open") == [
                (1, fetch_id == 0)
            ]
    finally:
        query.stop()


def test_multi_file_table_is_replayed_in_place(spark, odd, tmp_path):
    Archive(spark, odd.folder).table("vote_pages").repartition(6).write.parquet(
        str(tmp_path / "vote_pages.parquet")
    )
    health_job = pages.fetch_health(
        replay_table(Archive(spark, str(tmp_path)), "vote_pages"),
        str(tmp_path / "live"),
    )
    assert_same_rows(health_job.catch_up(), odd.defined("stream_fetch_health"))
    assert len(list(tmp_path.glob("live/days/version=*"))) == 3
