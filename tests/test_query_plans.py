"""Test that physical plans keep the broadcast, scan and shuffle behaviour needed to scale to large inputs."""

import re

import pytest

from floortally.extract import house_pages, rosters, senate_pages
from floortally.operators.screening import accepted
from floortally.sources.archive import Archive
from tests.support import QUERIES


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_small_sides(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_only_small_lookup_tables_are_broadcast(no_small_sides, sample, plan):
    physical_plan = plan(QUERIES["vote_rollup"](no_small_sides, sample.folder))
    assert len(re.findall(r"(?m)^\(\d+\) BroadcastExchange", physical_plan)) == len(
        ["senate_roster", "state_codes"]
    )


def test_scans_prune_unused_columns(spark, sample, plan):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", plan(QUERIES["member_vote_record"](spark, sample.folder))
        )
    )
    assert "member_link" in read_schemas
    assert not re.search("stored_at|state_name", read_schemas)


def test_status_filter_is_pushed_down_and_pages_are_parsed_once(spark, sample, plan):
    archive = Archive(spark, sample.folder)
    for validated_df in (
        house_pages.ballots(house_pages.parse(archive.house_pages())),
        senate_pages.ballots(senate_pages.parse(archive.senate_pages())),
        rosters.house_members(
            archive.house_member_lists(), archive.table("state_codes")
        ),
    ):
        physical_plan = plan(accepted(validated_df))
        assert re.search(r"PushedFilters: .*http_status,200", physical_plan)
        assert len(re.findall(r"regexp_\w+\(body#", physical_plan)) == 1


@pytest.mark.parametrize("name", ["senate_head_count", "senate_partisan_summary"])
def test_ballots_are_shuffled_once(no_small_sides, sample, plan, name):
    physical_plan = plan(QUERIES[name](no_small_sides, sample.folder))
    # Deduplication and grouping by fetch share a single shuffle.
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\b(?:vote|label|members)#", physical_plan)
        )
        == 1
    )
