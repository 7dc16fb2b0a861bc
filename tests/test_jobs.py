"""Check job outputs, rerun behavior and crash recovery."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from floortally.__main__ import main
from floortally.plans.backfill import Backfill
from floortally.plans.ballot_store import BallotStore
from floortally.plans.both_chambers import run_both_chambers
from floortally.plans.buckets import BucketConfig
from floortally.plans.chamber_jobs import HouseJob, SenateJob
from floortally.plans.publishing import publish, write_and_publish
from floortally.plans.roster_history import RosterHistory
from floortally.sinks.tables import Table
from floortally.sources.archive import Archive
from tests import made_up
from tests.made_up import make_fetch, house_url, request, senate_url
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import assert_same_rows, make_df, to_sorted_tuples, write_archive

TOTALS = [
    ["Republican", 213, 1, 0, 4],
    ["Democratic", 210, 0, 1, 4],
    ["Independent", 0, 9, 0, 0],
    ["Total"],
]
DOE = made_up.make_ballot_cells("Doe", "M000001", "Democratic", "Aye")
FORMER_MEMBER_BALLOT = made_up.make_ballot_cells(
    "Núñez", "M000009", "Republican", "Not Voting"
)
SENATORS = [
    made_up.make_senator("S000001", "Röe", "D"),
    made_up.make_senator("S000002", "Poe", "R", first_name=None),
]


def make_small_archive(spark, folder, requests, corrections=()):
    vote_pages = [
        make_fetch(
            1,
            house_url(15),
            made_up.make_house_page(TOTALS, [DOE, DOE[:5], FORMER_MEMBER_BALLOT]),
        ),
        make_fetch(2, house_url(16), made_up.make_house_page(TOTALS, [DOE[:5], DOE])),
        make_fetch(
            3,
            senate_url(15),
            made_up.make_senate_page(
                ["Roe (D-VT), Nay", "Poe (R-VT), Yea", "Nobody, Yea"]
            ),
        ),
        make_fetch(
            4,
            senate_url(16),
            made_up.make_senate_page([], title="Roll Call Unavailable"),
        ),
    ]
    members = [made_up.make_member_cells('Doe, Al\r\n "A"', "M000001"), ["Vacant"]]
    roster_pages = [
        make_fetch(1, made_up.HOUSE_LIST_URL, made_up.make_house_roster_page(members)),
        make_fetch(
            2, made_up.SENATE_LIST_URL, made_up.make_senate_roster_xml(SENATORS)
        ),
    ]
    tables = {
        "vote_requests": requests,
        "vote_pages": [*vote_pages, *corrections],
        "roster_pages": roster_pages,
    }
    return Archive(spark, write_archive(folder, **tables))


def read_folder_files(folder: Path) -> dict[str, str]:
    return {
        str(file.relative_to(folder)): file.read_bytes().decode()
        for file in folder.rglob("*")
        if file.is_file()
    }


def read_stored_rows(spark, folder: Path, *columns: str) -> list[tuple]:
    return to_sorted_tuples(Table.open(spark, str(folder)).read(), *columns)


def test_house_job_writes_outputs_and_rerun_overwrites_only_requested_roll_calls(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    requests = [
        request(1, "house", 15),
        request(2, "house", 16),
        request(3, "joint", 1),
    ]
    HouseJob(make_small_archive(spark, tmp_path / "first", requests)).run(
        str(output_dir)
    )

    files = read_folder_files(output_dir / "house")
    assert len(files) == 8
    assert files["house_vote_2021_vote_015.csv"] == (
        "Name,Representative,State,District,Party,Vote\n"
        'Doe,"Doe, Al\r\n ""A""",Vermont,1st,D,Yes\n'
        "Núñez,Núñez,Vermont,,R,Not Voting\n"
    )
    assert files["house_partisan_summary_2021_vote_015.csv"] == (
        "Vote,Democratic,Republican,total\nYes ✓,210.0,213.0,423.0\nNot voting/present,5.0,4.0,9.0\nNo,0.0,1.0,1.0\n"
    )
    summary = files["house_partisan_summary_2021_vote_015.json"]
    assert "✓" in summary
    assert json.loads(summary)[0] == {
        "Vote": "Yes ✓",
        "Democratic": 210.0,
        "Republican": 213.0,
        "total": 423.0,
    }
    assert read_stored_rows(
        spark, output_dir / "quarantine/house_requests", "request_id", "reason"
    ) == [(3, "unknown_chamber")]
    assert read_stored_rows(
        spark, output_dir / "quarantine/house_roster", "member_pos", "reason"
    ) == [(1, "too_few_cells")]
    assert read_stored_rows(
        spark, output_dir / "quarantine/house_pages", "fetch_id", "row_pos"
    ) == [(1, 1), (2, 0)]

    correction = make_fetch(
        9,
        house_url(15),
        made_up.make_house_page(TOTALS, [FORMER_MEMBER_BALLOT]),
        minutes=5,
    )
    HouseJob(
        make_small_archive(spark, tmp_path / "second", requests[:1], [correction])
    ).run(str(output_dir))

    changed_files = {
        name
        for name, content in read_folder_files(output_dir / "house").items()
        if files[name] != content
    }
    assert changed_files == {
        "house_vote_2021_vote_015.csv",
        "house_vote_2021_vote_015.json",
    }
    assert read_stored_rows(
        spark, output_dir / "quarantine/house_pages", "fetch_id", "reason"
    ) == [(2, "five_cells")]
    assert read_stored_rows(spark, output_dir / "tables/house_head_counts") == [
        ("house-2021-015", 1, 0, 1, 0, 0, 0, 1),
        ("house-2021-016", 1, 1, 0, 0, 1, 0, 0),
    ]


def test_senate_job_writes_all_outputs_when_size_check_fails(spark, tmp_path):
    output_dir = tmp_path / "out"
    SenateJob(
        make_small_archive(
            spark, tmp_path / "in", [request(1, "senate", 15), request(2, "senate", 16)]
        )
    ).run(str(output_dir))

    files = read_folder_files(output_dir / "senate")
    assert len(files) == 4
    assert files["senate_partisan_summary_117_1_vote_00015.csv"] == (
        "vote,Democratic,Independent,Republican,Other\nYea,0,0,1,0\nNay ✓,1,0,0,0\n"
    )
    assert [
        list(record.values())
        for record in json.loads(files["senate_vote_117_1_vote_00015.json"])
    ] == [
        ["S000001", "Röe", "Al", "D", "VT", "Nay", "roe"],
        ["S000002", "Poe", None, "R", "VT", "Yea", "poe"],
        [None, None, None, None, None, "Yea", "nobody"],
    ]
    head_counts = read_stored_rows(
        spark,
        output_dir / "tables/senate_head_counts",
        "total_members",
        "size_ok",
        "yea_count",
    )
    assert head_counts == [(3, False, None)]
    assert read_stored_rows(
        spark, output_dir / "tables/senate_unmatched", "ballot_name"
    ) == [("Nobody",)]
    assert read_stored_rows(
        spark, output_dir / "quarantine/senate_pages", "fetch_id", "reason"
    ) == [(4, "unavailable")]


def test_external_links_match_only_with_id_recovery(spark, tmp_path):
    external_link_ballot = [
        DOE[0].replace("/Members/", "http://elsewhere.example/?id="),
        *DOE[1:],
    ]
    page = make_fetch(
        9, house_url(1), made_up.make_house_page(TOTALS, [external_link_ballot])
    )
    archive = make_small_archive(spark, tmp_path, [request(1, "house", 1)], [page])
    assert to_sorted_tuples(HouseJob(archive).detail(), "district") == [("",)]
    assert to_sorted_tuples(
        HouseJob(archive, recover_ids=True).detail(), "district"
    ) == [("1st",)]


def test_duplicate_surnames_are_disambiguated_only_when_matched_by_state(
    spark, tmp_path
):
    senators = [
        made_up.make_senator("S000001", "Doe", "D", "VT"),
        made_up.make_senator("S000002", "Doe", "R", "OH"),
    ]
    folder = write_archive(
        tmp_path,
        vote_requests=[request(1, "senate", 1)],
        vote_pages=[
            make_fetch(
                1,
                senate_url(1),
                made_up.make_senate_page(["Doe (D-VT), Yea", "Doe (R-OH), Nay"]),
            )
        ],
        roster_pages=[
            make_fetch(
                1, made_up.SENATE_LIST_URL, made_up.make_senate_roster_xml(senators)
            )
        ],
    )
    by_name_df, by_state_df = (
        SenateJob(Archive(spark, folder), match_by_state).summary()
        for match_by_state in (False, True)
    )
    assert to_sorted_tuples(by_name_df, "vote", "democratic", "republican") == [
        ("Yea ✓", 1, 1)
    ]
    assert to_sorted_tuples(by_state_df, "vote", "democratic", "republican") == [
        ("Nay ✓", 0, 1),
        ("Yea", 1, 0),
    ]


def test_both_chambers_job_writes_and_publishes_the_same_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    requests = [
        request(1, "house", 15, "desk"),
        request(2, "senate", 15),
        request(3, "joint", 15, "desk"),
    ]
    run_both_chambers(
        make_small_archive(spark, tmp_path / "in", requests), str(output_dir)
    )
    files = read_folder_files(output_dir / "votes")
    assert sorted(files) == ["house_2021_015.csv", "senate_117_1_vote_00015.csv"]
    assert read_stored_rows(
        spark, output_dir / "tables/size_checks", "chamber", "size_ok"
    ) == [("house", False), ("senate", False)]
    assert read_folder_files(output_dir / "buckets") == {
        "desk/votes/house_2021_015.csv": files["house_2021_015.csv"]
    }
    assert read_stored_rows(
        spark, output_dir / "quarantine/requests", "request_id", "reason"
    ) == [(3, "unknown_chamber")]


def test_publish_overwrites_only_its_own_objects(spark, tmp_path):
    folder = tmp_path / "buckets/desk/house"
    folder.mkdir(parents=True)
    for name in ("house_vote_2021_vote_015.csv", "notes.csv"):
        (folder / name).write_text("old")
    archive = make_small_archive(
        spark,
        tmp_path / "in",
        [request(1, "house", 15, "desk"), request(2, "house", 15, "..")],
    )
    listing_df = publish(archive, BucketConfig(str(tmp_path / "buckets")))
    assert (
        to_sorted_tuples(listing_df, "output_kind", "records")
        == [("detail", 2)] * 4 + [("summary", 3)] * 4
    )
    files = read_folder_files(tmp_path / "buckets")
    assert len(files) == 9
    assert [name for name, content in files.items() if content == "old"] == [
        "desk/house/notes.csv"
    ]


@pytest.mark.parametrize(
    ("job", "outdated"),
    [
        (
            lambda archive, output_dir: write_and_publish(
                archive, output_dir, BucketConfig(f"{output_dir}/buckets")
            ),
            16,
        ),
        (lambda archive, output_dir: HouseJob(archive).run_summaries(output_dir), 2),
        (lambda archive, output_dir: SenateJob(archive).run_summaries(output_dir), 2),
        (run_both_chambers, 4),
    ],
    ids=["vote_jobs", "house_summaries", "senate_summaries", "both_chambers"],
)
def test_rerun_clears_stale_records_when_latest_page_has_none(
    spark, tmp_path, job, outdated
):
    def run_job(name, requests, corrections=()):
        job(
            make_small_archive(spark, tmp_path / name, requests, corrections),
            str(tmp_path / "out"),
        )
        files = (
            file
            for chamber in ("house", "senate")
            for file in tmp_path.glob(f"out/**/{chamber}_*.*")
        )
        return {file: file.read_text() for file in files}

    requests = [
        request(1, "house", 15, "desk"),
        request(2, "senate", 15, "desk"),
        request(3, "house", 16, "desk"),
    ]
    before = run_job("first", requests)
    no_ballots_or_totals = make_fetch(
        8, house_url(15), made_up.make_house_page(TOTALS, [], header="xyz"), minutes=5
    )
    unavailable = make_fetch(
        9,
        senate_url(15),
        made_up.make_senate_page(["Roe, Yea"], title="Unavailable"),
        minutes=5,
    )
    after = run_job("second", requests[:2], [no_ballots_or_totals, unavailable])

    stale_files = [file for file in before if file.stem.endswith("015")]
    cleared_files = {
        file: (
            "[]\n"
            if file.suffix == ".json"
            else before[file].splitlines(keepends=True)[0]
        )
        for file in stale_files
    }
    assert len(stale_files) == outdated
    assert after == before | cleared_files


def test_house_summary_job_writes_summaries_and_quarantines_unknown_totals(
    spark, tmp_path
):
    malformed_page = make_fetch(
        9,
        house_url(16),
        made_up.make_house_page(TOTALS, [DOE], header="xyz"),
        minutes=5,
    )
    archive = make_small_archive(
        spark,
        tmp_path / "in",
        [request(1, "house", 15), request(2, "house", 16)],
        [malformed_page],
    )
    HouseJob(archive).run_summaries(str(tmp_path))
    files = read_folder_files(tmp_path / "house")
    assert len(files) == 2
    assert (
        files["house_partisan_summary_2021_vote_015.csv"].splitlines()[1]
        == "Yes ✓,210.0,213.0,423.0"
    )
    assert read_stored_rows(
        spark, tmp_path / "quarantine/house_totals", "fetch_id", "reason"
    ) == [(9, "unknown_totals")]


def test_write_and_publish_applies_prefix_and_pivots_by_party(spark, tmp_path):
    senators = [
        made_up.make_senator(f"S00000{n}", f"Name{n}", party)
        for n, party in enumerate(("R", 'L,"x"', "R", "D", None))
    ]
    lines = ["Name0, Yea", "Name1, Nay", "Name2, Yea", "Name3", "Name4, Yea"]
    folder = write_archive(
        tmp_path / "in",
        vote_requests=[request(1, "senate", 1, "desk")],
        vote_pages=[make_fetch(1, senate_url(1), made_up.make_senate_page(lines))],
        roster_pages=[
            make_fetch(
                1, made_up.SENATE_LIST_URL, made_up.make_senate_roster_xml(senators)
            )
        ],
    )
    listing_df = write_and_publish(
        Archive(spark, folder),
        str(tmp_path),
        BucketConfig(f"{tmp_path}/buckets", "new/"),
    )
    files = read_folder_files(tmp_path / "senate")
    assert read_folder_files(tmp_path / "buckets/desk/new/senate") == files
    stem = "senate_partisan_summary_117_1_vote_00001"
    assert files[f"{stem}.csv"] == 'vote,"L,""x""",Republican\nYea ✓,0,2\nNay,1,0\n'
    assert list(json.loads(files[f"{stem}.json"])[1].items()) == [
        ("vote", "Nay"),
        ('L,"x"', 1),
        ("Republican", 0),
    ]
    summary = (2, ['L,"x"', "Republican"], [1, 2])
    detail = (5, [], [])
    assert (
        to_sorted_tuples(listing_df, "records", "party_columns", "party_sums")
        == [summary] * 4 + [detail] * 4
    )


def test_upload_failure_fails_job(spark, tmp_path):
    (tmp_path / "desk").write_text("a file where the bucket should be")
    with pytest.raises(PySparkException):
        publish(
            make_small_archive(
                spark, tmp_path / "in", [request(1, "senate", 15, "desk")]
            ),
            BucketConfig(str(tmp_path)),
        )


def test_resumed_backfill_ledger_matches_uninterrupted_run(results):
    ledger = results.of("resume_vote_backfill")
    assert_same_rows(ledger.drop_columns("attempt"), results.defined("backfill_ledger"))
    assert set(ledger["attempt"].to_pylist()) == {1, 2}


def test_backfill_crash_before_ledger_commit_leaves_no_duplicates(spark, odd, tmp_path):
    archive = Archive(spark, odd.folder)
    with crash_before_commit(4), pytest.raises(SimulatedCrash):
        Backfill(spark, str(tmp_path)).run(archive, batches=3)
    backfill = Backfill(spark, str(tmp_path))
    expected = odd.defined("backfill_ledger")
    assert_same_rows(backfill.run(archive, batches=1).drop("attempt"), expected)
    assert backfill.store.read().count() == sum(expected["ballots"].to_pylist())

    paths_before = set(tmp_path.rglob("*"))
    backfill.run(archive)
    assert set(tmp_path.rglob("*")) == paths_before


def test_ballot_store_is_independent_of_batch_order(spark, odd, tmp_path):
    store = BallotStore(spark, str(tmp_path))
    ballots_df = Archive(spark, odd.folder).table("house_ballots")
    is_late = F.year("stored_at") > 2021
    store.merge(ballots_df.filter(is_late))
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        store.merge(ballots_df.filter(~is_late))
    for batch_filter in (~is_late, is_late):
        store.merge(ballots_df.filter(batch_filter))
    assert_same_rows(store.table.read(), odd.defined("current_house_ballots"))


def test_merging_new_and_late_roll_calls_reads_only_affected_partitions(
    spark, tmp_path
):
    def make_batch(*roll_calls):
        ballots = (
            made_up.make_house_fetch_rows(year * number, number, {0: "Yea"}, year=year)
            for year, number in roll_calls
        )
        return make_df(spark, "house_ballots", [ballot for (ballot,) in ballots])

    store = BallotStore(spark, str(tmp_path))
    store.merge(
        make_batch(
            *((year, number) for year in (2019, 2020, 2021) for number in (1, 2, 5001))
        )
    )
    before_df = store.merge(make_batch((2019, 2), (2021, 5002))).before
    assert to_sorted_tuples(before_df, "roll_call_id") == [("house-2019-002",)]
    scanned_partitions = sorted(file.split("/")[-2] for file in before_df.inputFiles())
    assert scanned_partitions == [
        "key_block=bhouse-2019-xxx",
        "key_block=bhouse-2021-5xxx",
    ]


def test_roster_history_is_independent_of_batch_order(spark, odd, tmp_path):
    history = RosterHistory(spark, str(tmp_path))
    roster_pages_df = Archive(spark, odd.folder).table("roster_pages")
    in_middle_window = expr(
        "fetched_at BETWEEN timestamp_ntz'2021-03-14 02:00' AND timestamp_ntz'2021-03-14 02:30'"
    )
    for batch_filter in (
        lit(False),
        ~in_middle_window,
        in_middle_window,
        in_middle_window,
    ):
        history.merge(roster_pages_df.filter(batch_filter))
    assert_same_rows(history.read(), odd.defined("roster_history_merge"))


def test_cli_runs_job_for_single_roll_call(spark, tmp_path):
    folder = make_small_archive(spark, tmp_path / "in", []).folder
    main(
        [
            *"house --year 2021 --number 16 --us-states".split(),
            "--archive",
            folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "house_vote_2021_vote_016.csv" in read_folder_files(tmp_path / "out/house")
    assert len(read_folder_files(tmp_path / "out/house")) == 4


def test_cli_writes_query_result(spark, odd, tmp_path):
    main(
        [
            "query",
            "roll_call_gaps",
            "--archive",
            odd.folder,
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")), odd.defined("roll_call_gaps")
    )
