"""Check that data that scales with the archive is not broadcast or shuffled unnecessarily. All rows are synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from floortally import folders
from floortally.extract import rosters
from floortally.operators import partitions, vote_matrix
from floortally.operators.member_votes import house_votes
from floortally.plans.ballot_store import BallotStore
from floortally.plans.chamber_jobs import HouseJob, SenateJob
from floortally.sources.archive import Archive
from tests import made_up
from tests.made_up import make_fetch
from tests.support import (
    QUERIES,
    make_arrow_table,
    make_df,
    to_sorted_tuples,
    write_archive,
)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write an archive with two fetches per roster, one vote page per chamber, and a corrected roll call loaded twice."""
    house_roster = made_up.make_house_roster_page(
        [made_up.make_member_cells("Doe, Al", "M000001")]
    )
    senate_roster = made_up.make_senate_roster_xml(
        [made_up.make_senator("S000001", "Roe")]
    )
    roster_pages = [
        (made_up.HOUSE_LIST_URL, house_roster),
        (made_up.SENATE_LIST_URL, senate_roster),
    ] * 2
    ballot = made_up.make_ballot_cells("Doe", "M000001", "Democratic", "Yea")
    ballot_rows = made_up.make_house_fetch_rows(
        1, 7, {0: "Nay"}
    ) + made_up.make_house_fetch_rows(2, 7, {0: "Yea", 2: "Yea", 4: "Nay"})
    return write_archive(
        tmp_path_factory.mktemp("growth"),
        roster_pages=[
            make_fetch(number, url, body, minutes=number - 9)
            for number, (url, body) in enumerate(roster_pages)
        ],
        vote_pages=[
            make_fetch(
                11,
                made_up.house_url(1),
                made_up.make_house_page([["Democratic", 1, 0, 0, 0]], [ballot]),
            ),
            make_fetch(
                12, made_up.senate_url(1), made_up.make_senate_page(["Roe (D-VT), Nay"])
            ),
        ],
        house_ballots=ballot_rows * 2,
        roll_call_journal=[made_up.make_journal_entry(1, "senate-117-1-00001")],
    )


@pytest.fixture
def run(spark, archive, monkeypatch, capsys):
    """Provide a query runner that returns the rows and the physical plans of the result and all Parquet writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    def run_and_explain(name, folder=archive, auto_broadcast=True):
        session = spark.newSession()
        session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", "10m" if auto_broadcast else "-1"
        )
        result_df = QUERIES[name](session, folder)
        result_df.explain()
        return to_sorted_tuples(result_df), re.sub(
            r"#\d+L?", "", capsys.readouterr().out
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return run_and_explain


def find_join_types(keys, plans):
    return set(re.findall(rf"(\w+Join) \[{keys}\]", plans))


def find_shuffle_keys(plans):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\), ", plans)


def find_uncoalesced_shuffle_keys(plans):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plans
    )


def test_upsert_shuffles_ballots_only_by_key_block(run):
    rows, plans = run("ballot_store_upsert", auto_broadcast=False)
    assert [row[1:3] for row in rows] == [(0, 2), (1, 2), (2, 2)]
    assert [
        keys for keys in find_shuffle_keys(plans) if not keys.startswith("roll_call_id")
    ] == ["key_block"]


def test_stale_fetches_are_dropped_beyond_most_polled_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("floortally.operators.fetches.MOST_POLLED", 1)
    fetches = [
        (1, 1, 0),
        (2, 1, 5),
        (3, 1, 1),
        (4, 2, 5),
        (5, 2, 0),
        (6, 3, 0),
        (7, 3, 0),
    ]
    rows = [
        row
        for fetch_id, number, minutes in fetches
        for row in made_up.make_house_fetch_rows(
            fetch_id, number, {0: "Yea", 1: None}, minutes
        )
    ]
    stored_df = (
        BallotStore(spark, str(tmp_path))
        .merge(make_df(spark, "house_ballots", rows * 2))
        .after
    )
    assert to_sorted_tuples(stored_df, "fetch_id", "ballot_pos") == [
        (fetch_id, position) for fetch_id in (2, 4, 7) for position in (0, 1)
    ]


def test_senate_roster_parsing_memory_is_bounded_as_batch_size_grows():
    document = made_up.make_senate_roster_xml(
        [made_up.make_senator(f"S{number:06d}", f"Roe{number}") for number in range(20)]
    )

    def measure_peak_memory(num_rosters):
        batch = pa.record_batch(
            {"fetch_id": range(num_rosters), "document": [document] * num_rosters}
        )
        tracemalloc.start()
        try:
            assert (
                sum(
                    len(parsed["members"].flatten())
                    for parsed in rosters._parse_senator_batches([batch])
                )
                == 20 * num_rosters
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_memory(100) > measure_peak_memory(1000)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("top_party_defectors", 1),
    ],
)
def test_ballots_are_shuffled_by_fetch_id_without_coalescing(run, name, count):
    rows, plans = run(name, auto_broadcast=False)
    assert len(rows) == count
    assert "fetch_id" in find_uncoalesced_shuffle_keys(plans)
    assert {keys for keys in find_shuffle_keys(plans) if "fetch_id" in keys} == {
        "fetch_id"
    }
    assert find_join_types("fetch_id", plans) == {"ShuffledHashJoin"}


@pytest.mark.parametrize("name", ["senate_id_frequency", "party_vote_counts"])
def test_senate_counts_reuse_fetch_id_partitioning(run, name):
    _, plans = run(name)
    assert (
        [keys for keys in find_shuffle_keys(plans) if "fetch_id" in keys]
        == find_uncoalesced_shuffle_keys(plans)
        == ["fetch_id"]
    )


def test_rollup_does_not_shuffle_expanded_rows(run):
    rows, plans = run("vote_rollup", auto_broadcast=False)
    assert [(row[0], *row[5:]) for row in rows] == [
        (depth, 3, 3, 1, 2, 1, 0) for depth in range(5)
    ]
    assert [keys for keys in find_shuffle_keys(plans) if "unit" in keys] == ["unit"]


def test_running_totals_do_not_shuffle_individual_votes_or_unchanged_roll_calls(
    run, tmp_path
):
    ballots = [
        row
        for n in range(9)
        for row in made_up.make_house_fetch_rows(
            n, n % 4, {0: "Yea" if n > 5 else "Nay"}
        )
    ]
    rows, plans = run(
        "stream_member_totals",
        write_archive(tmp_path, house_ballots=ballots),
        auto_broadcast=False,
    )
    assert rows == [(117, "M000000", 4, 3, 1, 0)]
    assert not [
        keys
        for keys in find_shuffle_keys(plans)
        if "fetch_id" in keys and "member_id" in keys
    ]
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plans)) == {"BroadcastHashJoin"}


def test_task_emits_one_matrix_product_per_congress_regardless_of_block_count(
    spark, monkeypatch
):
    session = spark.newSession()
    original_per_group = vote_matrix._per_group
    row_counts = []
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def per_group_spy(df, *args):
        row_counts.append(df.count())
        return original_per_group(df, *args)

    monkeypatch.setattr(vote_matrix, "_per_group", per_group_spy)
    rows = [
        (n % 2, f"house-2021-{n}001", member, 1)
        for n in range(60)
        for member in ("ab" if n % 3 else "abc")
    ]
    signs_df = session.createDataFrame(
        rows, "congress int, roll_call_id string, member_id string, sign int"
    )
    pairs = [("a", "b", 30, 30), ("a", "c", 10, 10), ("b", "c", 10, 10)]
    assert to_sorted_tuples(vote_matrix.count_pairwise_agreement(signs_df)) == [
        (congress, *pair) for congress in (0, 1) for pair in pairs
    ]
    assert max(row_counts) == 2 * 2


def test_rosters_from_one_file_are_parsed_in_parallel(run):
    rows, plans = run("roster_history_merge")
    assert [row[:3] for row in rows] == [
        ("house", "M000001", 0),
        ("senate", "S000001", 1),
    ]
    assert find_uncoalesced_shuffle_keys(plans) == ["fetch_id", "fetch_id"]


def test_partitions_stay_small_at_one_byte_per_ballot_on_disk(spark, monkeypatch):
    session = spark.newSession()
    num_ballots = 8_000_000
    session.conf.set("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(partitions, "input_bytes", lambda *_: num_ballots)
    assert (
        num_ballots
        / partitions.partitioned_by(session.range(1), "id").rdd.getNumPartitions()
        <= 100_000
    )


def test_large_input_scales_beyond_configured_shuffle_partitions(spark, monkeypatch):
    def get_num_partitions(size_bytes):
        monkeypatch.setattr(partitions, "input_bytes", lambda *_: size_bytes)
        return partitions.partitioned_by(spark.range(1), "id").rdd.getNumPartitions()

    assert get_num_partitions(600 << 20) == 6 * get_num_partitions(100 << 20)


def test_input_size_is_estimated_from_sampled_files(spark, tmp_path):
    for number in range(10):
        pq.write_table(pa.table({"id": [1]}), tmp_path / f"part {number}.parquet")
    df = spark.read.parquet(str(tmp_path))
    size_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert folders.input_bytes(df, 3) == folders.input_bytes(df, 10) == size_bytes
    assert folders.has_small_input(df, 10, size_bytes)
    assert not folders.has_small_input(df, 3, size_bytes)


def test_house_ballots_are_packed_losslessly_for_shuffle(spark, capsys):
    ballots = [
        (4095, "A000000", None, "Yea"),
        (4096, "A000000", "Democratic", "Nay"),
        (2**63 - 1, "Z999999", "Republican", "Nay"),
        (2**62, "Z999999", "\U0010ffff", "Doe"),
        (-1, "M000010", "\0", "Not Voting"),
        (0, "M000010", "", "Yea"),
    ]
    (base_row,) = made_up.make_house_fetch_rows(1, 7, {0: "Yea"})
    rows = [
        base_row | dict(zip(("ballot_pos", "member_link", "party", "vote"), ballot))
        for ballot in ballots
    ]
    votes_df = house_votes(make_df(spark, "house_ballots", rows))
    votes_df.explain("formatted")
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\].*\n.*REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert shuffle_column_counts == ["3"]
    expected = [
        ("A000000", None, "yes"),
        ("M000010", "\0", "absent"),
        ("Z999999", "\U0010ffff", "other"),
    ]
    assert to_sorted_tuples(votes_df, "member_id", "party", "stance") == expected


def test_senate_counts_scale_partitions_with_table_size(run, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "input_bytes", lambda *_: 64 << 20)
    roll_call = {
        "roll_call_id": "senate-117-1-00001",
        "congress": 117,
        "session_no": 1,
        "vote_number": 1,
    }
    ballot = {
        "fetch_id": 1,
        "fetched_at": made_up.START_TIME,
        "ballot_pos": 0,
        "ballot_name": "Roe (D-VT)",
        "vote": "Yea",
    }
    roster = [
        made_up.make_senator("S000001", "Roe") | {"congress": 117, "member_pos": 0}
    ]
    folder = write_archive(
        tmp_path, senate_ballots=[roll_call | ballot] * 2, senate_roster=roster
    )
    rows, plans = run("party_vote_counts", folder)
    assert rows == [("senate-117-1-00001", "D", "Yea", 1)]
    assert re.findall(r"hashpartitioning\(fetch_id, (\d+)\)", plans) == ["32"]


@pytest.mark.parametrize(("pages", "tasks"), [(10_000, "4"), (20_000, "8")])
def test_ballots_per_partition_stay_constant_as_highly_compressed_table_grows(
    spark, tmp_path, capsys, pages, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    folder = write_archive(tmp_path)
    ballot = {
        "roll_call_id": "senate-117-1-00001",
        "congress": 117,
        "ballot_name": "Roe (D-VT)",
        "vote": "Yea",
    }
    fetch_id, position = np.divmod(np.arange(100 * pages), 100)
    columns = {
        name: pa.repeat(
            make_arrow_table("senate_ballots", [ballot])[name][0], 100 * pages
        )
        for name in ballot
    }
    columns |= {
        "fetch_id": fetch_id,
        "fetched_at": fetch_id.astype("datetime64[us]"),
        "ballot_pos": position,
    }
    pq.write_table(pa.table(columns), tmp_path / "senate_ballots.parquet")
    QUERIES["party_vote_counts"](session, folder).explain()
    assert re.findall(
        r"hashpartitioning\(fetch_id#\d+L, (\d+)\)", capsys.readouterr().out
    ) == [tasks]


def test_input_row_count_is_estimated_from_sampled_parquet_files(spark, tmp_path):
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    for number in range(10):
        pq.write_table(
            pa.table({"id": range(7)}), table_dir / f"part [{number}] {{100%}}"
        )
    (tmp_path / "more.csv").write_text("1\n2\n")
    parquet_df = spark.read.parquet(str(table_dir))
    csv_df = spark.read.csv(str(tmp_path / "more.csv"), "id long")
    assert (
        folders.estimate_input_rows(parquet_df, 3)
        == folders.estimate_input_rows(parquet_df.union(csv_df), 11)
        == 70
    )
    assert (
        folders.estimate_input_rows(csv_df, 3)
        == folders.estimate_input_rows(spark.range(5), 3)
        == 0
    )


@pytest.mark.parametrize("job", [HouseJob, SenateJob])
def test_rendered_details_are_neither_shuffled_nor_broadcast(
    spark, archive, capsys, job
):
    requests_df = make_df(spark, "vote_requests", [made_up.request(1, job.chamber, 1)])
    details_df = (
        job(Archive(spark, archive).with_tables(vote_requests=requests_df))
        .files()
        .filter("output_kind = 'detail'")
    )
    details_df.explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "ballots#" in exchange_inputs
    assert not re.search(r"\b(buf|record|records|content)#", exchange_inputs)
    assert to_sorted_tuples(details_df, "format", "has_records") == [
        ("csv", True),
        ("json", True),
    ]
