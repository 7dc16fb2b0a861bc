"""Test WARC reading, writing and capture assembly. All pages and archives are synthetic."""

import gzip
from hashlib import sha1

import duckdb
import pytest
from pyspark.errors import PythonException

from floortally.definitions import build_sql_definition
from floortally.llm import queries
from floortally.llm.warc_captures import assemble_captures, resolve_revisits
from floortally.llm.warc_files import read_records, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, get_sample_folder, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def run_round_trip(spark, folder, rows):
    table(spark, PAGES_SCHEMA, rows).write.parquet(f"{folder}/pages.parquet")
    return queries.warc_round_trip(spark, str(folder))


def defined(path):
    with duckdb.connect() as connection:
        connection.read_parquet(path).select("page_id, html").create_view("pages")
        return connection.sql(build_sql_definition("warc_round_trip")).to_arrow_table()


def record(record_type, record_id, *headers, block=""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", block, "", ""]).encode()


def make_archives_df(spark, *paths):
    return table(spark, "path string", [(path,) for path in paths])


def test_round_trip_matches_sql_definition_on_sample_data(spark):
    assert_same_rows(
        queries.warc_round_trip(spark, get_sample_folder()),
        defined(f"{get_sample_folder()}/pages.parquet"),
    )


def test_round_trip_matches_sql_definition_for_edge_cases_and_many_revisits(
    spark, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40,
    ]
    urls = (
        None,
        "",
        "http://a.example/é x?q=1#f",
        "http://[",
        "x\r\nWARC-Type: request",
    )
    rows = [
        (7 * i % 101 - 9, urls[i % 5], html)
        for i, html in enumerate(bodies * 3 + bodies[-1:] * 50)
    ]
    actual = run_round_trip(spark, tmp_path, rows).toArrow()
    assert_same_rows(actual, defined(f"{tmp_path}/pages.parquet/*.parquet"))
    assert actual["record_type"].to_pylist().count("revisit") == 58


def test_round_trip_deduplicates_rows_and_allows_null_page_id(spark, tmp_path):
    html = "y" * 1000
    rows = [
        (1, "u", html),
        (1, "u", html),
        (2, "u", html),
        (2, "u", html),
        (None, "u", html),
    ]
    size_and_digest = (1000, sha1(html.encode()).hexdigest())
    expected = [
        (None, *size_and_digest, "revisit", 2),
        (1, *size_and_digest, "revisit", 2),
        (2, *size_and_digest, "response", None),
    ]
    assert to_sorted_tuples(run_round_trip(spark, tmp_path, rows)) == expected


def test_handles_empty_input(spark, tmp_path):
    assert run_round_trip(spark, tmp_path, []).count() == 0


def test_capture_contains_response_request_and_metadata(spark, tmp_path):
    archives_df = write_archives(
        table(spark, PAGES_SCHEMA, [(5, "https://a.example/b?c=d#e", "<p>é</p>")]),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive_path.read_bytes()).count(b"WARC/1.1\r\n") == 3
    ((response, (request,), (metadata,)),) = assemble_captures(
        read_records(archives_df, str(tmp_path))
    ).collect()
    assert (response.start_line, response.payload.decode()) == (
        "HTTP/1.1 200 OK",
        "<p>é</p>",
    )
    assert (request.start_line, request.fields) == (
        "GET /b?c=d HTTP/1.1",
        {"host": "a.example"},
    )
    assert metadata.fields == {"page-id": "5"}


def test_records_are_joined_across_archives_in_either_direction(spark, tmp_path):
    first_archive = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            "WARC-Concurrent-To: <ask-a>",
            "WARC-Concurrent-To:\r\n <note-1>",
            block="A",
        ),
        record("request", "ask-b", "WARC-Concurrent-To: <b>"),
        record("metadata", "note-2", "WARC-Concurrent-To: <ask-a>"),
        record("request", "stray", "WARC-Concurrent-To: <gone>"),
    ]
    second_archive = [
        first_archive[1],
        record("request", "ask-a", "WARC-Concurrent-To: <a>"),
        record("metadata", "note-1"),
        record("revisit", "b", "WARC-Refers-To: <a>"),
        record("revisit", "c", "WARC-Refers-To: <gone>"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, second_archive)))
    captures_df = resolve_revisits(
        assemble_captures(
            read_records(make_archives_df(spark, "1.warc", "2.warc.gz"), str(tmp_path))
        )
    )
    actual_df = captures_df.select(
        "record.record_id",
        "requests.record_id",
        "metadata.record_id",
        "original.record.payload",
    )
    assert to_sorted_tuples(actual_df.collect()) == [
        ("<a>", ["<ask-a>"], ["<note-1>", "<note-2>"], None),
        ("<b>", ["<ask-b>"], [], b"A"),
        ("<c>", [], [], None),
    ]


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "a", block="0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="cut short"):
        read_records(make_archives_df(spark, "cut.warc"), str(tmp_path)).collect()
