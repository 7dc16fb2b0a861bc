"""Test saved file ingestion against Python's CSV and JSON readers. Malformed files are synthetic."""

import csv
import io
import json
import re

import pytest
from floortally.sinks.tables import Table
from floortally.sources.page_folder import ingest_page_folder
from tests.made_up import START_TIME
from tests.support import make_df, to_sorted_tuples


def get_latest_file_texts(results, suffix):
    saved_files = sorted(
        results.input("saved_files"),
        key=lambda file: (file["saved_at"], file["file_id"]),
    )
    return {
        file["file_path"]: file["file_text"] or ""
        for file in saved_files
        if file["file_path"].endswith(suffix)
    }


def record_to_ballot(record, id_keys, name_keys):
    def get_first_nonempty(*keys):
        return next((record[key] for key in keys if record.get(key)), None)

    id_match = re.search(r"[A-Z][0-9]{6}\Z", get_first_nonempty(*id_keys) or "")
    party = get_first_nonempty("Party", "party")
    vote = get_first_nonempty("Vote", "vote")
    state_and_district = get_first_nonempty("State", "state"), get_first_nonempty(
        "District", "district"
    )
    normalized_vote = {"Yea": "Yes", "Aye": "Yes", "Nay": "No"}.get(vote, vote)
    return (
        id_match and id_match[0],
        get_first_nonempty(*name_keys),
        party and party[0],
        *state_and_district,
        normalized_vote,
    )


def parse_json_ballots(text):
    try:
        records = json.loads(text)
    except ValueError:
        return {}
    return {
        position: record_to_ballot(record, ["id"], ["Name", "last_name"])
        for position, record in enumerate(records)
    }


def files(spark, text_by_path):
    rows = [
        {
            "file_id": file_id,
            "file_path": path,
            "saved_at": START_TIME,
            "file_text": text,
        }
        for file_id, (path, text) in enumerate(text_by_path.items())
    ]
    return make_df(spark, "saved_files", rows)


def test_ingest_page_folder_detects_encoding_from_content(spark, tmp_path):
    body = "Núñez\r\n \x85"
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for name, content in {
        "1.html": body.encode("latin-1"),
        "2.html": body.encode(),
        "index.html": b"x",
    }.items():
        (download_dir / name).write_bytes(content)
    listing_df = ingest_page_folder(spark, str(download_dir), str(tmp_path / "pages"))
    assert to_sorted_tuples(listing_df.drop("body_sha256")) == [
        (1, "latin-1", 9, 9),
        (2, "utf-8", 12, 9),
    ]
    stored_df = Table.open(spark, str(tmp_path / "pages")).read()
    assert to_sorted_tuples(stored_df, "body", "reason") == [
        (body, None),
        (body, None),
        ("x", "unknown_name"),
    ]
