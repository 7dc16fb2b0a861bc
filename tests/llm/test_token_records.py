"""Test token records against a bitwise CRC32C implementation and a reference shard reader."""

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from floortally.llm import queries
from floortally.llm.corpus import BYTE_TOKENIZER, Corpus
from floortally.llm.framing import Crc32c
from floortally.llm.token_records import (
    read_index,
    read_records,
    shard_file_name,
    write_records,
)
from floortally.llm.tokenizer_files import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_edge_case_texts
from tests.support import get_sample_folder, to_sorted_tuples


def crc32c(message):
    remainder = 0xFFFFFFFF
    for byte in message:
        remainder ^= byte
        for _ in range(8):
            remainder = remainder >> 1 ^ 0x82F63B78 * (remainder & 1)
    return remainder ^ 0xFFFFFFFF


def masked_crc(message):
    checksum = crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def read_shard_ids(shard_path):
    with shard_path.open("rb") as file:
        while length_bytes := file.read(8):
            assert file.read(4) == masked_crc(length_bytes)
            payload = file.read(*struct.unpack("<Q", length_bytes))
            assert file.read(4) == masked_crc(payload)
            yield np.frombuffer(payload[2:], f"<u{payload[0]}").tolist()


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


def encode_texts(tokenizer_json, texts, end_id=0):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def test_crc32c_matches_reference():
    messages = [
        b"123456789",
        *(Random(size).randbytes(size) for size in (*range(200), 4096, 70_001)),
    ]
    assert crc32c(messages[0]) == 0xE3069283
    assert Crc32c()(pa.array(messages)).tolist() == list(map(crc32c, messages))


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_sorted_and_shuffled_order(
    spark, definition, tmp_path, end_id
):
    rows = [
        (None, "no id"),
        (-9, "twice"),
        (-9, "twice"),
        *enumerate(EDGE_CASE_TEXTS + random_edge_case_texts(2, 100)),
    ]
    token_ids = encode_texts(definition, [text for _, text in rows], end_id)
    write_records(
        documents(spark, Random(0).sample(rows, len(rows))),
        definition,
        str(tmp_path),
        end_id,
        shards=3,
    )
    shard_paths = sorted(tmp_path.glob("*.records"))
    assert len(shard_paths) == 3
    assert [
        record for shard_path in shard_paths for record in read_shard_ids(shard_path)
    ] == token_ids

    def collect_records(seed):
        records_df = read_records(read_index(spark, str(tmp_path), seed), str(tmp_path))
        return [(row.start, row.doc_id, row.ids) for row in records_df.collect()]

    expected = list(
        zip(
            accumulate(map(len, token_ids), initial=0),
            (doc_id for doc_id, _ in rows),
            token_ids,
        )
    )
    shuffled = collect_records(seed=1)
    assert collect_records(seed=None) == sorted(shuffled) == expected != shuffled


def test_rejects_existing_output_and_detects_corruption(spark, definition, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    write_records(docs_df, definition, str(tmp_path), 0, shards=1)
    with pytest.raises(AnalysisException, match="exists"):
        write_records(docs_df, definition, str(tmp_path), 0)
    original = (tmp_path / shard_file_name(0)).read_bytes()
    # Deliberate corruption: a bad length prefix, a bad token ID, and a truncated file.
    for corrupted in (
        b"\x09" + original[1:],
        original[:14] + b"\xff" + original[15:],
        original[:-3],
    ):
        (tmp_path / shard_file_name(0)).write_bytes(corrupted)
        with pytest.raises(PythonException, match="damaged"):
            read_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()


def test_handles_empty_input(spark, definition, tmp_path):
    write_records(documents(spark, []), definition, str(tmp_path), 0)
    assert read_records(read_index(spark, str(tmp_path)), str(tmp_path)).count() == 0


def test_export_checksums_match_reference_on_sample_data(spark, definition):
    doc_ids, texts = zip(
        *to_sorted_tuples(
            Corpus(spark, get_sample_folder()).table("documents"), "doc_id", "text"
        )
    )
    token_ids = encode_texts(definition, texts)
    checksums = (
        zlib.crc32(np.array(doc_token_ids, "<u4")) for doc_token_ids in token_ids
    )
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_sorted_tuples(
        queries.token_record_export(spark, get_sample_folder())
    ) == list(expected)
