"""Test that skewed keys are distributed across partitions and that task retries do not change the output."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from floortally.llm import chat, embedding_dedup, simhash, token_records, warc_files
from floortally.llm.corpus import BYTE_TOKENIZER, plan_standard_mix
from floortally.llm.tokenizer_files import read_tokenizer
from floortally.llm.warc_captures import resolve_revisits
from tests.llm.support import random_prose
from tests.support import to_sorted_tuples

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def cluster(spark):
    """A session that simulates cluster-scale execution on small tables: many partitions and no automatic broadcasts."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "files.maxPartitionBytes": "32k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


SKEWED_KEY_CASES = {
    "text": lambda df: simhash.near_duplicates(
        df.selectExpr("id AS doc_id", "'one and the same' AS text")
    ),
    "source": lambda df: plan_standard_mix(
        df.selectExpr("id AS doc_id", "'a b' AS text", "'hot' AS source")
    ),
    "vector": lambda df: embedding_dedup.near_duplicates(
        df.selectExpr("id AS vec_id", "array(1F, 2F) AS embedding")
    ),
    "conversation": lambda df: chat.format_conversations(
        df.selectExpr(
            "1 AS conv_id", "0 AS turn", "'user' AS role", "'made up' AS text"
        ),
        part_turns=20,
    ),
    "payload": lambda df: resolve_revisits(
        df.selectExpr(
            "id AS record_id",
            "0L AS refers_to",
            "if(id = 0, 'response', 'revisit') AS record_type",
        ).select(struct("*").alias("record"))
    ),
}


@pytest.mark.parametrize("group", SKEWED_KEY_CASES)
def test_skewed_key_is_distributed_across_partitions(cluster, group):
    result_df = SKEWED_KEY_CASES[group](cluster.range(NUM_ROWS, numPartitions=8))
    partition_ids = result_df.withColumn("task", spark_partition_id()).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_remove_near_duplicates_shuffles_texts_once(cluster, capsys):
    simhash.remove_near_duplicates(
        cluster.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == len(["texts", "kept keys"])


def fail_first_attempt(generator_fn):
    """Wrap a generator function so that each task's first attempt fails after yielding one result."""

    def wrapper(*args):
        for result in generator_fn(*args):
            yield result
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    return wrapper


def test_retried_tasks_write_each_token_record_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_records, "_write_shard", fail_first_attempt(token_records._write_shard)
    )
    docs_df = spark.range(40).select(col("id").alias("doc_id"), lit("a").alias("text"))
    token_records.write_records(
        docs_df, read_tokenizer(BYTE_TOKENIZER), str(tmp_path), 0, shards=2
    )
    records_df = token_records.read_records(
        token_records.read_index(spark, str(tmp_path)), str(tmp_path)
    )
    assert len(list(tmp_path.glob(".*.draft"))) == 2
    assert to_sorted_tuples(records_df, "doc_id", "start", "ids") == [
        (doc_id, 2 * doc_id, [64, 0]) for doc_id in range(40)
    ]


def test_retried_tasks_archive_each_page_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_files, "_capture", fail_first_attempt(warc_files._capture))
    pages_df = spark.range(40, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url"
    )
    archives_df = warc_files.write_archives(
        pages_df.withColumn("html", lit(random_prose(Random(0), 5))), str(tmp_path)
    )
    record_counts_df = (
        warc_files.read_records(archives_df, str(tmp_path))
        .groupBy("record_type")
        .count()
    )
    assert len(list(tmp_path.glob(".*.draft"))) == 2
    assert to_sorted_tuples(record_counts_df) == [
        ("metadata", 40),
        ("request", 40),
        ("response", 40),
    ]
