"""Test that table and file sinks stay consistent across reruns and interrupted writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, substring

from floortally.folders import Folder
from floortally.sinks.tables import Table
from tests.support import to_sorted_tuples


def rows(spark, *values):
    return spark.createDataFrame(list(values), "name string, amount int")


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["name"])
    table.write(rows(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.write(rows(spark, ("a", 5)), clear=rows(spark, ("a", 0), ("c", 0)))
    assert to_sorted_tuples(Table.open(spark, str(tmp_path)).read()) == [
        ("a", 5),
        ("b", 3),
    ]
    assert to_sorted_tuples(
        table.matching(rows(spark, ("a", 0), ("c", 0)), ["name"])
    ) == [("a", 5)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["name"])
    table.write(rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.write(
            rows(spark, ("a", 2)).withColumn(
                "amount", raise_error("stopped").cast("int")
            )
        )
    # Simulate a run that wrote its data files but stopped just before committing.
    rows(spark, ("a", 3)).write.parquet(str(tmp_path / "version=3"))
    table.write(rows(spark, ("b", 4)))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 4)]


def test_batch_write_is_idempotent_across_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(rows(spark, ("a", 1)), batch_id=0)
    table.write(rows(spark, ("a", 2)), batch_id=1)
    table.compact()
    assert to_sorted_tuples(table.write(rows(spark, ("a", 2)), batch_id=1)) == [
        ("a", 2)
    ]
    assert to_sorted_tuples(
        table.matching(rows(spark, ("a", 0)), ["name"], before_batch=1)
    ) == [("a", 1)]
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]
    assert all("version=3" in file for file in table.read().inputFiles())


def test_table_auto_compacts_when_over_version_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("floortally.sinks.tables.MAX_LIVE_VERSIONS", 2)
    table = Table(spark, str(tmp_path), ["name"])
    for amount, name in enumerate("abab"):
        table.write(rows(spark, (name, amount)))
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 3)]
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 2


def test_only_partitions_over_version_limit_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("floortally.sinks.tables.MAX_LIVE_VERSIONS", 2)
    table = Table(spark, str(tmp_path), ["name"], block=substring("name", 1, 1))
    table.write(rows(spark, ("a1", 0), ("a2", 0), ("a3", 0), ("z", 0)), batch_id=0)
    table.write(rows(spark, ("a1", 1)), clear=rows(spark, ("a3", 0)), batch_id=1)
    for _ in range(2):
        assert to_sorted_tuples(
            table.matching(rows(spark, ("a1", 9)), ["name"], before_batch=2)
        ) == [("a1", 1)]
        assert to_sorted_tuples(table.write(rows(spark, ("a1", 2)), batch_id=2)) == [
            ("a1", 2)
        ]
    current_df = Table.open(spark, str(tmp_path)).read()
    assert to_sorted_tuples(current_df) == [("a1", 2), ("a2", 0), ("z", 0)]
    assert sorted(file.split("/")[-3:-1] for file in current_df.inputFiles()) == [
        ["version=1", "key_block=bz"],
        ["version=4", "key_block=ba"],
    ]


def test_latest_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for amount in range(6):
        Table(spark, str(tmp_path), ["name"]).write(rows(spark, ("a", amount)))
    assert to_sorted_tuples(Table.open(spark, str(tmp_path)).read()) == [("a", 5)]


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert (
        to_sorted_tuples(Table(spark, str(tmp_path), schema="name string").read()) == []
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
