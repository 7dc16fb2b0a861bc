"""Test that intermediate results are written to shared storage accessible to every executor."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from floortally.workspace import checkpoint, get_shared_folder, run_concurrently, staged


def make_fake_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_uses_configured_shared_folder():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs://cluster/shared/"))
        == "hdfs://cluster/shared"
    )


def test_cluster_without_shared_folder_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_local_session_without_shared_folder_sets_checkpoint_dir():
    session = make_fake_session("local[2]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize("keep", [checkpoint, staged])
def test_materialized_data_is_written_to_shared_folder(spark, keep):
    shared_dir = urlparse(get_shared_folder(spark)).path
    materialized_df = keep(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files = materialized_df.inputFiles() or list(checkpoint_dir.glob("rdd-*/part-*"))
    assert materialized_df.count() == 3
    assert files
    assert all(shared_dir in str(file) for file in files)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
