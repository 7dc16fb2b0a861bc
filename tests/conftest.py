"""Shared Spark session and archive fixtures."""

import pytest

from floortally.session import build_session
from floortally.workspace import SHARED_FOLDER_SETTING
from tests import made_up
from tests.support import Results, get_sample_folder, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        # The tests run thousands of tiny tasks, which do not benefit from large memory pages or the C2 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*, 2]", settings)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark):
    """The smallest of the sample archives."""
    with Results(spark, get_sample_folder()) as results:
        yield results


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A small synthetic archive with a high rate of nearly every kind of data quality issue."""
    with Results(
        spark,
        write_archive(
            tmp_path_factory.mktemp("odd"), **made_up.make_dirty_tables(seed=1)
        ),
    ) as results:
        yield results


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """An archive whose tables have no rows."""
    with Results(spark, write_archive(tmp_path_factory.mktemp("empty"))) as results:
        yield results


@pytest.fixture(params=["sample", "odd"], scope="session")
def results(request):
    """Parametrize a test over both non-empty archives."""
    return request.getfixturevalue(request.param)
