"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single job or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Clean up unreferenced checkpoints so a long-running session doesn't fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster config or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ballots and pages compress about 20x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "64k",
    # The default batch size of 4,096 rows would hold about 500 MB of pages.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Alerts keep state for every page, so use RocksDB to keep that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over all other configuration."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("floortally").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in config and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
