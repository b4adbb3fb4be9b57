"""Build a Spark session tuned for the library's jobs.

These settings only affect performance and memory use; results are the same on any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

DISK_STATE_SETTINGS = {
    # The streaming jobs keep state for every key seen, which outgrows the default on-heap state store.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition in stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and iterative jobs reuse more distinct plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    **DISK_STATE_SETTINGS,
    # Capturing a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("filmlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
