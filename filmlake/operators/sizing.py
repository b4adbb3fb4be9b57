"""Broadcast and repartitioning decisions based on size estimates, without triggering a Spark job."""

from pyspark.sql import DataFrame

_MIN_BYTES_PER_CORE = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and tends to overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` to parallelize expensive per-row work.

    A large input already has a split for every core, and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * _MIN_BYTES_PER_CORE
        else df
    )
