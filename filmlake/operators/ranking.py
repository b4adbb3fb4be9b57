"""Deduplication, top-k selection and row numbering without sending a whole table or group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from filmlake.operators.sizing import fits_broadcast
from filmlake.workspace import materialize

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Order, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row by ``order`` for each key, with any ``totals`` aggregated over all rows of that key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _one_per_key(rows, key, order, min_by, totals)


def last_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the last row by ``order`` for each key."""
    return _one_per_key(rows, key, order, max_by)


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    agg_func: Callable,
    totals: Sequence[Column] = (),
) -> DataFrame:
    values = struct(*(column for column in rows.columns if column not in key))
    deduplicated = rows.groupBy(*key).agg(
        agg_func(values, struct(*order)).alias("_row"), *totals
    )
    return deduplicated.select(*key, "_row.*", *deduplicated.columns[len(key) + 1 :])


def top_k(rows: DataFrame, order: Order, k: int, offset: int = 0) -> DataFrame:
    """Return the top ``k`` rows after skipping ``offset``, with their 1-based rank ``place`` as the first column.

    Each task keeps only its top ``offset + k`` rows, and only the global top rows among those are ranked.
    """
    top_rows = rows.orderBy(*order).limit(offset + k)
    ranked = top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
    return ranked.filter(col("place") > offset)


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Up to the window group limit threshold, Spark limits each group to ``k`` rows per task before the shuffle.
    Above it, a window would send each whole group to one task, so range partitioning is used instead.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
        return ranked.filter(col("place") <= k)
    ranked = number_rows(rows, order, within=group_cols)
    return ranked.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def number_rows(
    rows: DataFrame,
    order: Order,
    within: Sequence[str] = (),
    name: str = "place",
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, which must have no ties, restarting for each ``within`` group.

    The rows are sorted into range partitions of similar size, so a large group spans many tasks. Each task numbers
    its own rows, and a small table of cumulative counts converts those local positions into global ones.
    """
    sort_key = [*within, *order]
    partitioned = rows.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    # A run is the part of one group that falls into one partition. Range boundaries are nondeterministic
    # across evaluations, so the positions are materialized before they are aggregated.
    run_key = struct(spark_partition_id().alias("_range"), *within)
    indexed = materialize(
        partitioned.withColumns(
            {"_run": run_key, "_position": monotonically_increasing_id()}
        )
    )

    runs = indexed.groupBy("_run").agg(
        count("*").alias("size"), F.max("_position").alias("last")
    )
    window = Window.partitionBy(*(f"_run.{column}" for column in within)).orderBy(
        "_run._range"
    )
    offsets = runs.select(
        "_run", (F.sum("size").over(window) - col("last") + (start - 1)).alias("_shift")
    )
    # Without groups there is one offset per partition. With groups the count is unbounded, so check the size first.
    offsets = (
        broadcast(offsets)
        if not within or fits_broadcast(offsets)
        else materialize(offsets)
    )
    row_number = col("_position") + col("_shift")
    return indexed.join(offsets, "_run").select(*rows.columns, row_number.alias(name))


def page_index(rank: Column, page_size: int) -> Column:
    """Return the 0-based page index for a 1-based rank."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    return floor((rank - 1) / page_size)
