"""Utilities for running NumPy code in Spark tasks with bounded memory."""

import ctypes
import io
import os
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id

from filmlake.files import Location
from filmlake.llm.arrays import chunk_by_size
from filmlake.workspace import new_temp_path

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 19

_BYTES_PER_ROW = 64
_VALUES_PER_CHUNK = 1 << 13
_PARTITIONS_PER_BRANCH = 500
_ARCHIVE = "filmlake-workers.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of a tokenizer file, which must exist on every node.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of text or list elements."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in chunk_by_size(
            lengths.fill_null(0).to_numpy() + _BYTES_PER_ROW, max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, yielding ``(batch, group_offsets)``."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        is_group_start = np.arange(len(batch)) == 0
        for values in (batch[key] for key in keys):
            null_mismatch = pc.xor(values[1:].is_null(), values[:-1].is_null())
            is_group_start[1:] |= np.asarray(
                pc.coalesce(pc.not_equal(values[1:], values[:-1]), null_mismatch)
            )
        offsets = np.flatnonzero(is_group_start)
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
        pending = batch[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this library available on the executors."""
    _ship_library(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups that are bounded in size but expensive to process.

    The explicit repartition keeps the groups spread across all shuffle partitions.
    """
    _ship_library(df.sparkSession)
    return (
        df.repartition(get_shuffle_partitions(df), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a single-argument Arrow UDF that applies ``func`` to its input in slices.

    It is marked as non-deterministic only so that Spark never evaluates it twice for the same row.
    """
    _ship_library(spark)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": values})])
            ]
        )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(apply_in_slices, batches)
        release_memory()

    return arrow_udf(apply, return_type).asNondeterministic()


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` returns for each partition.

    The vectors are split into chunks, shuffled and summed incrementally, so only the total reaches the driver.
    Large clusters use a two-level tree aggregation so that no task has to sum a chunk from every partition.
    """

    def serialize_chunks(chunks: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for start, values in chunks:
            if values.any():
                yield pa.record_batch(
                    {
                        "start": [start],
                        "kind": [values.dtype.str],
                        "values": [values.tobytes()],
                    }
                )

    def compute_chunks(batches: Batches) -> Batches:
        vector = func(batches)
        yield from serialize_chunks(
            (start, vector[start:][:_VALUES_PER_CHUNK])
            for start in range(0, size, _VALUES_PER_CHUNK)
        )

    def sum_chunks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, dtype, values in zip(
                batch["start"].to_pylist(), batch["kind"].to_pylist(), batch["values"]
            ):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                ).astype(np.float64)
        yield from serialize_chunks(totals.items())

    schema = "start long, kind string, values binary"
    total = np.zeros(size)
    chunks_df = map_batches(df, compute_chunks, schema)
    n_branches = get_shuffle_partitions(df) // _PARTITIONS_PER_BRANCH
    if n_branches > 1:
        branch = spark_partition_id() % n_branches
        chunks_df = map_batches(
            chunks_df.withColumn("branch", branch).repartition("start", "branch"),
            sum_chunks,
            schema,
        )
    for start, dtype, values in map_batches(
        chunks_df.repartition("start"), sum_chunks, schema
    ).collect():
        total[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values, dtype)
    return total


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle Python workers, which would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    with _SHIP_LIBRARY_LOCK:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            archive = Location(spark, new_temp_path(spark, "library")) / _ARCHIVE
            archive.write_bytes(_build_library_archive())
            spark.sparkContext.addPyFile(archive.path)


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parent.parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
