"""Intermediate tables in the cluster's shared folder.

A result that is read more than once, or that feeds the next iteration of an algorithm, is written as
Parquet under ``spark.checkpoint.dir``. This truncates its lineage, lets it survive executor loss, and
lets Spark plan later joins from its actual size instead of an estimate.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filmlake.files import Location

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. In local mode, fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="filmlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_create_run_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _create_run_folder(spark: SparkSession, shared: str) -> str:
    """Create a folder for this run's temporary files and return its path."""
    folder = ManagedFolder(spark, f"{shared}/filmlake-{uuid.uuid4().hex}")
    folder.make_folder()
    folder.remove_at_exit()
    return folder.path


class ManagedFolder(Location):
    """A folder created and owned by the current run."""

    def fill(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        try:
            df.write.parquet(self.path, partitionBy=partition_by)
        except Exception:
            self.remove()
            raise
        return self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back. The files are kept until the application exits."""
    return ManagedFolder(df.sparkSession, new_temp_path(df.sparkSession, "table")).fill(
        df
    )


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def save(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Eagerly write ``df`` to the shared folder, optionally partitioned by a column, and read it back."""
        folder = ManagedFolder(self._spark, new_temp_path(self._spark, "scratch"))
        saved_df = folder.fill(df, partition_by)
        self._folders[saved_df] = folder
        return saved_df

    def replace(self, previous_df: DataFrame, df: DataFrame) -> DataFrame:
        """Save ``df`` as the next iteration's result, then delete the files backing ``previous_df``."""
        saved_df = self.save(df)
        self._folders.pop(previous_df).remove()
        return saved_df


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``action(*args)`` to a thread pool, and wait for all actions on exit.

    Concurrent Spark jobs keep the cluster busy while one of them finishes its last
    tasks. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    with background_jobs(spark) as submit:
        return [future.result() for future in list(map(submit, actions))]
