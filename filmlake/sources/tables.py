"""Helpers for plain Parquet tables: reads with an explicit schema, and safe appends."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from filmlake.files import Location
from filmlake.operators.joins import anti_join_null_safe
from filmlake.schema import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory's existing and future Parquet files as a stream."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that ignores uncommitted output left by a killed job.

    Hadoop's committer commits every finished task under ``_temporary/<attempt id>``, and that id defaults to 0 for
    all jobs. A unique id prevents this job from committing a failed job's task output and creating duplicates.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, skipping the join if it has no files.

    The key must not be null.
    """
    return (
        df.join(existing_df, list(key), "left_anti").select(*df.columns)
        if existing_df.inputFiles()
        else df
    )


def append_new(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Create the table at ``path`` if it does not exist, and append the rows it does not already contain.

    Rows are matched on ``key_cols`` using null-safe equality.
    """
    Location(df.sparkSession, path).make_folder()
    existing_df = df.sparkSession.read.schema(df.schema).parquet(path)
    create_append_writer(
        anti_join_null_safe(df, existing_df, key_cols)
        if existing_df.inputFiles()
        else df
    ).parquet(path)
