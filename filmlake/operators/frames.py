"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a small DataFrame, such as parameters or totals, from literals so that Spark can estimate its size."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{ddl}>>"))
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator output
    cannot be inlined, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))
