"""Foreign keys between streams: a child row is buffered in keyed state until its parent arrives."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.types import ArrayType, StructField, StructType

from filmlake.files import Location
from filmlake.operators.frames import create_literal_df, union_all
from filmlake.streaming.base import first_sightings


def buffer_until_parent_arrives(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Emit each child row once, as soon as its ``key`` has appeared in ``parent_df``, with no limit on lateness.

    New children and new parents are both matched by key lookups in the state store, so the cost of a micro-batch does
    not grow with history. Each task first packs its rows by key. A packed group is a single state entry, so even a
    hot key adds only a few entries per task.
    """
    matched_df = _pack_by_key(child_df, key).join(
        first_sightings(parent_df.select(key)), key
    )
    return _unpack_rows(matched_df).select(*child_df.columns)


def read_checkpointed_rows(
    spark: SparkSession, checkpoint_path: str, ddl: str
) -> DataFrame:
    """Read all child rows passed to :func:`buffer_until_parent_arrives`, emitted or not, from a job's checkpoint."""
    empty_df = create_literal_df(spark, [], ddl)
    if not Location(spark, f"{checkpoint_path}/commits").names():
        return empty_df
    join_operators = (
        spark.read.format("state-metadata")
        .load(checkpoint_path)
        .filter("operatorName = 'symmetricHashJoin'")
    )
    state_dfs = [
        spark.read.format("statestore")
        .options(operatorId=operator_id, joinSide="left")
        .load(checkpoint_path)
        .select("value.*")
        for operator_id, in join_operators.select("operatorId").distinct().collect()
    ]
    return union_all([empty_df, *map(_unpack_rows, state_dfs)]).select(
        *empty_df.columns
    )


def _pack_by_key(df: DataFrame, key: str) -> DataFrame:
    """Group each Arrow batch by key and collect every other column into an array, without a shuffle."""
    value_fields = [field for field in df.schema if field.name != key]
    value_columns = [field.name for field in value_fields]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([(name, "list") for name in value_columns])
            )
            yield from pa.table(
                {
                    key: grouped[key],
                    **{name: grouped[f"{name}_list"] for name in value_columns},
                }
            ).to_batches()

    array_fields = (
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    )
    return df.mapInArrow(pack_batches, StructType([df.schema[key], *array_fields]))


def _unpack_rows(bundles: DataFrame) -> DataFrame:
    array_columns = [
        field.name for field in bundles.schema if isinstance(field.dataType, ArrayType)
    ]
    return bundles.select(
        *bundles.drop(*array_columns).columns, inline(arrays_zip(*array_columns))
    )
