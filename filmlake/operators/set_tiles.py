"""Comparing two bounded lists of sets with each other by a product of their incidence matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

_MEMBERS_PER_PRODUCT = 1024


def best_in_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """For each of a row's ``sets``, its ``k`` best ``rivals``: both names, and the number of members they share.

    Both lists hold structs of ``name`` and ``members``; ties go to the earlier rival. All sets of a row are known to
    have ``size`` further members in common, and overlaps below its ``threshold`` are left out.
    """

    # Nested functions travel to the executors by value, so those do not need this library.
    def overlaps(sets: pa.Array, rivals: pa.Array) -> np.ndarray:
        members = sets.flatten().unique()
        counts = np.zeros((len(sets), len(rivals)), np.float32)
        for start in range(0, len(members), _MEMBERS_PER_PRODUCT):
            some = members[start : start + _MEMBERS_PER_PRODUCT]
            counts += incidence(sets, some) @ incidence(rivals, some).T
        return counts

    def incidence(sets: pa.Array, members: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(sets), len(members) + 1), np.float32)
        places = pc.index_in(sets.flatten(), members).fill_null(-1)
        matrix[sets.value_parent_indices().to_numpy(), places.to_numpy()] = 1
        return matrix[:, :-1]

    def best(
        sets: pa.Array, rivals: pa.Array, size: int, threshold: int
    ) -> pa.RecordBatch:
        shared = size + overlaps(sets.field("members"), rivals.field("members")).astype(
            np.int32
        )
        ranks = np.arange(len(rivals), dtype=np.int32) - shared * len(rivals)
        last = min(k, len(rivals)) - 1
        rows, columns = np.nonzero(
            (ranks <= np.partition(ranks, last)[:, [last]]) & (shared >= threshold)
        )
        names = sets.field("name").take(rows), rivals.field("name").take(columns)
        return pa.record_batch(
            [*names, shared[rows, columns]], ["name", "rival", "shared"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(
                batch["sets"],
                batch["rivals"],
                batch["size"].to_pylist(),
                batch["threshold"].to_pylist(),
            )
            yield pa.concat_batches(
                [
                    best(sets.values, rivals.values, *bounds)
                    for sets, rivals, *bounds in rows
                ]
            )

    result = tiles.select(
        get("sets", 0)["name"], get("rivals", 0)["name"], "size"
    ).toDF("name", "rival", "shared")
    return tiles.select("sets", "rivals", "size", "threshold").mapInArrow(
        compare, result.schema.toNullable()
    )
