import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm.features import NormalisedCodePoints
from filmlake.llm.tasks import slice_batches, sum_over_partitions, rebatch_by_group


@pytest.mark.parametrize("partitions", [3, 1500], ids=["one level", "two levels"])
def test_sums_vectors_across_all_partitions(spark, partitions):
    def compute_histogram(batches) -> np.ndarray:
        return sum(
            np.bincount(batch["id"].to_numpy() % 20_000, minlength=30_000)
            for batch in batches
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    total = sum_over_partitions(
        session.range(100_000, numPartitions=7), compute_histogram, 30_000
    )
    assert total.tolist() == [5] * 20_000 + [0] * 10_000


def test_slice_batches_limits_size_without_splitting_rows():
    texts = ["a" * 400, None, "b" * 300, "c" * 5000, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=1000)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_rebatch_merges_groups_spanning_batches():
    keys = pa.array([None, None, None, 1, 2, 2, 2, 2, 2, 3], pa.int64())
    batches = (
        pa.record_batch({"key": keys[start : start + 2]}) for start in range(0, 12, 2)
    )
    sizes = [
        size
        for _, offsets in rebatch_by_group(batches, "key")
        for size in np.diff(offsets)
    ]
    assert sizes == [3, 1, 5, 1]


def test_word_hashes_ignore_case_position_and_punctuation():
    hashes, offsets = NormalisedCodePoints(
        pa.array(["Été—walked", None, "“WALKING” été, 日本"])
    ).word_hashes(4)
    (
        (titlecase_hash, _),
        (walked_hash, walked_stem),
        (walking_hash, walking_stem),
        (lowercase_hash, _),
        *ideographs,
    ) = hashes.tolist()
    assert offsets.tolist() == [0, 2, 2, 6] and len(ideographs) == 2
    assert (
        titlecase_hash == lowercase_hash
        and walked_hash != walking_hash
        and walked_stem == walking_stem
    )
