import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filmlake.llm.queries import simhash_duplicates
from filmlake.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_df_with_conflicts,
    sort_rows,
    find_connected_components,
)


def fingerprint(text: str | None) -> int:
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def classes_of(fingerprints: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "distance, tile_rows", [(3, 2048), (3, 24), (1, 2048), (5, 2048)]
)
def test_clusters_match_brute_force_for_sparse_and_skewed_buckets(
    shuffling_spark, distance, tile_rows
):
    rng = random.Random(distance)

    def flip_bits(value: int, n_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << position for position in rng.sample(positions, n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints += [
        flip_bits(value, distance + i % 2) for i, value in enumerate(fingerprints)
    ]
    # Add skew: a third of the rows share the low 32 fingerprint bits, and therefore their bucket keys.
    fingerprints += [
        flip_bits(fingerprints[2], rng.randint(0, 7), range(32, 64)) for _ in range(400)
    ]
    df = make_df_with_conflicts(
        shuffling_spark,
        enumerate(map(signed, fingerprints)),
        "doc_id long, fingerprint long",
    )
    actual = dict(
        cluster_fingerprints(df, distance, tile_rows)
        .select("doc_id", "component_id")
        .collect()
    )
    assert actual == classes_of(dict(enumerate(fingerprints)), distance)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    component_ids = {1: 0, 2: 0, 6: 5}
    expected = [
        (doc_id, signed(fingerprint(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(cluster_near_duplicates(odd_docs).collect()) == sort_rows(expected)
    assert drop_near_duplicates(no_docs).isEmpty()


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    docs = odd_docs.select(*reversed(odd_docs.columns))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -3,
        0,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in sample_rows("documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in classes_of(fingerprints).items()
    )
    assert collect_sorted_rows(simhash_duplicates(spark, sample_dir)) == expected
