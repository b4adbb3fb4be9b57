from collections import Counter

import numpy as np
import pytest
import sentencepiece

from filmlake.llm.piece_lattice import load_pieces
from filmlake.llm.piece_sampling import DEFAULT_MODEL, decode_pieces, sample_pieces
from filmlake.llm.queries import sampled_pieces
from filmlake.llm.tasks import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df_with_conflicts,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path(DEFAULT_MODEL)
    )


def enumerate_segmentations(processor, text: str) -> list[tuple]:
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    )
    return [
        (head, *tail)
        for head, suffix in splits
        if head != processor.unk_id()
        for tail in enumerate_segmentations(processor, suffix)
    ]


def test_edge_case_rows_round_trip_with_decode_pieces_and_sentencepiece(
    odd_docs, no_docs, library
):
    decoded_rows = decode_pieces(sample_pieces(odd_docs, alpha=0.1)).collect()
    assert sort_rows((row.doc_id, row.text) for row in decoded_rows) == sort_rows(
        EDGE_CASE_ROWS
    )
    for row in decoded_rows:
        assert row.lossless and row.n_pieces == len(row.ids or [])
        assert (
            row.ids is None if row.text is None else library.decode(row.ids) == row.text
        )
    assert decode_pieces(sample_pieces(no_docs)).isEmpty()


@pytest.mark.parametrize("alpha", [0.0, 0.15])
def test_sampled_segmentations_follow_expected_distribution(spark, library, alpha):
    n_samples = 20_000
    paths = enumerate_segmentations(library, "▁then▁né")
    log_probabilities = load_pieces(
        resolve_vocabulary_path(DEFAULT_MODEL)
    ).log_probabilities
    weights = np.exp([alpha * log_probabilities[list(path)].sum() for path in paths])
    docs = spark.range(n_samples).selectExpr("id AS doc_id", "'then né' AS text")
    observed = Counter(
        tuple(row.ids) for row in sample_pieces(docs, alpha=alpha).collect()
    )
    expected = n_samples * weights / weights.sum()
    assert set(observed) <= set(paths)
    assert sum(
        (observed[path] - mean) ** 2 / mean for path, mean in zip(paths, expected)
    ) < 2 * len(paths)


def test_large_alpha_selects_most_likely_segmentation(spark, library):
    log_probabilities = load_pieces(
        resolve_vocabulary_path(DEFAULT_MODEL)
    ).log_probabilities
    best_path = max(
        enumerate_segmentations(library, "▁unlockable"),
        key=lambda path: log_probabilities[list(path)].sum(),
    )
    assert (
        tuple(
            sample_pieces(documents(spark, [(1, "unlockable")]), alpha=500).first().ids
        )
        == best_path
    )


def test_sampling_depends_only_on_seed_key_and_text(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 7, 80)) for doc_id in range(40)]
    )

    def sample_ids(df, seed: int = 0) -> dict:
        return {row.doc_id: row.ids for row in sample_pieces(df, seed=seed).collect()}

    baseline = sample_ids(docs)
    reseeded = sample_ids(docs, seed=1)
    assert sample_ids(docs.repartition(5)) == baseline
    assert sample_ids(docs.filter("doc_id = 9")) == {9: baseline[9]}
    assert baseline[0] != baseline[7] and all(
        reseeded[doc_id] != ids for doc_id, ids in baseline.items()
    )


def test_decoding_handles_sentencepiece_ids_and_invalid_ids(spark, library):
    text = "  Grüße,\n世界 🙂 "
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, [1, *library.encode(text), 2]),
        (2, [None, -1, 10**6, 0]),
        (3, [invalid_byte_id]),
        (4, []),
    ]
    decoded_df = decode_pieces(
        make_df_with_conflicts(spark, rows, "doc_id long, ids array<int>")
    ).orderBy("doc_id")
    assert [row.text for row in decoded_df.collect()] == [text, "�" * 4, "�", ""]


def test_query_is_lossless_on_sample_data(spark, sample_dir, sample_rows, library):
    decoded_texts = {
        row.doc_id: library.decode(row.ids)
        for row in sampled_pieces(spark, sample_dir).collect()
    }
    assert decoded_texts == {
        row["doc_id"]: row["text"] for row in sample_rows("documents")
    }
