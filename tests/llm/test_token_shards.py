import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmlake.llm import token_encoder
from filmlake.llm.queries import token_shard_checksums
from filmlake.llm.tasks import resolve_vocabulary_path
from filmlake.llm.token_shards import write_shards
from filmlake.llm.wavelet import Shard, WaveletMatrix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text

WORD_BPE_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"JaSΣİ7.,' \n\x1c\xa0̌́",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(WORD_BPE_FILE))


def expected_documents(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, ids)`` rows by encoding each full text with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_BPE_FILE))
    start = 0
    result = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        result.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return result


@settings(database=None, deadline=None, max_examples=40)
@given(
    size=st.sampled_from([1, 2, 63, 64, 511, 512, 513, 3000]),
    n_symbols=st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    seed=st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_source_array(size, n_symbols, seed):
    ids = np.random.default_rng(seed).integers(0, n_symbols, size)
    matrix = Shard.from_bytes(
        Shard(np.array([7]), np.array([size]), WaveletMatrix.build(ids)).to_bytes(0)
    ).matrix
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in (ids[0], ids[-1], n_symbols):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, size // 3, size - 1)
            == (ids[size // 3 : size - 1] == token).sum()
        )


def test_rejects_corrupted_shard():
    content = bytearray(
        Shard(
            np.array([1]), np.array([900]), WaveletMatrix.build(np.arange(900))
        ).to_bytes(0)
    )
    # Flip one bit to simulate corruption.
    content[-2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(token_encoder, "_REMEMBERED_WORDS", 16)
    encoder = token_encoder.TokenEncoder(resolve_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    for text in EDGE_CASE_TEXTS[:12] * 2:
        ids, offsets = encoder.encode(pa.array(["before", text], pa.string()))
        assert (
            ids[offsets[1] : offsets[2]].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map("".join),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    ids, offsets = token_encoder.load_encoder(
        resolve_vocabulary_path(WORD_BPE_FILE)
    ).encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == word_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_round_trip_in_doc_id_order(shuffling_spark, tmp_path):
    shards = write_shards(
        documents(shuffling_spark, EDGE_CASE_ROWS),
        str(tmp_path / "tokens"),
        shard_tokens=20,
    )
    assert collect_sorted_rows(shards.documents()) == expected_documents(EDGE_CASE_ROWS)
    assert shards.manifest.filter("n_tokens > 20 AND n_docs > 1").isEmpty()
    assert (
        shards.manifest.count()
        == len(list((tmp_path / "tokens" / "shards").glob("part-*")))
        > 5
    )


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    shards = write_shards(no_docs, str(tmp_path / "tokens"))
    assert (
        shards.documents().isEmpty()
        and shards.manifest.isEmpty()
        and shards.occurrences([1]).isEmpty()
    )


def test_token_lookup_count_and_search_across_shards(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
    shards = write_shards(
        documents(spark, rows), str(tmp_path / "tokens"), shard_tokens=700
    )
    expected = expected_documents(rows)
    stream = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    doc_offsets = [
        (doc_id, offset) for doc_id, _, size, _ in expected for offset in range(size)
    ]
    query_tokens = sorted({1, stream[0], stream[-2], 60_000})

    valid_positions = [0, 701, len(stream) - 1]
    assert collect_sorted_rows(
        shards.tokens_at([-1, *valid_positions, len(stream)])
    ) == [(pos, stream[pos]) for pos in valid_positions]
    assert collect_sorted_rows(shards.count(query_tokens)) == [
        (token, stream.count(token)) for token in query_tokens
    ]
    assert collect_sorted_rows(shards.count(query_tokens, 500, 2500)) == [
        (token, stream[500:2500].count(token)) for token in query_tokens
    ]
    expected_occurrences = sorted(
        (token, pos, *doc_offsets[pos])
        for pos, token in enumerate(stream)
        if token in query_tokens
    )
    assert collect_sorted_rows(shards.occurrences(query_tokens)) == expected_occurrences


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, sample_rows
):
    expected = expected_documents(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )
    assert collect_sorted_rows(token_shard_checksums(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
