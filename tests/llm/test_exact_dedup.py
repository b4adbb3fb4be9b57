import random
import re
from itertools import product

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm.exact_dedup import (
    DedupConfig,
    drop_exact_duplicates,
    mark_duplicates,
    single_spaced,
)
from filmlake.llm.polynomial import PolynomialHash
from filmlake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, sort_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    ids_by_text: dict[str, list] = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(plain(text), []).append(doc_id)
    groups = [
        (ids, min(set(ids) - {None}, default=None)) for ids in ids_by_text.values()
    ]
    return sort_rows(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups
        for doc_id in ids
    )


def test_fingerprint_matches_polynomial_over_all_bytes():
    hasher = PolynomialHash()
    for content in (b"", b"\xff" * 40_000, random.Random(0).randbytes(33_000)):
        expected = 0
        for byte in reversed(content):
            expected = (expected * hasher.base + byte) % hasher.modulus
        assert hasher.fingerprint(content) == expected


@settings(database=None, deadline=None)
@given(st.binary(), st.binary())
def test_combined_chunk_fingerprints_match_full_fingerprint(head, tail):
    hasher = PolynomialHash()
    combined = hasher.fingerprint(head) + hasher.shifted(
        hasher.fingerprint(tail), len(head)
    )
    assert combined % hasher.modulus == hasher.fingerprint(head + tail)


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = ["".join(chars) for chars in product("a \t\n\x0b\x0c\r\x1c\x85 ", repeat=3)]
    normalised_df = documents(spark, enumerate(texts)).select(
        "doc_id", single_spaced("text")
    )
    assert collect_sorted_rows(normalised_df) == list(enumerate(map(plain, texts)))


@pytest.mark.parametrize("chunk_bytes", [3, 1000])
def test_hash_collisions_are_resolved_by_comparing_chunks(shuffling_spark, chunk_bytes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "é", " ", "\n "], k=rng.randrange(7)))
        for _ in range(900)
    ]
    rows = [*enumerate(texts), *enumerate(texts[:40]), *enumerate(texts[40:80])]
    config = DedupConfig(
        chunk_bytes=chunk_bytes, polynomial=PolynomialHash(base=2, modulus=3)
    )
    marked_df = mark_duplicates(documents(shuffling_spark, rows), config)
    assert sort_rows(marked_df.select(*DEDUP_COLUMNS).collect()) == expected_dedup_rows(
        rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, no_docs):
    long_text = EDGE_CASE_TEXTS[12]
    variants = [
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text + " ",
        long_text[:-1] + "#",
        "two" + " " * 70_000 + "WORDS",
        " ",
        "\0",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants, 100),
        (12, long_text),
        (None, "One"),
        (None, "no id at all"),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS verdict", "'own' AS kept")
    marked_df = mark_duplicates(docs)
    assert marked_df.columns == [*docs.columns, "keep_id", "group_size"]
    assert sort_rows(marked_df.select(*DEDUP_COLUMNS).collect()) == expected_dedup_rows(
        rows
    )
    expected = [
        (doc_id, "own") for doc_id, *_, is_kept in expected_dedup_rows(rows) if is_kept
    ]
    assert sort_rows(
        drop_exact_duplicates(docs).select("doc_id", "kept").collect()
    ) == sort_rows(expected)
    assert mark_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert not all(is_kept for *_, is_kept, _ in expected)
    assert_same_rows(collect_sorted_rows(exact_duplicates(spark, sample_dir)), expected)
