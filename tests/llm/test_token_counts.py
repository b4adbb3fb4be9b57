import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from filmlake.llm.queries import section_token_counts
from filmlake.llm.tasks import resolve_vocabulary_path
from filmlake.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_tokens,
    infer_sections,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_df_with_conflicts,
)

SECTIONED_DOCS_DDL = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes token spans using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def allocate_tokens(
    text: str, sections: list[tuple], spans: list[tuple], rule: str
) -> Counter:
    section_by_char = [-1] * len(text)
    counts = Counter()
    for start, section_index, end in sorted(
        ((max(s, 0), i, e) for i, (_, s, e) in enumerate(sections)), reverse=True
    ):
        for char_index in range(start, min(end, len(text))):
            section_by_char[char_index] = section_index
    for start, end in spans:
        boundaries = [
            start,
            *(
                pos
                for pos in range(start + 1, end)
                if section_by_char[pos] != section_by_char[pos - 1]
            ),
            end,
        ]
        runs = [
            (section_by_char[run_start], run_end - run_start)
            for run_start, run_end in zip(boundaries, boundaries[1:])
        ]
        if rule == "proportional":
            for section, size in runs:
                counts[section] += size / (end - start)
        else:
            counts[
                (runs[0] if rule == "first" else max(runs, key=lambda run: run[1]))[0]
            ] += 1
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_sections_with_overlaps_and_gaps_match_character_level_reference(
    spark, spans_of, rule
):
    rng, rows = random.Random(1), []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS[1:11] * 8):
        starts = [rng.randint(-3, len(text) + 3) for _ in range(rng.randint(0, 6))]
        rows.append(
            (
                doc_id,
                text,
                [("part", start, start + rng.randint(-1, 14)) for start in starts],
            )
        )
    actual = (
        count_tokens(
            make_df_with_conflicts(spark, rows, SECTIONED_DOCS_DDL), "sections", rule
        )
        .filter("n_tokens > 0")
        .collect()
    )
    expected = {
        (doc_id, section): n_tokens
        for doc_id, text, sections in rows
        for section, n_tokens in allocate_tokens(
            text, sections, spans_of(text), rule
        ).items()
    }
    assert {(row.doc_id, row.section): row.n_tokens for row in actual} == pytest.approx(
        expected
    )


def test_token_spanning_two_fields_is_counted_once(spark):
    docs = make_df_with_conflicts(
        spark,
        [(1, "he", "llo world", None)],
        "doc_id long, title string, body string, note string",
    )
    for rule, title_tokens, body_tokens in (
        ("first", 1, 1),
        ("majority", 0, 2),
        ("proportional", 0.4, 1.6),
    ):
        counts_df = count_field_tokens(
            docs, ["title", "body", "note"], separator="", rule=rule
        )
        expected = [
            ("body", body_tokens, 1, 2),
            ("note", 0, 0, 2),
            ("title", title_tokens, 1, 2),
        ]
        assert (
            collect_sorted_rows(
                counts_df, "name", "n_tokens", "crossing_tokens", "doc_tokens"
            )
            == expected
        )


def test_null_sections_and_bounds_leave_tokens_unassigned(spark):
    rows = [
        (1, "two words", None),
        (2, None, []),
        (3, "two words", [None, ("open", 0, None)]),
    ]
    counts_df = count_tokens(
        make_df_with_conflicts(spark, rows, SECTIONED_DOCS_DDL), "sections"
    )
    expected = [(1, -1, 2), (2, -1, 0), (3, -1, 2), (3, 0, 0), (3, 1, 0)]
    assert collect_sorted_rows(counts_df, "doc_id", "section", "n_tokens") == expected


def test_section_counts_sum_to_document_totals_for_edge_case_rows(
    odd_docs, no_docs, spans_of
):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(spans_of(text))
    assert (
        dict(
            count_tokens(odd_docs, infer_sections(col("text")))
            .groupBy("doc_id")
            .sum("n_tokens")
            .collect()
        )
        == expected
    )
    assert count_tokens(no_docs, infer_sections(col("text"))).isEmpty()


def test_counts_tokens_in_very_long_run_of_spaces(spark):
    docs = documents(spark, [(1, " " * 1_200_000 + "a")])
    assert (
        count_tokens(docs, infer_sections(col("text"))).first().doc_tokens == 1_200_000
    )


def test_long_newline_runs_match_reference_tokenizer(spark, spans_of):
    texts = [f"a {chr(10) * size}b" for size in (997, 998, 999, 1000, 1998, 500_003)]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), infer_sections(col("text"))
    ).select("doc_id", "doc_tokens")
    assert dict(counts_df.collect()) == {
        doc_id: len(spans_of(text)) for doc_id, text in enumerate(texts)
    }


def test_query_totals_match_reference_tokenizer_on_sample_data(
    spark, sample_dir, sample_rows, spans_of
):
    totals = dict(
        section_token_counts(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
        .collect()
    )
    assert totals == {
        row["doc_id"]: len(spans_of(row["text"])) for row in sample_rows("documents")
    }
