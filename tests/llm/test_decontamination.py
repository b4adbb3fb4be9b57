import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm.decontamination import (
    BenchmarkBlock,
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from filmlake.llm.latent_index import LatentIndex
from filmlake.llm.latent_space import Passages, fit_latent_space
from filmlake.llm.queries import benchmark_contamination
from filmlake.llm.word_matching import (
    PhraseMatcher,
    common_subsequence_length,
    has_common_ngram,
    compute_overlap_bounds,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_df_with_conflicts,
    sort_rows,
    generate_text,
)

ITEMS_DDL = "item_id long, text string, answer string"


def replace_words(text: str, replacements_per_five: int) -> str:
    offsets = (1, 3)[:replacements_per_five]
    return " ".join(
        f"other{position}" if position % 5 in offsets else word
        for position, word in enumerate(text.split())
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        previous_row, row = row, [0]
        for position, word in enumerate(words):
            row.append(
                previous_row[position] + 1
                if word == pattern_word
                else max(previous_row[position + 1], row[-1])
            )
    assert common_subsequence_length(pattern, words) == row[-1]


WORDS = st.lists(
    st.sampled_from([1, 2, 3, 1025, 2**63 + 2]), min_size=1, max_size=9
).map(np.uint64)


@settings(database=None, deadline=None)
@given(WORDS, WORDS)
def test_upper_bounds_never_underestimate_overlap(pattern, region):
    (lcs_bound,), (ngram_bound,) = compute_overlap_bounds(
        pattern[None], np.array([len(pattern)]), region[None]
    )
    assert lcs_bound >= common_subsequence_length(pattern.tolist(), region.tolist())
    assert not has_common_ngram(region, pattern, ngram_bound + 1)


@settings(database=None, deadline=None)
@given(*[st.lists(st.text("ab", max_size=7), max_size=5)] * 2)
def test_phrase_matcher_agrees_with_substring_search(items, texts):
    item_passages, doc_passages = (
        Passages(pa.array(map(" ".join, strings), pa.string()), 32, 32)
        for strings in (items, texts)
    )
    matches = PhraseMatcher(
        item_passages.words, item_passages.text_offsets, min_inside=3
    ).find(doc_passages.words, doc_passages.text_offsets)
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (t, i)
        for (t, text), (i, item) in pairs
        if item and (item == text or len(item) >= 3 and item in text)
    ]
    assert [match[:2] for match in matches] == expected


def test_index_has_high_recall_and_is_exact_with_cell_size_one():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 128))
    queries = np.vstack(
        [0.5 * vectors[:500] + 0.6 * rng.normal(size=(500, 128)), np.zeros((1, 128))]
    )
    dot_products = queries @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    is_close = (dot_products >= 0.3 * norms**2) & (
        dot_products >= 0.5 * norms * np.linalg.norm(queries, axis=1)[:, None]
    )

    def search_pairs(cell_size: int) -> set:
        return {
            pair
            for hits in LatentIndex(vectors, cell_size).search(queries, 0.5, 0.3)
            for pair in zip(*hits[:2])
        }

    assert search_pairs(12) <= search_pairs(1) == set(zip(*np.nonzero(is_close)))
    assert len(search_pairs(12)) >= 0.9 * is_close.sum() > 400


def test_large_benchmark_yields_few_candidates_with_high_recall(spark, sample_rows):
    rng = random.Random(0)
    tokenized_texts = [
        text.split()
        for text in dict.fromkeys(row["text"] for row in sample_rows("documents"))
    ]
    items = [
        words[start : start + 30]
        for words in tokenized_texts[100:]
        for start in range(0, len(words) - 30, 60)
    ][:3600]
    sampled_items = [" ".join(item) for item in rng.sample(items, 100)]
    injected_leaks = [
        [text, replace_words(text, 1), " ".join(text.split()[8:22]), ""][n % 4]
        for n, text in enumerate(sampled_items)
    ]
    docs = [
        " ".join([*words[:40], leak, *words[40:80]])
        for words, leak in zip(tokenized_texts, injected_leaks)
    ]
    benchmark_df = make_df_with_conflicts(
        spark, enumerate(map(" ".join, items)), ITEMS_DDL
    ).select("item_id", "text", "answer")
    space = fit_latent_space(
        [
            documents(spark, enumerate([*docs, *map(" ".join, tokenized_texts[:100])])),
            benchmark_df,
        ]
    )
    block = BenchmarkBlock(benchmark_df.toArrow(), space, LeakRules())
    doc_passages = Passages(pa.array(docs), 32, 16)

    # Brute-force baseline: check every passage pair, unless the whole document shares too few words to match.
    item_passages = Passages(pa.array(map(" ".join, items)), 32, 8)
    expected = set()
    for doc_id in range(len(docs)):
        cumulative_matches = np.append(
            0,
            np.cumsum(
                np.isin(
                    item_passages.words,
                    doc_passages.words_of(doc_id, 0, len(doc_passages.words)),
                )
            ),
        )
        sources = np.flatnonzero(
            cumulative_matches[item_passages.first + item_passages.size]
            - cumulative_matches[item_passages.first]
            >= np.minimum(13, 0.55 * item_passages.size)
        )
        pairs = product(np.flatnonzero(doc_passages.text == doc_id), sources)
        expected |= {
            (doc_id, item_passages.text[source])
            for passage, source in pairs
            if block.check(doc_passages, passage, source)
        }
    leaks = enumerate(block.leaks(pa.array(docs)).to_pylist())
    retrieved = {
        (doc_id, leak["item_id"])
        for doc_id, doc_leaks in leaks
        for leak in doc_leaks
        if leak["cosine"]
    }
    assert (
        len(items) == 3600
        and retrieved <= expected
        and len(retrieved) >= 0.9 * len(expected) > 60
    )
    assert len(list(block.candidates(doc_passages))) < 0.001 * len(doc_passages) * len(
        item_passages
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    thai = "แมวสีดำนอนอยู่บนหลังคาบ้านของใคร"
    rare_cjk = "".join(map(chr, range(0x20000, 0x20028)))
    items = ["Who wrote Middlemarch? George Eliot", thai, rare_cjk, "ｶﾀｶﾅ", "Yes"]
    contaminated_texts = [
        f"{generate_text(1, 50)} {items[0].upper()} {generate_text(2, 9)}",
        f"วันนี้{thai}กันแน่",
        f"𰀀{rare_cjk}𰀁",
        "ｱｶﾀｶﾅｱ",
    ]
    clean_texts = [
        "yes, George Eliot wrote Middlemarch",
        "Who wrote",
        "Middlemarch? George Eliot",
        rare_cjk[::-1],
    ]
    docs_df = documents(spark, enumerate(items + contaminated_texts + clean_texts))
    leaks = collect_sorted_rows(
        find_leaks(docs_df, make_df_with_conflicts(spark, enumerate(items), ITEMS_DDL)),
        "doc_id",
        "item_id",
        "overlap",
    )
    assert leaks == [(doc_id, doc_id % 5, 1) for doc_id in range(9)]


def test_distributed_svd_matches_dense_svd_subspace(spark):
    texts = [
        f"{generate_text(i % 5, 28)} {generate_text(100 + i, 3)}" for i in range(300)
    ]
    space = fit_latent_space(
        [documents(spark, enumerate(texts))], rank=5, columns=512, passes=2
    )
    passages = Passages(pa.array(texts), 32, 32)
    matrix = np.zeros((300, 512))
    weights = space.weights(passages)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    np.add.at(matrix, (np.arange(300)[:, None], passages.terms % 512), weights)
    exact_basis = np.linalg.svd(matrix, full_matrices=False)[2][:5]
    assert np.linalg.svd(exact_basis @ space.basis, compute_uv=False).min() > 0.999


@pytest.mark.parametrize("block_bytes", [1 << 20, 6_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    items = [
        (
            item_id,
            generate_text(item_id, 15 + item_id),
            f"result number {item_id} stands",
        )
        for item_id in range(50)
    ]
    variants = {
        "copied": (True, lambda text, answer: text),
        "restyled": (True, lambda text, answer: text.upper().replace(" ", ",\n")),
        "reworded": (True, lambda text, answer: replace_words(text, 1)),
        "loose, answered": (
            True,
            lambda text, answer: f"{replace_words(text, 2)} {answer}",
        ),
        "quoted at length": (True, lambda text, answer: " ".join(text.split()[:15])),
        "loose": (False, lambda text, answer: replace_words(text, 2)),
        "backwards": (False, lambda text, answer: " ".join(text.split()[::-1])),
        "quoted briefly": (
            False,
            lambda text, answer: " ".join([*text.split()[:5], answer]),
        ),
    }
    cases = [(kind, item) for kind in variants for item in items]
    prefix_lengths = random.Random(0).choices(range(200), k=len(cases))
    texts = [
        f"{generate_text(1000 + doc_id, prefix_lengths[doc_id])} {variants[kind][1](*item[1:])} {generate_text(2000 + doc_id, 60)}"
        for doc_id, (kind, item) in enumerate(cases)
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_df_with_conflicts(spark, items, ITEMS_DDL)
    detected = set(
        collect_sorted_rows(
            find_leaks(docs_df, benchmark_df, LeakRules(block_bytes=block_bytes)),
            "doc_id",
            "item_id",
        )
    )
    injected = {
        kind: {(i, item[0]) for i, (k, item) in enumerate(cases) if k == kind}
        for kind in variants
    }

    assert detected <= set().union(
        *(injected[kind] for kind, (is_leak, _) in variants.items() if is_leak)
    )
    assert injected["copied"] | injected["restyled"] | injected["reworded"] <= detected
    assert (
        len(injected["loose, answered"] & detected) >= 45
        and len(injected["quoted at length"] & detected) >= 45
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_df, LeakRules(block_bytes=block_bytes)
    )
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == set(range(len(cases))) - {
        doc_id for doc_id, _ in detected
    }


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    long_text_suffix = " ".join(EDGE_CASE_TEXTS[12].split()[-20:])
    items = [
        (1, long_text_suffix),
        (1, long_text_suffix),
        (2, None),
        (3, ""),
        (4, "One"),
        (5, EDGE_CASE_TEXTS[5]),
        (None, generate_text(7, 20)),
    ]
    flagged_df = flag_contaminated(
        odd_docs, make_df_with_conflicts(spark, items, "item_id long, text string")
    )
    leaks = {12: [1], 3: [4], 5: [5], 6: [5]}
    expected = [
        (doc_id, doc_id in leaks, leaks.get(doc_id, []), float(doc_id in leaks))
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(flagged_df.collect()) == sort_rows(expected)


def test_handles_empty_tables(spark, no_docs):
    assert flag_contaminated(
        no_docs, make_df_with_conflicts(spark, [], ITEMS_DDL)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 50)), (2, None)]),
            make_df_with_conflicts(spark, [], ITEMS_DDL),
        ).count()
        == 2
    )


def test_query_matches_substring_search_on_sample_documents(
    spark, sample_dir, sample_rows
):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = sorted(
        (row["item_id"], normalize(row["text"])) for row in sample_rows("benchmark")
    )
    texts = {row["doc_id"]: normalize(row["text"]) for row in sample_rows("documents")}
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
