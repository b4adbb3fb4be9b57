import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pytest

from filmlake.llm.language import train_language_identifier
from filmlake.llm.language_families import MAX_BRANCHING_FACTOR, build_family_tree
from filmlake.llm.queries import document_languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, assign_fold, generate_text

# Synthetic languages labeled with real codes. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "en er st ke og af øj",
    "no": "en er st ke og av øy",
    "sv": "en er st ka och av öj",
    "es": "la de ra mos ción ñe",
    "pt": "la de ra mos ção nhe",
    "xx": "ши жу ка ро",
}


def make_labeled_documents(docs_per_language: int, seed: int) -> list[tuple]:
    codes = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, generate_text(seed + doc_id, 25, SYLLABLES[code]), code)
        for doc_id, code in enumerate(codes)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (1000, None, "da"),
        (1001, "", "es"),
        (1002, "no label", None),
        (None, "no id", "sv"),
    ]
    return train_language_identifier(
        documents(spark, make_labeled_documents(80, 0) * 2 + invalid_rows),
        per_language=60,
    )


def test_distinguishes_languages_within_a_family(spark, identifier):
    assert identifier.languages == {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    assert [len(classifiers) for classifiers in identifier.machines.values()] == [
        3,
        3,
        1,
        0,
    ]
    for row in identifier.identify(
        documents(spark, make_labeled_documents(30, 9000))
    ).collect():
        assert (
            row.lang_pred == row.lang
            and row.lang in identifier.languages[row.family]
            and 0.5 < row.score <= 1
        )


def reference_prediction(identifier, text: str) -> tuple[str, float]:
    counts = Counter()
    for word in re.findall(r"\w+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        for prev_char, char, next_char in zip(
            code_points, code_points[1:], code_points[2:]
        ):
            bigram_hash = (prev_char * 0x9E3779B1 + char * 0x85EBCA77) % 2**32
            counts[
                ((bigram_hash ^ bigram_hash >> 15) + next_char) * 0xC2B2AE3D % 2**32
                >> 32 - identifier.bits
            ] += 1
    node, score = identifier.tree, 1.0
    while node.members:
        margins = {child: [math.inf] for child in node.members}
        for weights, (left, right) in zip(
            identifier.machines[node], combinations(node.members, 2)
        ):
            margin = sum(
                float(weights[feature]) * math.sqrt(n / counts.total())
                for feature, n in counts.items()
            )
            margins[left].append(margin)
            margins[right].append(-margin)
        node = max(
            margins,
            key=lambda child: (
                sum(value > 0 for value in margins[child]),
                min(margins[child]),
            ),
        )
        score /= 1 + math.exp(-4 * min(margins[node]))
    return node.name, score


def test_predictions_match_reference_trigram_classifier(spark, identifier):
    mixed_texts = [
        generate_text(seed, 1 + seed, " ".join(SYLLABLES.values())).title()
        for seed in range(60)
    ]
    for row in identifier.identify(documents(spark, enumerate(mixed_texts))).collect():
        assert (
            row.lang_pred,
            pytest.approx(row.score, abs=1e-5),
        ) == reference_prediction(identifier, row.text)


def test_ties_are_broken_alphabetically(spark, identifier):
    zero_weight_model = replace(
        identifier,
        machines={node: 0 * weights for node, weights in identifier.machines.items()},
    )
    assert collect_sorted_rows(
        zero_weight_model.identify(documents(spark, [(1, "ши")])), "lang_pred", "score"
    ) == [("da", 0.25)]


def test_clusters_200_unknown_languages_by_spelling(spark):
    rng, syllables, syllables_by_lang = (
        random.Random(0),
        list(map("".join, product("bdfgklmnprstvz", "aeiouy", "lmnrs"))),
        {},
    )
    for family in range(40):
        shared = rng.sample(syllables, 6)
        syllables_by_lang |= {
            f"q{member}-{family}": " ".join(shared + rng.sample(syllables, 3))
            for member in range(5)
        }
    rows = [
        (doc_id, generate_text(doc_id, 40, syllables_by_lang[code]), code)
        for doc_id, code in enumerate(list(syllables_by_lang) * 8)
    ]
    model = train_language_identifier(documents(spark, rows[200:]), max_examples=1200)
    assert sum(map(len, model.machines.values())) < 6 * len(syllables_by_lang)
    predictions = collect_sorted_rows(
        model.identify(documents(spark, rows[:200])), "lang", "lang_pred", "family"
    )
    assert sum(lang == predicted for lang, predicted, _ in predictions) >= 196
    assert len({(lang.split("-")[1], family) for lang, _, family in predictions}) < 60


def test_tree_branching_is_bounded_for_identical_language_profiles():
    tree = build_family_tree(map(str, range(3000)), {}, lambda language: np.zeros(4))
    assert sorted(tree.languages()) == sorted(map(str, range(3000)))
    assert max(len(node.members) for node in tree.choices()) <= MAX_BRANCHING_FACTOR


def test_handles_edge_case_rows_and_empty_input(identifier, odd_docs, no_docs):
    predictions = identifier.identify(odd_docs).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred not in SYLLABLES
    } == {0: 0, 1: 0, 2: 0, 10: 0}
    assert {row.lang_pred for row in predictions} - set(SYLLABLES) == {"und"}
    assert identifier.identify(no_docs).isEmpty()


def test_keep_filters_by_confidence_and_language(spark, identifier):
    docs = documents(
        spark,
        [
            *make_labeled_documents(1, 9000),
            (7, None),
            (8, "12 34"),
            (9, "ελληνικά γράμματα"),
        ],
    )
    assert collect_sorted_rows(identifier.keep(docs)) == collect_sorted_rows(
        docs.filter("doc_id < 6")
    )
    assert collect_sorted_rows(identifier.keep(docs, ["no", "pt"]), "lang") == [
        ("no",),
        ("pt",),
    ]


def test_handles_single_language_and_empty_training_sets(spark, no_docs):
    docs = documents(spark, [(1, "some text", "en"), (2, "?", "en")])
    assert collect_sorted_rows(
        train_language_identifier(docs).identify(docs), "lang_pred", "score"
    ) == [("en", 1), ("und", 0)]
    untrained_model = train_language_identifier(no_docs)
    assert collect_sorted_rows(
        untrained_model.identify(docs), "lang_pred", "score"
    ) == [("und", 0), ("und", 0)]
    assert collect_sorted_rows(untrained_model.keep(docs), "doc_id") == [(1,)]


def test_query_is_accurate_on_held_out_data(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
