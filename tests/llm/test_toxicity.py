"""The insults and group names in this file are synthetic nonsense words."""

from dataclasses import replace
from itertools import combinations, cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm.factorization import SHARED_SLOTS, FactorizationMachine
from filmlake.llm.labelled import sample_per_label
from filmlake.llm.queries import document_toxicity
from filmlake.llm.toxicity import ToxicityModel, count_terms, train_toxicity_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    make_df_with_conflicts,
    generate_text,
)

LABELS_DDL = "doc_id long, toxic int"

# Each word is equally frequent in toxic and clean texts, so only the pair predicts the label.
LABELED_WORD_PAIRS = [
    ("blarg", "zorbs", 1),
    ("blarg", "quells", 0),
    ("snerk", "zorbs", 0),
    ("snerk", "quells", 1),
]


def make_word_pair_dataset(spark, num_docs: int, seed: int, num_fillers: int) -> tuple:
    cases = list(enumerate(islice(cycle(LABELED_WORD_PAIRS), num_docs)))
    texts = [
        (doc_id, f"{insult} {generate_text(seed + doc_id, num_fillers)} {group}")
        for doc_id, (insult, group, _) in cases
    ]
    return documents(spark, texts), [(doc_id, case[2]) for doc_id, case in cases]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, generate_text(doc_id, 60) + " blargish" * (doc_id % 10 == 0))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (999, 1), (600, 0), (601, 0)]
    docs_df = documents(spark, [*texts, texts[0], (600, None), (601, "")])
    return train_toxicity_model(
        docs_df,
        make_df_with_conflicts(spark, labels + edge_case_labels, LABELS_DDL),
        per_class=200,
    )


@pytest.mark.parametrize("fillers", [20, 250, 1000])
def test_learns_term_interactions_that_linear_model_misses(spark, fillers):
    (train_df, train_labels), (test_df, test_labels) = make_word_pair_dataset(
        spark, 1200, 0, fillers
    ), make_word_pair_dataset(spark, 400, 5000, fillers)

    def compute_accuracy(rank: int) -> float:
        scored_df = train_toxicity_model(
            train_df, make_df_with_conflicts(spark, train_labels, LABELS_DDL), rank=rank
        ).score(test_df)
        return np.mean(
            [
                (score > 0.5) == test_labels[doc_id][1]
                for doc_id, score in collect_sorted_rows(scored_df, "doc_id", "score")
            ]
        )

    assert compute_accuracy(rank=4) > 0.95 and compute_accuracy(rank=0) < 0.62


@pytest.fixture(scope="module")
def random_machine() -> FactorizationMachine:
    terms = count_terms(pa.array([generate_text(0, 60)])).columns.tolist()
    machine = FactorizationMachine.constant(0, rank=3).admitting(
        dict.fromkeys(terms, 0)
    )
    return replace(
        machine,
        parameters=np.random.default_rng(0).normal(0, 0.1, len(machine.parameters)),
    )


def test_scores_match_explicit_pairwise_sum(spark, random_machine):
    bias, shared_weights, vocab_weights, factors = random_machine.parts(
        random_machine.parameters
    )
    slot_by_term = {
        term: slot for slot, term in enumerate(random_machine.own_terms.tolist())
    }
    docs_df = documents(
        spark, [(seed, generate_text(seed, 5 * seed)) for seed in range(12)]
    )
    for text, score in collect_sorted_rows(
        ToxicityModel(random_machine).score(docs_df), "text", "score"
    ):
        term_counts = dict(zip(*count_terms(pa.array([text]))[:2]))
        features = {
            slot_by_term[term]: 2 - 1 / count
            for term, count in term_counts.items()
            if term in slot_by_term
        }
        logit = bias[0] + sum(
            vocab_weights[slot] * value for slot, value in features.items()
        )
        logit += sum(
            shared_weights[term % SHARED_SLOTS] / 2 / len(term_counts) ** 0.5
            for term in term_counts
        )
        logit += sum(
            factors[:, i] @ factors[:, j] * features[i] * features[j]
            for i, j in combinations(features, 2)
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences(random_machine):
    examples = (
        count_terms(pa.array([generate_text(seed, 3 * seed) for seed in range(8)])),
        np.arange(8) % 2 == 0,
    )
    loss, *gradient = random_machine.loss_sums(*examples)[
        : 1 + len(random_machine.parameters)
    ]
    for step in np.random.default_rng(1).normal(0, 1e-7, (5, len(gradient))):
        perturbed = replace(random_machine, parameters=random_machine.parameters + step)
        assert perturbed.loss_sums(*examples)[0] - loss == pytest.approx(
            step @ gradient, rel=1e-3
        )


def test_model_size_is_fixed_and_single_example_terms_have_weights(model):
    assert len(model.machine.parameters) == len(
        FactorizationMachine.constant(0, rank=4).parameters
    )
    shared_weights = model.machine.parts(model.machine.parameters)[1]
    assert shared_weights[
        count_terms(pa.array([generate_text(0, 60)])).columns % SHARED_SLOTS
    ].all()


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    long_text = EDGE_CASE_TEXTS[12]
    docs_df = documents(
        spark,
        enumerate(
            [
                long_text,
                generate_text(7000, 40),
                f"{long_text} “BLARGISH”!",
                f"{generate_text(7001, 40)} blargiest",
            ]
        ),
    )
    assert collect_sorted_rows(model.keep_clean(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id < 2")
    )


def test_learns_rare_insult_alongside_frequent_insult(spark):
    suffixes = [" blargish"] * 150 + [" wozzleck"] * 4 + [""] * 300
    train_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + suffix)
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    labels_df = make_df_with_conflicts(
        spark,
        [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)],
        LABELS_DDL,
    )
    test_df = documents(
        spark,
        [
            (doc_id, generate_text(9000 + doc_id, 400) + " wozzleck" * (doc_id % 2))
            for doc_id in range(8)
        ],
    )
    assert collect_sorted_rows(
        train_toxicity_model(train_df, labels_df).keep_clean(test_df), "doc_id"
    ) == [(0,), (2,), (4,), (6,)]


def test_scores_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    scored_df = model.score(odd_docs)
    assert scored_df.columns == odd_docs.columns
    assert [0 <= score < 0.3 for score, in collect_sorted_rows(scored_df, "score")] == [
        True
    ] * len(EDGE_CASE_ROWS)
    assert model.score(no_docs).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(3, 0), (4, 0)], 0), ([(3, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, odd_docs, labels, score
):
    scored_df = train_toxicity_model(
        odd_docs, make_df_with_conflicts(spark, labels, LABELS_DDL)
    ).score(odd_docs)
    assert collect_sorted_rows(scored_df.select("score").distinct()) == [(score,)]


def test_training_on_texts_without_words_learns_only_class_prior(spark):
    docs_df = documents(spark, enumerate([None, "", "?", "!"]))
    scored_df = train_toxicity_model(
        docs_df, make_df_with_conflicts(spark, enumerate([1, 0, 0, 0]), LABELS_DDL)
    ).score(docs_df)
    assert [
        score for score, in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([0.25] * 4, abs=0.06)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 1000 = 0 AS rare"
    )
    sample_df, label_counts = sample_per_label(
        docs_df, docs_df.select("doc_id", "rare"), per_label=40
    )
    assert label_counts == {True: 5, False: 4995}
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        (False, 40),
        (True, 5),
    ]
    assert collect_sorted_rows(
        sample_per_label(docs_df, docs_df.repartition(7).select("doc_id", "rare"), 40)[
            0
        ]
    ) == collect_sorted_rows(sample_df)


def test_query_detects_held_out_toxic_texts(spark, sample_dir, sample_rows):
    label_by_id = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    scored_rows = document_toxicity(spark, sample_dir).collect()
    assert len(scored_rows) == len(sample_rows("documents"))
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    actual, predicted = np.array(
        [
            (label_by_id[r.doc_id], r.predicted)
            for r in scored_rows
            if r.held_out and r.doc_id in label_by_id
        ]
    ).T
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) > 0.7
