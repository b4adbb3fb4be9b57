import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm import language_model, recurrent
from filmlake.llm.arrays import sizes_to_offsets, approx_exp, row_sums, sigmoid
from filmlake.llm.language_model import ModelSettings, train_language_model
from filmlake.llm.queries import document_likelihoods
from filmlake.llm.recurrent import END, RADIX, SYMBOL_BITS, GRUNetwork
from filmlake.llm.vocabulary import SHARED_SYMBOLS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    assign_fold,
    generate_text,
)

SEQUENCE_WITH_DIGITS = [
    10 + (777 << SYMBOL_BITS),
    11 + (5 << SYMBOL_BITS),
    2,
    10 + (20_000 << SYMBOL_BITS),
    END,
]
SEQUENCES = [
    [3, 1, 4, 1, 5, END],
    [END],
    [9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, END],
    [2, 7, END],
    SEQUENCE_WITH_DIGITS,
]
LEAF_COUNTS = np.random.default_rng(1).integers(1, 9, (2, RADIX, RADIX))


@pytest.fixture
def network() -> GRUNetwork:
    """Return a small GRU network with random float64 weights."""
    gru = GRUNetwork(
        np.arange(12.0, 0, -1) ** 2, width=3, leaf_counts=LEAF_COUNTS, mark_rows=7
    )
    gru.parameters = np.random.default_rng(0).normal(0, 0.7, len(gru.parameters))
    return gru


def log_frequencies(tokens: np.ndarray) -> np.ndarray:
    """Return the log relative frequency of each token's digits given its symbol."""
    frequencies = LEAF_COUNTS.reshape(2, -1) / LEAF_COUNTS.sum(axis=(1, 2))[:, None]
    marks, symbols = np.divmod(tokens, 1 << SYMBOL_BITS)
    return np.log(
        np.where(symbols >= 10, frequencies[symbols % 2, marks % RADIX**2], 1)
    )


def compute_log_likelihoods(
    network: GRUNetwork, sequences: list[list[int]]
) -> np.ndarray:
    offsets = sizes_to_offsets(np.array([len(s) for s in sequences]))
    tokens = np.concatenate(sequences)
    return row_sums(
        network.log_chances(tokens, offsets).sum(axis=0) + log_frequencies(tokens),
        offsets,
    )


def reference_log_likelihood(
    network: GRUNetwork,
    tokens: list[int],
    leaf_counts: np.ndarray = LEAF_COUNTS,
    oov_positions=(),
) -> float:
    """Compute the log-likelihood token by token with a standard GRU, skipping digit prediction at ``oov_positions``."""
    weights = network.parts(network.parameters)
    total = 0.0
    state = np.zeros(len(weights["embeddings"]))
    first_shared = len(weights["symbols"]) - len(leaf_counts)
    classes = [range(*bounds) for bounds in pairwise(network._class_offsets)]
    for position, (prev_token, token) in enumerate(pairwise([END, *tokens])):
        mark, symbol = divmod(prev_token, 1 << SYMBOL_BITS)
        embedding = weights["embeddings"][:, symbol] + weights["marks"].take(
            mark, axis=1, mode="wrap"
        )
        input_proj = np.split(
            weights["entry"] @ embedding + weights["gate_bias"][:, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset, update = (
            sigmoid(input_proj[gate] + hidden_proj[gate]) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )

        (mark, symbol), output = divmod(token, 1 << SYMBOL_BITS), np.append(state, 1)
        members = next(members for members in classes if symbol in members)
        levels = [(weights["classes"] @ output, classes.index(members))]
        levels.append((weights["symbols"][members] @ output, members.index(symbol)))
        if symbol >= first_shared and position not in oov_positions:
            (high, low), counts = (
                divmod(mark % RADIX**2, RADIX),
                leaf_counts[symbol - first_shared] + 1e-30,
            )
            high_logits, low_logits = (weights["digits"] @ output).reshape(
                -1, 2, RADIX
            )[classes.index(members) - len(classes)]
            levels += [
                (high_logits + np.log(counts.sum(axis=1)), high),
                (low_logits + np.log(counts[high]), low),
            ]
        total += sum(
            logits[target] - np.logaddexp.reduce(logits) for logits, target in levels
        )
    return total


def expected_unigram_rows(train_texts: list, eval_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_ascii_words(text), None]
    )
    total, rows = counts.total() + len(counts) + 1, []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in [*split_ascii_words(text), None]]
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                math.fsum(math.log10((c + 1) / total) for c in token_counts),
            )
        )
    return rows


def test_log_likelihoods_match_reference_gru(network):
    assert compute_log_likelihoods(network, SEQUENCES) == pytest.approx(
        [reference_log_likelihood(network, s) for s in SEQUENCES]
    )


def test_approx_exp_relative_error_is_below_three_percent():
    values = np.linspace(-87, 88, 100_001, dtype=np.float32)
    assert np.abs(approx_exp(values.copy()) / np.exp(values) - 1).max() < 0.03


@pytest.mark.parametrize("output_scale", [1, 40])
def test_float32_gradients_are_close_to_float64(network, output_scale):
    network.parts(network.parameters)["symbols"] *= output_scale
    ((exact_loss, exact_gradient),) = network.gradients(
        np.concatenate(SEQUENCES), lanes=2, steps=100
    )
    network.parameters = network.parameters.astype(np.float32)
    ((approx_loss, approx_gradient),) = network.gradients(
        np.concatenate(SEQUENCES), lanes=2, steps=100
    )
    # Each token goes through at least two softmaxes, and each denominator can have up to 3% error.
    assert approx_loss == pytest.approx(
        exact_loss, abs=2 * 0.03 * sum(map(len, SEQUENCES))
    )
    assert np.linalg.norm(approx_gradient - exact_gradient) < 0.02 * np.linalg.norm(
        exact_gradient
    )


def test_scores_match_word_level_reference_model(spark):
    train_texts = [generate_text(seed, 60) for seed in range(200)]
    eval_texts = [None, *(generate_text(seed, 90) for seed in range(198, 203))]
    settings = ModelSettings(network_words=30, averagings=1, listed_words=500)
    model = train_language_model(documents(spark, enumerate(train_texts)), settings)

    def encode_words(words: list[str]) -> list[int]:
        return model.vocabulary.tokens(pa.array(words, pa.string()))[0].tolist()

    def get_leaf_index(token: int) -> tuple[int, int, int]:
        mark, symbol = divmod(token, 1 << SYMBOL_BITS)
        return symbol - 31, *divmod(mark % RADIX**2, RADIX)

    counts = Counter(" ".join(train_texts).split())
    leaf_counts = np.zeros((SHARED_SYMBOLS, RADIX, RADIX))
    for token, count in zip(encode_words(list(counts)), counts.values()):
        if token > 30:
            leaf_counts[get_leaf_index(token)] += count + 1
    for text, (_, score) in zip(
        eval_texts,
        collect_sorted_rows(
            model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
        ),
    ):
        words = split_ascii_words(text)
        oov_positions = {
            position for position, word in enumerate(words) if word not in counts
        }
        total = reference_log_likelihood(
            model.network, [*encode_words(words), END], leaf_counts, oov_positions
        )
        for word, leaf in (
            (word, get_leaf_index(token))
            for word, token in zip(words, encode_words(words))
            if token > 30
        ):
            oov_prob = 1 / (1 + leaf_counts[leaf[0]].sum())
            total += math.log(
                (1 - oov_prob) * (counts[word] + 1) / leaf_counts[leaf]
                if word in counts
                else oov_prob
            )
        assert score == pytest.approx(total / math.log(10), rel=1e-5)


def test_gradient_matches_finite_differences(network):
    ((loss, gradient),) = network.gradients(
        np.concatenate(SEQUENCES), lanes=3, steps=99
    )
    for i in range(len(gradient)):
        network.parameters[i] += 1e-6
        ((perturbed_loss, _),) = network.gradients(
            np.concatenate(SEQUENCES), lanes=3, steps=99
        )
        network.parameters[i] -= 1e-6
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(gradient[i], abs=1e-4)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    expected = [
        compute_log_likelihoods(network, [sequence])[0] for sequence in SEQUENCES
    ]
    monkeypatch.setattr(recurrent, "_SCORED_TOKENS_PER_WINDOW", 2)
    assert compute_log_likelihoods(network, SEQUENCES) == pytest.approx(expected)
    losses = [
        loss
        for loss, _ in network.gradients(np.concatenate(SEQUENCES), lanes=1, steps=4)
    ]
    assert log_frequencies(SEQUENCE_WITH_DIGITS).sum() - sum(losses) == pytest.approx(
        sum(expected)
    )


def test_hierarchical_softmax_probabilities_sum_to_one(network):
    def compute_probability(sequence: list[int]) -> float:
        ((loss, _),) = network.gradients(np.array(sequence), lanes=1, steps=9)
        return math.exp(log_frequencies(sequence).sum() - loss)

    tokens = [
        *range(10),
        *(
            symbol + (mark << SYMBOL_BITS)
            for symbol in (10, 11)
            for mark in range(RADIX**2)
        ),
    ]
    assert sum(compute_probability([4, 2, token]) for token in tokens) == pytest.approx(
        compute_probability([4, 2])
    )


def test_batch_by_length_limits_batch_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(language_model, "_SLICE_BYTES", 50_000)
    texts = [None, "", *["short " * 900] * 8, "long " * 2_000] * 12 + ["huge " * 20_000]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    parts = list(language_model._batch_by_length([batch[:30], batch[30:]]))
    assert pa.Table.from_batches(parts).sort_by("doc_id") == pa.table(batch)
    assert [
        len(part) for part in parts if "long " * 2_000 in part["text"].to_pylist()
    ] == [4, 4, 4]
    assert all(part.nbytes <= 50_000 or len(part) == 1 for part in parts)


def test_model_learns_long_range_dependencies(spark):
    texts = ["red and so on then apple", "blue and so on then sky"]
    model = train_language_model(documents(spark, enumerate(texts * 3000)))
    eval_texts = [*texts, "red and so on then sky", "blue and so on then apple"]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
        )
    ]
    assert min(scores[:2]) > -0.6 and max(scores[2:]) < -1.5


@pytest.mark.parametrize("network_words, listed_words", [(2048, 2048), (0, 1 << 18)])
def test_model_learns_order_of_equally_frequent_words_with_shared_prefix(
    spark, network_words, listed_words
):
    sentences = [
        [f"word{number:04}" for number in range(start, start + 10)]
        for start in range(0, 2100, 10)
    ]
    settings = ModelSettings(network_words=network_words, listed_words=listed_words)
    model = train_language_model(
        documents(spark, enumerate(map(" ".join, sentences * 100))), settings
    )
    eval_texts = [
        " ".join(words[::direction])
        for words in sentences[-4:]
        for direction in (1, -1)
    ]
    scores = np.array(
        collect_sorted_rows(
            model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
        )
    )[:, 1]
    assert (
        model.vocabulary.n_own == network_words
        and (scores[::2] > scores[1::2] + 5).all()
    )


def test_training_is_independent_of_partitioning(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").filter("doc_id < 150")
    settings = ModelSettings(averagings=2, shard_tokens=20_000)
    single_partition_params, multi_partition_params = (
        train_language_model(docs.repartition(n), settings).network.parameters
        for n in (1, 16)
    )
    assert np.abs(single_partition_params - multi_partition_params).max() < 1e-6


def test_edge_case_counts_are_exact_with_broadcast_or_joined_vocabulary(
    shuffling_spark,
):
    docs = documents(shuffling_spark, EDGE_CASE_ROWS)
    settings = ModelSettings(network_words=20, averagings=1)
    model = train_language_model(
        documents(shuffling_spark, EDGE_CASE_ROWS[::2]), settings
    )
    scored_rows = model.score(docs).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows],
        expected_unigram_rows(
            [text for _, text in EDGE_CASE_ROWS[::2]], EDGE_CASE_ROWS
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    join_model = replace(model, vocabulary=model.vocabulary.only_symbols())
    assert_same_rows(
        collect_sorted_rows(join_model.score(docs)), [tuple(row) for row in scored_rows]
    )


def test_handles_empty_input(spark, no_docs):
    model = train_language_model(no_docs, ModelSettings(averagings=1))
    (row,) = model.score(documents(spark, [(1, "never seen")])).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and row.score < 0
    assert model.score(no_docs).isEmpty()


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_data(
    spark, sample_dir, sample_rows
):
    doc_rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    train_texts = [text for doc_id, text in doc_rows if assign_fold(doc_id, 7) != 2]
    scored_rows = document_likelihoods(spark, sample_dir).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored_rows],
        expected_unigram_rows(train_texts, doc_rows),
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in scored_rows)
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )
