"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions let the model learn that a word is abusive only when some group is also mentioned, which a
linear model cannot express. Training alternates two distributed steps: select the terms and pairs that explain the
residual errors and assign them dedicated slots, then fit all weights using gradients aggregated across tasks.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, pmod, struct

from filmlake.llm.arrays import sigmoid
from filmlake.llm.factorization import DEDICATED_SLOTS, FactorizationMachine
from filmlake.llm.features import NormalisedCodePoints, SparseRows
from filmlake.llm.labelled import sample_per_label
from filmlake.llm.optimizer import minimise
from filmlake.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_batches,
    sum_over_partitions,
)
from filmlake.llm.term_screening import (
    TRIAL_WEIGHTS,
    sum_pair_errors,
    select_informative_terms,
    compute_term_stats,
)
from filmlake.workspace import Scratch

THRESHOLD = 0.3

_TERM_BITS = 31
# Word prefixes are also terms, so that what is learned about a word generalises to its inflections.
_STEM_LENGTHS = (4, 6)
_BLOCK_BYTES = 1 << 20
_EXAMPLES_PER_TASK, _MAX_TASKS = 1500, 16
_MAX_PASSES = 6
_EVALUATIONS_PER_PASS = 20
_TOLERANCE = 0.01
_MAX_STEP = 2.0
# Candidates for pairs are the top terms by total absolute error and the top terms by individual gain.
_WATCHED_BY_STAKE, _WATCHED_BY_GAIN = 768, 256


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier backed by a factorization machine whose size is independent of the training data."""

    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` is toxic.

        Informative terms and their pairs contribute the same regardless of text length or the distance between them.
        Null or empty text scores the same as text with no such terms. Rows, including duplicates, are scored
        independently without a shuffle. Empty input returns no rows.
        """
        return docs.withColumn("score", self._chance(docs))

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._chance(docs) < threshold)

    def _chance(self, docs: DataFrame) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.machine.log_odds(count_terms(texts))))

        return make_arrow_udf(docs.sparkSession, predict_proba, "double")("text")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, rank: int = 4
) -> ToxicityModel:
    """Train on the full ``text`` of at most ``per_class`` toxic and ``per_class`` clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no matching document are ignored, and
    a document with both labels is an example of both classes. Scores are calibrated to the class prior of all labelled
    documents, not of the sample. With no toxic examples, all scores are 0. ``rank`` is the number of latent factors.
    """
    matched_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample, class_counts = sample_per_label(docs, matched_labels, per_class)
    if len(class_counts) < 2:
        return ToxicityModel(
            FactorizationMachine.constant(
                math.inf if True in class_counts else -math.inf, rank
            )
        )

    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.save(
            _pack_blocks(
                sample, sum(min(count, per_class) for count in class_counts.values())
            )
        )
        sample_odds = blocks.agg(
            (F.sum("toxic") + 0.5) / (F.sum("clean") + 0.5)
        ).first()[0]
        model = FactorizationMachine.constant(math.log(sample_odds), rank)
        for _ in range(_MAX_PASSES):
            expanded_model = model.admitting(_screen_terms(blocks, model, scratch))
            model = _fit_factorization_machine(blocks, expanded_model or model)
            if not expanded_model:
                break
    model.parameters[0] += math.log(
        class_counts[True] / class_counts[False] / sample_odds
    )
    return ToxicityModel(model)


def count_terms(texts: pa.Array) -> SparseRows:
    """Count the occurrences of each hashed word and stem in each text."""
    hashes, offsets = NormalisedCodePoints(texts).word_hashes(*_STEM_LENGTHS)
    # The XOR keeps a short word distinct from its own stems, so that every word has the same number of terms.
    terms = (hashes >> np.uint64(64 - _TERM_BITS)) ^ np.arange(
        hashes.shape[1], dtype=np.uint64
    )
    return SparseRows.counting(terms.ravel(), offsets * hashes.shape[1], _TERM_BITS)


def _pack_blocks(sample: DataFrame, n_examples: int) -> DataFrame:
    """Serialize the examples' term counts and labels into bounded-size blocks that are cheap to read repeatedly."""

    def serialize_blocks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _BLOCK_BYTES):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            block = pickle.dumps((count_terms(batch["text"]), labels))
            yield pa.record_batch(
                {"block": [block], "toxic": [labels.sum()], "clean": [(~labels).sum()]}
            )

    n_tasks = min(math.ceil(n_examples / _EXAMPLES_PER_TASK), _MAX_TASKS)
    partitioned = sample.repartitionById(
        n_tasks, pmod(F.hash("draw"), lit(n_tasks))
    ).sortWithinPartitions("draw", "label")
    return map_batches(
        partitioned, serialize_blocks, "block binary, toxic long, clean long"
    )


def _unpack_blocks(batches: Batches) -> Iterator[tuple[SparseRows, np.ndarray]]:
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def _screen_terms(
    blocks: DataFrame, model: FactorizationMachine, scratch: Scratch
) -> dict[int, float]:
    def compute_stats(batches: Batches) -> Batches:
        return (
            compute_term_stats(terms, labels, model.log_odds(terms))
            for terms, labels in _unpack_blocks(batches)
        )

    gain_cols = [f"gain{trial}" for trial in range(len(TRIAL_WEIGHTS))]
    by_term = map_batches(
        blocks,
        compute_stats,
        f"term int, stake float, {' float, '.join(gain_cols)} float",
    ).groupBy("term")
    trials = (
        struct(F.sum(col).alias("gain"), lit(w).alias("weight"))
        for col, w in zip(gain_cols, TRIAL_WEIGHTS)
    )
    term_stats = by_term.agg(
        F.sum("stake").alias("stake"), greatest(*trials).alias("best")
    )
    term_stats = scratch.save(term_stats.select("term", "stake", "best.*"))
    top_by_gain = (
        term_stats.orderBy(desc("gain"), "term").limit(DEDICATED_SLOTS).toArrow()
    )
    top_by_error = (
        term_stats.orderBy(desc("stake"), "term").limit(_WATCHED_BY_STAKE).toArrow()
    )
    candidates = np.union1d(
        top_by_error["term"], top_by_gain["term"][:_WATCHED_BY_GAIN]
    )
    return select_informative_terms(
        top_by_gain,
        term_stats.count(),
        candidates,
        _aggregate_pair_errors(blocks, model, candidates),
    )


def _aggregate_pair_errors(
    blocks: DataFrame, model: FactorizationMachine, candidates: np.ndarray
) -> np.ndarray:
    shape = 2, len(candidates), len(candidates)

    def sum_partition(batches: Batches) -> np.ndarray:
        errors = (
            sum_pair_errors(terms, labels, model.log_odds(terms), candidates)
            for terms, labels in _unpack_blocks(batches)
        )
        return sum(errors, np.zeros(shape, np.float32)).ravel()

    return sum_over_partitions(blocks, sum_partition, math.prod(shape)).reshape(shape)


def _aggregate_loss(blocks: DataFrame, model: FactorizationMachine) -> np.ndarray:
    """Aggregate ``model.loss_sums`` over all blocks.

    This runs often and the partial sums are small, so they are collected from a bounded number of tasks without a
    shuffle.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            (model.loss_sums(*block) for block in _unpack_blocks(batches)), np.zeros(1)
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    totals = map_batches(
        blocks.coalesce(_MAX_TASKS), sum_partition, "total binary"
    ).toArrow()["total"]
    return sum(np.frombuffer(total.as_buffer()) for total in totals)


def _fit_factorization_machine(
    blocks: DataFrame, model: FactorizationMachine
) -> FactorizationMachine:
    """Minimise the L2-regularised logistic loss. Each evaluation is one distributed pass over all blocks."""

    def evaluate_objective(parameters: np.ndarray) -> list:
        trial_model = replace(model, parameters=parameters)
        sums = _aggregate_loss(blocks, trial_model)
        return [
            data_term + penalty
            for data_term, penalty in zip(
                [sums[0], *sums[1:].reshape(2, -1)], trial_model.penalty()
            )
        ]

    best_parameters = minimise(
        evaluate_objective,
        model.parameters,
        _EVALUATIONS_PER_PASS,
        _TOLERANCE,
        _MAX_STEP,
    )
    return replace(model, parameters=best_parameters)
