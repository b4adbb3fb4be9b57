"""Document scoring with a GRU language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and each document gets one end token. The network takes and
predicts every word based on its full spelling (see :mod:`filmlake.llm.vocabulary`). Each rare-word class also reserves
an out-of-vocabulary (OOV) entry, so the probabilities of all words sum to 1.

Training runs for one epoch. Documents are hashed into rounds, each twice the size of the previous one, and each round
is split into fixed-size shards. The shards of a round train replicas of the same network, which are then averaged.
The model is therefore independent of both the file layout and the number of tasks.
"""

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from filmlake.llm.arrays import row_sums, run_offsets
from filmlake.llm.features import binary_array, flatten_bytes, list_array
from filmlake.llm.optimizer import Adam
from filmlake.llm.recurrent import END, GRUNetwork
from filmlake.llm.tasks import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    slice_batches,
    sum_over_partitions,
)
from filmlake.llm.vocabulary import Vocabulary, count_words, words_of
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch, materialize

_SLICE_BYTES = 12 << 20
_LONG_TEXT_BYTES = 8 << 10
# Avoid a power of two, which would map all rows of an array to the same cache lines.
_MAX_LANES = 1008
_MIN_UPDATES = 48


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a network with ``width`` hidden units and ``mark_rows`` hashed whole-word embeddings.

    The ``network_words`` most frequent words use two levels of the hierarchical softmax, and all others use four.
    Backpropagation is truncated to ``truncation`` tokens. Training runs at least ``averagings`` rounds, plus one each
    time a large corpus doubles in size. Counts for up to ``listed_words`` words are broadcast and the rest are joined;
    this threshold does not affect scores.
    """

    width: int = 16
    network_words: int = 2048
    mark_rows: int = 4096
    truncation: int = 16
    averagings: int = 5
    shard_tokens: int = 1 << 20
    learning_rate: float = 0.05
    listed_words: int = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and the ``word_counts`` table of its training corpus.

    ``masses`` holds each symbol's smoothed count: the sum of count + 1 over its words, plus 1 for the OOV entry if the
    symbol is shared.
    """

    network: GRUNetwork
    vocabulary: Vocabulary
    masses: np.ndarray
    word_counts: DataFrame
    n_docs: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full ``text`` under this model, and ``base_score`` under a unigram
        baseline with add-one smoothing. ``n_known`` counts the tokens seen in training. A null or blank text consists
        of the end token alone. Rows are scored independently, regardless of id. Empty input returns no rows, and other
        columns are ignored.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.network, self.vocabulary, self.masses)
        )

        def score_partition(batches: Batches) -> Batches:
            return (
                _score_batch(batch, *model_bc.value)
                for batch in _batch_by_length(batches)
            )

        sum_cols = (
            "doc_id long, n_words long, listed long, unigram double, network double"
        )
        schema = f"{sum_cols}, unlisted array<struct<word: string, tilt: float>>"
        scored = map_batches(
            docs.select(col("doc_id").cast("long"), "text"), score_partition, schema
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        unlisted = scored.select("row", inline("unlisted"))
        counts = self.word_counts.select("word", "count")
        sum_cols = {
            "joined": count("*"),
            "bonus": F.sum(log10(col("count") + 1)),
            "tilt": F.sum("tilt"),
        }
        rare_df = (
            join_skewed(unlisted, counts, "word", ["row"])
            .groupBy("row")
            .agg(*sum_cols.values())
            .toDF("row", *sum_cols)
        )

        n_tokens = col("n_words") + 1
        total_score = col("network") + col("bonus") + col("tilt")
        log_end_count, log_total = np.log10(
            [self.n_docs + 1, self.n_tokens + self.n_distinct + 1]
        ).tolist()
        return (
            scored.drop("unlisted")
            .join(rare_df, "row", "left")
            .fillna(0, list(sum_cols))
            .select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (col("listed") + col("joined") + int(self.n_docs > 0)).alias("n_known"),
                (
                    col("unigram") + col("bonus") + log_end_count - n_tokens * log_total
                ).alias("base_score"),
                total_score.alias("score"),
                F.pow(10.0, -total_score / n_tokens).alias("perplexity"),
            )
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count the words in the ``text`` column and train the network on the full corpus.

    Null texts are treated as empty, duplicate rows count each time, and empty input gives a model with no known tokens.
    Frequency ties are broken by sort order, with earlier words getting the shorter softmax path.
    """
    word_counts = materialize(count_words(docs))
    n_docs = docs.count()
    n_words, n_distinct = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocabulary = Vocabulary.commonest(
        word_counts, settings.network_words, settings.listed_words
    )
    symbol_vocab = vocabulary.only_symbols()
    leaf_masses = symbol_vocab.leaf_masses(word_counts)
    masses = np.concatenate(
        [[n_docs + 1], symbol_vocab.counts + 1, 1 + leaf_masses.sum(axis=1)]
    )

    network = GRUNetwork(masses, settings.width, leaf_masses, settings.mark_rows)
    n_tokens = n_words + n_docs
    n_rounds = max(
        settings.averagings, (2 * n_tokens // settings.shard_tokens).bit_length()
    )
    with Scratch(docs.sparkSession) as scratch:
        encoded = scratch.save(
            _encode_documents(docs, symbol_vocab, n_rounds), partition_by="turn"
        )
        for round_idx in range(n_rounds if n_tokens else 0):
            n_shards = math.ceil(
                n_tokens * 2**round_idx / (2**n_rounds - 1) / settings.shard_tokens
            )
            lr = settings.learning_rate / (1 + round_idx)
            _train_and_average(
                network,
                encoded.filter(col("turn") == round_idx),
                n_shards,
                settings,
                lr,
            )
    return LanguageModel(
        network,
        vocabulary,
        masses,
        word_counts,
        n_docs,
        n_tokens,
        n_distinct + (n_docs > 0),
    )


def _encode_documents(
    docs: DataFrame, symbol_vocab: Vocabulary, n_rounds: int
) -> DataFrame:
    """Return each document's packed ``tokens``, partitioning hash (``draw``) and training round (``turn``)."""

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words, offsets = words_of(batch["text"])
            tokens = np.insert(symbol_vocab.tokens(words)[0], offsets[1:], END)
            byte_offsets = tokens.itemsize * (offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                {"draw": batch["draw"], "tokens": binary_array(tokens, byte_offsets)}
            )

    hashed = docs.select(xxhash64("doc_id", "text").alias("draw"), "text")
    round_idx = length(F.bin(pmod("draw", lit(2**n_rounds - 1)) + 1)) - 1
    return map_batches(hashed, encode_partition, "draw long, tokens binary").withColumn(
        "turn", round_idx
    )


def _train_and_average(
    network: GRUNetwork,
    docs: DataFrame,
    n_shards: int,
    settings: ModelSettings,
    lr: float,
):
    """Train one replica per shard and update the network in place with their token-weighted mean parameter delta."""
    network_bc = docs.sparkSession.sparkContext.broadcast(network)
    size = len(network.parameters) + 1

    def train_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(size)
        for _, parts in groupby(_tokens_by_shard(batches), itemgetter(0)):
            chunks = _rechunk_tokens(
                map(itemgetter(1), parts), 2 * settings.shard_tokens
            )
            total += _compute_weighted_delta(
                network_bc.value, chunks, settings.truncation, lr
            )
        return total

    sharded = docs.select(
        pmod(F.hash("draw"), lit(n_shards)).alias("shard"), "draw", "tokens"
    )
    sharded = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(docs)), "shard"
    ).sortWithinPartitions("shard", "draw")
    total = sum_over_partitions(sharded, train_partition, size)
    network_bc.destroy()
    network.parameters += total[:-1] / max(total[-1], 1)


def _tokens_by_shard(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        shard_ids, (data, offsets) = batch["shard"].to_numpy(), flatten_bytes(
            batch["tokens"]
        )
        starts = run_offsets(shard_ids)[:-1]
        yield from zip(
            shard_ids[starts],
            (part.view(np.int32) for part in np.split(data, offsets[starts[1:]])),
        )


def _rechunk_tokens(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield the tokens in chunks of ``size``, regardless of input boundaries. The last chunk may be shorter."""
    buffer = np.zeros(0, np.int32)
    for part in parts:
        buffer = np.concatenate([buffer, part])
        *full_chunks, buffer = np.split(buffer, range(size, len(buffer), size))
        yield from full_chunks
    yield buffer


def _compute_weighted_delta(
    start: GRUNetwork, chunks: Iterable[np.ndarray], steps: int, lr: float
) -> np.ndarray:
    """Train a replica on one shard and return its parameter delta times the token count, with that count appended."""
    replica, tokens_seen = copy.copy(start), 0
    replica.parameters = start.parameters.copy()
    optimizer = Adam(replica.parameters, floor=0.5)
    for tokens in chunks:
        tokens_seen += len(tokens)
        # Use fewer lanes (parallel sequences) for small inputs, so they still produce enough gradient updates.
        n_lanes = min(
            _MAX_LANES,
            1 + tokens_seen // (steps * _MIN_UPDATES),
            1 + len(tokens) // (4 * steps),
        )
        for _, gradient in replica.gradients(tokens, n_lanes, steps):
            optimizer.step(gradient, lr)
    return np.append(replica.parameters - start.parameters, 1.0) * tokens_seen


def _batch_by_length(batches: Batches) -> Batches:
    """Rebatch rows by text length, buffering long texts until they fill a separate batch.

    A batch takes one time step per word of its longest text, and a step costs nearly as much for one text as for many.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, _SLICE_BYTES):
        is_long = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() > _LONG_TEXT_BYTES
        )
        if not is_long.all():
            yield batch.filter(~is_long)
        if is_long.any():
            long_rows = batch.filter(is_long)
            if (
                buffer
                and sum(part.nbytes for part in buffer) + long_rows.nbytes
                > _SLICE_BYTES
            ):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(long_rows)
    if buffer:
        yield pa.concat_batches(buffer)


def _score_batch(
    batch: pa.RecordBatch,
    network: GRUNetwork,
    vocabulary: Vocabulary,
    masses: np.ndarray,
):
    """Compute unigram and network scores, treating words outside the broadcast vocabulary (``unlisted``) as OOV.

    If the later join finds such a word, its log10(count + 1) is added to both scores. The network score also gains its
    ``tilt``: the log10 factor by which the context changes its probability among the words sharing its symbol.
    """
    words, offsets = words_of(batch["text"])
    (tokens, vocab_idx), token_offsets = vocabulary.tokens(words), offsets + np.arange(
        len(offsets)
    )
    symbol_logp, tilts = network.log_chances(
        np.insert(tokens, offsets[1:], END), token_offsets
    ) / np.float32(np.log(10))
    tilts = np.delete(tilts, token_offsets[1:] - 1)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[vocab_idx]
    word_logp = (log_counts - np.log10(masses)[tokens.astype(np.uint16)]) * (
        tokens > vocabulary.n_own
    )
    word_logp += tilts * (vocab_idx >= 0)
    unlisted = np.flatnonzero(vocab_idx < 0)
    unlisted_offsets = np.searchsorted(unlisted, offsets)
    unlisted = pa.StructArray.from_arrays(
        [words.take(unlisted), tilts[unlisted]], ["word", "tilt"]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(offsets),
        "listed": np.diff(offsets - unlisted_offsets),
        "unigram": row_sums(log_counts, offsets),
        "network": row_sums(symbol_logp.astype(np.float64), token_offsets)
        + row_sums(word_logp, offsets),
        "unlisted": list_array(unlisted, unlisted_offsets),
    }
    return pa.record_batch(columns)
