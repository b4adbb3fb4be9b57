"""Map an unbounded set of words to the tokens of a fixed-size network.

Each frequent word has a dedicated symbol. Any other word falls back to a symbol shared with similarly spelt words,
chosen by the MinHash of its character trigrams, and is distinguished from them by a fingerprint: a hash of the whole
word. Words that collide on both symbol and fingerprint digits split that probability according to their counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from filmlake.llm.arrays import chunk_by_size
from filmlake.llm.features import SpanHashes, flatten_bytes, split_on_whitespace
from filmlake.llm.recurrent import (
    DIGITS,
    MARK_BITS,
    RADIX,
    SYMBOL_BITS,
    get_leaf_indices,
)
from filmlake.llm.tasks import Batches, map_batches, slice_batches

SHARED_SYMBOLS = 1021

_MAX_LISTED_BYTES = 64
_COUNTED_BYTES, _HASHED_BYTES = 6 << 20, 1 << 16


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and each text's offset into them."""
    return split_on_whitespace(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word``, its ``count``, and the ``leaf`` it maps to if it has no dedicated symbol."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _COUNTED_BYTES):
            words, counts = pc.value_counts(words_of(batch["text"])[0]).flatten()
            yield pa.record_batch(
                {
                    "word": words,
                    "leaf": get_leaf_indices(_encode_fallback_tokens(words), 0),
                    "count": counts,
                }
            )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "word string, leaf int, count long"
    )
    return partial_counts.groupBy("word", "leaf").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` and their ``counts``. The first ``n_own`` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    @classmethod
    def commonest(
        cls, word_counts: DataFrame, n_dedicated: int, max_words: int
    ) -> "Vocabulary":
        """Build a vocabulary of up to ``max_words`` of the most frequent short words.

        A histogram of the counts gives the frequency cutoff without sorting the words.
        """
        if not 0 <= n_dedicated < (1 << SYMBOL_BITS) - SHARED_SYMBOLS - 1:
            raise ValueError(f"the symbols must fit {SYMBOL_BITS} bits")
        eligible_df = word_counts.filter(
            octet_length("word") <= _MAX_LISTED_BYTES
        ).select("word", "count")
        histogram = (
            eligible_df.groupBy("count")
            .agg(count("*").alias("n"))
            .orderBy(desc("count"))
            .limit(max_words)
            .toArrow()
        )
        top_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["n"].to_numpy()) <= max_words
        ]
        top_words = eligible_df.filter(
            col("count") >= int(top_counts.min(initial=np.iinfo(np.int64).max))
        ).toArrow()
        if len(top_words) < n_dedicated:
            top_words = (
                eligible_df.orderBy(desc("count"), "word").limit(n_dedicated).toArrow()
            )
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(
            top_words["word"].combine_chunks(),
            top_words["count"].to_numpy(),
            min(n_dedicated, len(top_words)),
        )

    def tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and vocabulary index. The index is -1 for out-of-vocabulary words."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        indices = encoded.indices.to_numpy()
        ranks = pc.index_in(unique_words, self.words).fill_null(-1).to_numpy()
        tokens = 1 + np.where(
            (ranks >= 0) & (ranks < self.n_own),
            ranks,
            self.n_own + _encode_fallback_tokens(unique_words),
        )
        return tokens.take(indices), ranks.take(indices)

    def only_symbols(self) -> "Vocabulary":
        return Vocabulary(
            self.words.take(np.arange(self.n_own)),
            self.counts[: self.n_own].copy(),
            self.n_own,
        )

    def leaf_masses(self, word_counts: DataFrame) -> np.ndarray:
        """Sum count + 1 over words with no dedicated symbol, grouped by shared symbol and fingerprint digits."""
        sums = word_counts.groupBy("leaf").agg(F.sum(col("count") + 1)).toArrow()
        n_leaves = SHARED_SYMBOLS * RADIX**DIGITS
        dedicated_mass = np.bincount(
            get_leaf_indices(_encode_fallback_tokens(self.words[: self.n_own]), 0),
            self.counts[: self.n_own] + 1,
            n_leaves,
        )
        return (
            np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), n_leaves)
            - dedicated_mass
        ).reshape(SHARED_SYMBOLS, -1)


def _encode_fallback_tokens(words: pa.Array) -> np.ndarray:
    """Pack each word's zero-based shared symbol and its fingerprint into a token."""
    tokens = np.zeros(len(words), np.int32)
    for chunk in chunk_by_size(pc.binary_length(words).to_numpy(), _HASHED_BYTES):
        data, offsets = flatten_bytes(words[chunk])
        word_hashes = SpanHashes(data).of(offsets[:-1], offsets[1:])
        padded = np.pad(data, (0, 2)).astype(np.uint32)
        trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
            0x9E3779B1
        )
        trigrams = (trigrams ^ trigrams >> 15) * np.uint32(0x85EBCA77) >> 1
        # No trigram starts at a word's last two bytes. Fill those positions with a value above any trigram hash,
        # so it is the minimum only for words too short to have a trigram.
        for from_end in (1, 2):
            trigrams[np.maximum(offsets[1:] - from_end, offsets[:-1])] = (
                word_hashes.astype(np.uint32) | 1 << 31
            )
        symbols = np.minimum.reduceat(trigrams, offsets[:-1]) % SHARED_SYMBOLS
        tokens[chunk] = word_hashes >> 64 - MARK_BITS << SYMBOL_BITS | symbols
    return tokens
