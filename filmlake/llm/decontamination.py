"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Split the corpus and benchmark into passages and embed them in a latent space with a randomised SVD.
2. Query an index of benchmark passages with every document passage, by cosine similarity.
3. Prune candidates in batches by shared word count, an upper bound on their longest common subsequence (LCS).
4. Verify the remaining candidates by word-level LCS and by whether the item's answer appears nearby.
5. Use exact matching to add verbatim copies that retrieval missed, such as items of only a few words.

The corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from filmlake.llm.features import NormalisedCodePoints
from filmlake.llm.latent_index import LatentIndex
from filmlake.llm.latent_space import LatentSpace, Passages, fit_latent_space
from filmlake.llm.tasks import make_arrow_udf
from filmlake.llm.word_matching import (
    PhraseMatcher,
    common_subsequence_length,
    has_common_ngram,
    compute_overlap_bounds,
)
from filmlake.operators.frames import union_all
from filmlake.workspace import materialize

_LEAKS_DDL = (
    "array<struct<item_id: long, overlap: double, cosine: double, has_answer: boolean>>"
)
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_PAIRS_PER_STEP = 1 << 9


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and settings for leak detection.

    Matching ignores case and punctuation. In scripts written without spaces, each character counts as a word.

    A passage is a leak if it contains at least ``min_overlap`` of a benchmark passage's words in order, at least
    ``min_overlap_with_answer`` of them with the item's answer nearby, or ``quote_words`` consecutive words. Partial
    matches require ``min_words`` matching words. If an item has no answer, its last ``answer_words`` words are used.

    A verbatim copy of a whole item is a leak regardless of length. Items shorter than ``phrase_words`` words can occur
    in clean text by chance, so they must match the entire document.

    Two passages are compared if their latent cosine similarity is at least ``min_cosine`` and the document vector's
    projection onto the benchmark vector is at least ``min_projection`` times the latter's norm. The index tests
    ``cell_size`` benchmark passages per dot product; a cell size of 1 makes the search exact. The benchmark is
    broadcast in blocks of about ``block_bytes`` of text, each requiring one corpus scan.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.55
    quote_words: int = 13
    min_words: int = 6
    answer_words: int = 3
    phrase_words: int = 3
    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.3
    min_projection: float = 0.28
    cell_size: int = 12
    block_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id`` and the best passage's match metrics.

    The metrics are ``overlap`` (LCS length as a fraction of the benchmark passage), ``cosine`` (null if only exact
    matching found the item) and ``has_answer`` (whether the answer appears nearby). ``benchmark`` must have
    ``item_id`` and ``text`` columns; ``answer`` is optional.

    Texts are never truncated. On either side, texts that are null or contain no words never match, and an empty table
    produces no rows. Duplicate items are counted once, while duplicate documents are reported separately. Other
    columns are ignored.
    """
    blocks = _Benchmark(docs, benchmark, rules)
    return union_all(
        [blocks.scan(block_idx, col("doc_id")) for block_idx in range(len(blocks))]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, sorted ``item_ids`` and maximum ``overlap``.

    Rows with the same id, including null, get the same result. See :func:`find_leaks`.
    """
    aggregations = sort_array(collect_set("item_id")).alias("item_ids"), F.max(
        "overlap"
    ).alias("overlap")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("leaked"))
        .agg(*aggregations)
    )
    return (
        docs.select("doc_id")
        .join(leaks, col("doc_id").eqNullSafe(col("leaked")), "left")
        .select(
            "doc_id",
            col("overlap").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leak, preserving all columns.

    The first benchmark block is applied as a filter. For the remaining blocks, only the keys of contaminated rows are
    materialized, and those rows are removed with an anti join.
    """
    blocks = _Benchmark(docs, benchmark, rules)
    row_key = struct("doc_id", xxhash64("text"))
    clean_docs = docs.filter(size(_build_leaks_column(docs, blocks.broadcast(0))) == 0)
    if len(blocks) == 1:
        return clean_docs
    leaks = union_all(
        [
            blocks.scan(block_idx, row_key.alias("row"))
            for block_idx in range(1, len(blocks))
        ]
    )
    return clean_docs.join(leaks, row_key == leaks.row, "left_anti")


class _Benchmark:
    """Benchmark items hash-partitioned into blocks of bounded size, with a latent space shared with the corpus."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, rules: LeakRules):
        answer = col("answer") if "answer" in benchmark.columns else lit(None)
        self._items = benchmark.select(
            col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )
        self._docs, self._rules = docs, rules
        self._space = fit_latent_space(
            [docs, self._items], rules.passage_words, rules.rank
        )
        self._bytes = self._items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]

    def __len__(self) -> int:
        return math.ceil((self._bytes or 1) / self._rules.block_bytes)

    def broadcast(self, block_idx: int) -> Broadcast:
        items = self._items.filter(
            pmod(xxhash64("item_id", "text"), lit(len(self))) == block_idx
        ).distinct()
        return items.sparkSession.sparkContext.broadcast(
            BenchmarkBlock(items.toArrow(), self._space, self._rules)
        )

    def scan(self, block_idx: int, key: Column) -> DataFrame:
        """Materialize one block's leaks, each with its document's ``key``, then destroy the broadcast variable."""
        broadcast_block = self.broadcast(block_idx)
        try:
            return materialize(
                self._docs.select(
                    key, inline(_build_leaks_column(self._docs, broadcast_block))
                )
            )
        finally:
            broadcast_block.destroy()


def _build_leaks_column(docs: DataFrame, broadcast_block: Broadcast) -> Column:
    return make_arrow_udf(
        docs.sparkSession, lambda texts: broadcast_block.value.leaks(texts), _LEAKS_DDL
    )("text")


class BenchmarkBlock:
    """A block of ``item_id, text, answer`` rows, with a latent-space index of their passages."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        item_passages = Passages(
            items["text"].combine_chunks(),
            rules.passage_words,
            max(1, rules.passage_words // 4),
        )
        self._passages = item_passages
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._margin = max(1, rules.passage_words // 2)
        # Words absent from every item cannot contribute to an overlap and would only add noise to document vectors.
        self._space = space.restricted_to(item_passages.terms)
        self._index = LatentIndex(
            space.embed(item_passages)
            * (item_passages.size >= rules.min_words)[:, None],
            rules.cell_size,
        )
        self._verbatim = PhraseMatcher(
            item_passages.words, item_passages.text_offsets, rules.phrase_words
        )
        self._given_answers = NormalisedCodePoints(
            items["answer"].combine_chunks()
        ).word_hashes()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items and their match metrics for each text."""
        doc_passages = Passages(texts, self._rules.passage_words, self._margin)
        best_matches = [{} for _ in texts]
        for doc_passage_idx, item_passage_idx, cosine in self.candidates(doc_passages):
            doc_idx, item_idx = (
                doc_passages.text[doc_passage_idx],
                self._passages.text[item_passage_idx],
            )
            if metrics := self.check(doc_passages, doc_passage_idx, item_passage_idx):
                best_matches[doc_idx][item_idx] = max(
                    best_matches[doc_idx].get(item_idx, ()),
                    (metrics[0], cosine, metrics[1]),
                )
        for doc_idx, item_idx, start in self._verbatim.find(
            doc_passages.words, doc_passages.text_offsets
        ):
            if item_idx not in best_matches[doc_idx]:
                best_matches[doc_idx][item_idx] = (
                    1.0,
                    None,
                    self._is_answered(item_idx, doc_passages, doc_idx, start),
                )
        leaks_by_doc = [
            [
                (self._item_ids[item_idx], *metrics)
                for item_idx, metrics in matches.items()
            ]
            for matches in best_matches
        ]
        return pa.array(leaks_by_doc, pa.list_(_LEAK_TYPE))

    def candidates(self, doc_passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage index, benchmark passage index, cosine) for similar pairs sharing enough words."""
        rules = self._rules
        item_passages = self._passages
        length = self._rules.passage_words
        patterns = sliding_window_view(np.pad(item_passages.words, (0, length)), length)
        regions = sliding_window_view(
            np.pad(doc_passages.words, (self._margin, 2 * length)),
            length + 2 * self._margin,
        )
        vectors = self._space.embed(doc_passages)
        min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
        for hits in self._index.search(vectors, rules.min_cosine, rules.min_projection):
            for start in range(0, len(hits[0]), _PAIRS_PER_STEP):
                query_indices, hit_indices, cosines = (
                    values[start : start + _PAIRS_PER_STEP] for values in hits
                )
                sizes = item_passages.size[hit_indices]
                n_shared, run_lengths = compute_overlap_bounds(
                    patterns[item_passages.first[hit_indices]],
                    sizes,
                    regions[doc_passages.first[query_indices]],
                )
                is_candidate = (n_shared >= rules.min_words) & (
                    (n_shared / sizes >= min_overlap)
                    | (run_lengths >= rules.quote_words)
                )
                yield from zip(
                    *(
                        values[is_candidate].tolist()
                        for values in (query_indices, hit_indices, cosines)
                    )
                )

    def check(
        self, doc_passages: Passages, doc_passage_idx: int, item_passage_idx: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the text around a document passage leaks a benchmark passage, else None."""
        rules = self._rules
        item_passages = self._passages
        doc_idx = doc_passages.text[doc_passage_idx]
        start = doc_passages.first[doc_passage_idx]
        region = doc_passages.words_of(
            doc_idx, start - self._margin, start + rules.passage_words + self._margin
        )
        pattern = item_passages.words[item_passages.first[item_passage_idx] :][
            : item_passages.size[item_passage_idx]
        ]
        lcs_length = common_subsequence_length(pattern.tolist(), region.tolist())
        overlap = lcs_length / len(pattern)
        may_share_ngram = lcs_length >= rules.quote_words
        is_strong_match = overlap >= rules.min_overlap or (
            may_share_ngram and has_common_ngram(region, pattern, rules.quote_words)
        )
        if lcs_length < rules.min_words or not (
            is_strong_match or overlap >= rules.min_overlap_with_answer
        ):
            return None
        has_answer = self._is_answered(
            item_passages.text[item_passage_idx], doc_passages, doc_idx, start
        )
        return (overlap, has_answer) if is_strong_match or has_answer else None

    def _is_answered(
        self, item_idx: int, doc_passages: Passages, doc_idx: int, start: int
    ) -> bool:
        """Return whether the item's answer appears verbatim within about one item length of the passage."""
        (answer_hashes, offsets), (item_start, item_end) = (
            self._given_answers,
            self._passages.text_offsets[item_idx : item_idx + 2],
        )
        answer = answer_hashes[offsets[item_idx] : offsets[item_idx + 1], 0]
        if not len(answer):
            answer = self._passages.words_of(
                item_idx, item_end - self._rules.answer_words, item_end
            )
        search_margin = item_end - item_start + len(answer) + self._rules.passage_words
        region = doc_passages.words_of(
            doc_idx,
            start - search_margin,
            start + self._rules.passage_words + search_margin,
        )
        return has_common_ngram(region, answer, len(answer))
