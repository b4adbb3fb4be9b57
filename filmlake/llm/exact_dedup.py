"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

1. Single-chunk texts are fingerprinted without a shuffle. Longer texts are split into chunks and repartitioned.
   Each chunk's hash is shifted by its byte offset, and the shifted hashes sum to the text's fingerprint.
2. Only texts that share a length and fingerprint with another are compared. Their chunks are aggregated to a min and
   max per offset, so each task shuffles two chunks regardless of how many copies it holds.
3. If the min and max differ, fingerprints have collided, and the texts are regrouped by their chunks at those offsets.

A match therefore never relies on a fingerprint alone. Duplicate lists grow with the corpus, so they use merge joins.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from filmlake.llm.arrays import element_row_indices, concat_ranges
from filmlake.llm.features import flatten_bytes
from filmlake.llm.polynomial import PolynomialHash
from filmlake.llm.tasks import Batches, map_batches, slice_batches, unique_column_name
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch, materialize

# Maximum size, in 64-bit words, of the bitmap that filters out unique texts before the shuffle. It must be broadcast.
_MAX_BITMAP_WORDS = 1 << 21


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    # Skip single spaces, since replacing them with themselves would dominate the runtime.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. Texts are duplicates if ``normalise`` maps them to the same bytes.

    ``normalise`` must not return null. ``chunk_bytes`` and ``polynomial`` affect execution only, never the result.
    """

    normalise: Callable[[Column], Column] = single_spaced
    chunk_bytes: int = 1 << 16
    polynomial: PolynomialHash = PolynomialHash()


def mark_duplicates(docs: DataFrame, config: DedupConfig = DedupConfig()) -> DataFrame:
    """Add or replace ``keep_id``, ``group_size`` and ``kept``, marking the lowest ``doc_id`` per ``text`` as kept.

    By default, null equals the empty string and any whitespace run equals one space. Texts of any length are compared
    in full. Repeated rows each count towards ``group_size`` and share the same ``kept`` value. A null ``doc_id`` is
    kept only if its group has no other id. Empty input returns no rows, and other columns pass through.
    """
    # Ids may be null or repeated, so a checksum distinguishes different texts with the same id.
    row_key = struct("doc_id", xxhash64("text").alias("checksum"))
    texts = docs.select(row_key.alias("row"), "text")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.save(_compute_fingerprints(texts, config))
        duplicate_keys = scratch.save(
            fingerprints.groupBy("key")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .select("key")
        )
        candidates = join_skewed(
            fingerprints, duplicate_keys, "key", ["row"], "left_semi"
        ).groupBy("row", "key")
        candidates = scratch.save(candidates.agg(F.sum("copies").alias("copies")))
        verified = _verify_candidates(texts, candidates, config, scratch)
        stats_col = struct(
            F.min("row.doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
        ).alias("verdict")
        groups = scratch.save(verified.groupBy("key").agg(stats_col))
        row_stats = materialize(
            join_skewed(verified, groups, "key", ["row"]).select("row", "verdict")
        )

    key_col, stats_col = (unique_column_name(docs, name) for name in row_stats.columns)
    joined = docs.withColumn(key_col, row_key).join(
        row_stats.toDF(key_col, stats_col).hint("merge"), key_col, "left"
    )
    keep_id = coalesce(f"{stats_col}.keep_id", "doc_id")
    group_size = coalesce(f"{stats_col}.group_size", lit(1))
    output_cols = {
        "keep_id": keep_id,
        "group_size": group_size,
        "kept": keep_id.eqNullSafe(col("doc_id")),
    }
    return joined.withColumns(output_cols).drop(key_col, stats_col)


def drop_exact_duplicates(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return the rows kept by :func:`mark_duplicates`, with only their original columns."""
    marked = mark_duplicates(
        docs.select("doc_id", "text", struct("*").alias("whole")), config
    )
    return marked.filter("kept").select("whole.*")


def _compute_fingerprints(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each ``row`` with its ``copies`` count and a ``key`` of its normalised text's length and fingerprint."""
    is_long = coalesce(octet_length("text"), lit(0)) > config.chunk_bytes
    short_texts = _normalise_texts(texts.filter(~is_long), config).withColumn(
        "offset", lit(0).cast("long")
    )
    short_hashes = _hash_chunks(short_texts, config.polynomial).withColumn(
        "copies", lit(1)
    )

    chunks = _split_into_chunks(texts.filter(is_long), config).repartition(
        "row", "offset"
    )
    chunk_hashes = (
        _hash_chunks(chunks, config.polynomial)
        .groupBy("row", "offset", "length", "fingerprint")
        .count()
    )
    hash_sum = (
        F.sum(col("fingerprint").cast("decimal(28, 0)")) % config.polynomial.modulus
    )
    aggs = (
        F.sum("length").alias("length"),
        hash_sum.cast("long").alias("fingerprint"),
        F.max("count").alias("copies"),
    )
    fingerprints = short_hashes.drop("offset").unionByName(
        chunk_hashes.groupBy("row").agg(*aggs)
    )
    return fingerprints.select(
        "row", struct("length", "fingerprint").alias("key"), "copies"
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: DedupConfig, scratch: Scratch
) -> DataFrame:
    """Resolve fingerprint collisions, so that candidates share a key if and only if their texts are equal."""

    def get_chunks(rows: DataFrame) -> DataFrame:
        chunks = _split_into_chunks(
            _prefilter_by_bitmap(texts, rows).join(
                rows.select("row", "key").hint("merge"), "row"
            ),
            config,
        )
        return chunks.select("row", struct("key", "offset").alias("place"), "text")

    comparisons = (
        get_chunks(candidates)
        .groupBy("place")
        .agg((F.min("text") != F.max("text")).alias("differ"))
    )
    mismatches = scratch.save(comparisons.filter("differ").select("place"))
    if mismatches.isEmpty():
        return candidates

    collisions = join_skewed(
        candidates,
        mismatches.select("place.key").distinct(),
        "key",
        ["row"],
        "left_semi",
    )
    diff_chunks = join_skewed(
        scratch.save(get_chunks(collisions)), mismatches, "place", ["row"], "left_semi"
    )
    diff_chunks = scratch.save(
        diff_chunks.select("row", struct("place", "text").alias("reading"))
    )
    # Identify each distinct chunk by the first row containing it, since a list of ids is far smaller than the chunks.
    chunk_ids = join_skewed(
        diff_chunks,
        diff_chunks.groupBy("reading").agg(F.min("row").alias("first")),
        "reading",
        ["row"],
    )
    variant = sort_array(collect_set(struct("reading.place.offset", "first"))).alias(
        "variant"
    )
    resolved = candidates.join(chunk_ids.groupBy("row").agg(variant), "row", "left")
    return scratch.save(
        resolved.select("row", struct("key", "variant").alias("key"), "copies")
    )


def _prefilter_by_bitmap(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter texts to the candidates without a shuffle, using a bitmap of row hashes. A few false positives remain."""
    row_hash = xxhash64("row")
    word_index = pmod(
        shiftright(row_hash, 6), lit(min(1 + candidates.count(), _MAX_BITMAP_WORDS))
    ).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(row_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        candidates.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    return (
        texts.select("*", word_index)
        .join(bitmap, "word")
        .filter(bit_mask.bitwiseAND(col("bits")) != 0)
        .drop("word", "bits")
    )


def _normalise_texts(texts: DataFrame, config: DedupConfig) -> DataFrame:
    return texts.withColumn("text", config.normalise(col("text")).cast("binary"))


def _split_into_chunks(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Split each normalised ``text`` into one row per chunk with its ``offset``. Empty text yields one empty chunk."""
    chunk_size = config.chunk_bytes
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()

    def split_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            data, bounds = flatten_bytes(batch["text"])
            chunk_counts = np.maximum(1, -(-np.diff(bounds) // chunk_size))
            rows = element_row_indices(chunk_counts)
            offsets = concat_ranges(0, chunk_counts) * chunk_size
            chunk_bounds = np.append(bounds[rows] + offsets, bounds[-1]).astype(
                np.int32
            )
            chunks = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(chunk_bounds), pa.py_buffer(data)],
            )
            with_offsets = (
                batch.drop_columns("text")
                .take(rows)
                .append_column("offset", pa.array(offsets))
            )
            yield from slice_batches([with_offsets.append_column("text", chunks)])

    return map_batches(
        _normalise_texts(texts, config),
        split_texts,
        f"{passthrough_ddl}, offset long, text binary",
    )


def _hash_chunks(chunks: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Replace each chunk's ``text`` with its ``length`` and its ``fingerprint``, shifted by its ``offset``."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = flatten_bytes(batch["text"])
            hashes = (
                polynomial.fingerprint(data[start:end])
                for start, end in pairwise(bounds.tolist())
            )
            shifted = pa.array(
                map(polynomial.shifted, hashes, batch["offset"].to_pylist()), pa.int64()
            )
            with_lengths = batch.drop_columns("text").append_column(
                "length", pa.array(np.diff(bounds))
            )
            yield with_lengths.append_column("fingerprint", shifted)

    passthrough_ddl = chunks.drop("text").schema.toNullable().toDDL()
    return map_batches(
        chunks, hash_chunks, f"{passthrough_ddl}, length long, fingerprint long"
    )
