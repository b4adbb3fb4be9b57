"""Queries that run each operator with its standard parameters on the full tables of a corpus directory."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from filmlake.llm.chat import compute_conversation_digests, format_conversations
from filmlake.llm.decontamination import flag_contaminated
from filmlake.llm.embedding_dedup import cluster_embeddings
from filmlake.llm.exact_dedup import mark_duplicates, single_spaced
from filmlake.llm.language import train_language_identifier
from filmlake.llm.language_model import train_language_model
from filmlake.llm.piece_sampling import sample_pieces
from filmlake.llm.simhash import cluster_near_duplicates
from filmlake.llm.tables import read_corpus_table
from filmlake.llm.token_counts import count_tokens, infer_sections
from filmlake.llm.token_shards import write_shards
from filmlake.llm.toxicity import THRESHOLD, train_toxicity_model
from filmlake.llm.vector_codes import quantize_vectors
from filmlake.llm.vectors import is_finite, quantize
from filmlake.llm.whitening import fit_whitening
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch, new_temp_path

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW same AS (PARTITION BY plain)
"""


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's heading, body and footer."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), infer_sections(col("text"))
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    return sample_pieces(read_corpus_table(spark, data_dir, "documents"))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read back each document's offset, token count and checksum."""
    shards = write_shards(
        read_corpus_table(spark, data_dir, "documents"), new_temp_path(spark, "tokens")
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether it is the one to keep."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its cluster at a maximum Hamming distance of 3."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_window_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any ``extra_turns``, and compute digests of each conversation's windows."""
    turns = read_corpus_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return compute_conversation_digests(
        format_conversations(
            turns if extra_turns is None else turns.unionByName(extra_turns)
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three quarters of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top four whitened components, fitted on the distinct vectors quantized to steps of 1/256.

    ``deviation`` is the exact squared distance from the mean of the ``n`` distinct vectors, scaled by ``n ** 2``.
    It is null on 64-bit overflow.
    """
    finite_vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = finite_vectors.select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    with Scratch(spark) as scratch:
        distinct = scratch.save(quantized.select("embedding").distinct())
        whitening = fit_whitening(distinct, components=4)
        identity_error = whitening.identity_error(distinct)
        deviation = _scaled_deviation(distinct, whitening.count)
    variance_ratios = lit(
        (whitening.variances / whitening.total_variance).tolist()
    ).cast("array<double>")
    whitened = whitening.transform(quantized).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        variance_ratios[col("place")].alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", sha2(single_spaced("text"), 256).alias("text_sha256")
    )
    return mark_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's eight-entry code, its quantization error, and the total error for its label."""
    codes = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["vec_id", "label"]
    )
    # Wrap the join key in a struct to make the join null-safe.
    rows = codes.rows.withColumn("label", struct("label"))
    label_errors = rows.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = lit(
        hashlib.sha256(
            ",".join(map(str, codes.codebooks.ravel().tolist())).encode()
        ).hexdigest()
    )
    return join_skewed(rows, label_errors, "label", ["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        digest.alias("codebooks_sha256"),
    )


def _scaled_deviation(vectors: DataFrame, count: int) -> Column:
    """Return the squared distance between ``count`` times an integer ``embedding`` and the sum of all vectors."""
    totals = vectors.select(posexplode("embedding")).groupBy("pos").agg(try_sum("col"))
    sums = lit([total for _, total in sorted(totals.collect())]).cast("array<long>")

    def scaled_diff(component: Column, total: Column) -> Column:
        return try_subtract(
            try_multiply(coalesce(component, lit(0)), lit(count)), total
        )

    diffs = zip_with("embedding", sums, scaled_diff)
    return aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
