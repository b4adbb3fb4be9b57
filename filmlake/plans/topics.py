"""Topic modeling of movie descriptions by spectral clustering of their terms.

Terms that co-occur in descriptions belong to the same topic. The leading eigenvectors of the normalized
co-occurrence matrix embed such terms close together. The matrix is never materialized: multiplying it by a few
vectors takes one pass over the descriptions, and a few passes find the eigenvectors (randomized subspace
iteration; Halko, Martinsson and Tropp, 2011). On short plot summaries this separates topics much better than LDA,
in far fewer passes.

There is no minimum term frequency: feature hashing into a fixed number of buckets bounds the model size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
)

from filmlake.functions.text import DEFAULT_TOKENIZER
from filmlake.operators.ranking import top_k_per_group
from filmlake.operators.sizing import repartition_if_small
from filmlake.workspace import Scratch, materialize

_TERMS_IN_NAME = 6
_CLUSTERING_STEPS = 20
_TERM_TOPICS = pa.schema(
    [("term_id", pa.int32()), ("topic_id", pa.int32()), ("weight", pa.float64())]
)


def description_topics(
    descriptions: DataFrame,
    topics: int = 16,
    max_per_movie: int = 3,
    min_share: float = 0.15,
    num_features: int = 1 << 17,
    num_passes: int = 6,
) -> DataFrame:
    """Tag each movie with its dominant topic and others that reach ``min_share``, up to ``max_per_movie`` in total.

    Returns ``movie_id``, ``place``, ``topic_id``, the ``topic_share`` of the description, and the
    ``topic_terms`` that characterize the topic. A movie with no informative terms gets one row with a null
    topic. The model has at most ``num_features`` rows, regardless of catalog size.
    """
    with Scratch(descriptions.sparkSession) as scratch:
        terms = DEFAULT_TOKENIZER.terms(col("description")).alias("terms")
        term_ids = array_distinct(
            transform("terms", lambda term: pmod(F.hash(term), lit(num_features)))
        )
        documents = (
            repartition_if_small(descriptions, "movie_id")
            .select("movie_id", terms)
            .withColumn("term_ids", term_ids)
        )
        documents = scratch.save(documents).filter(array_size("term_ids") > 0)
        model = descriptions.sparkSession.createDataFrame(
            _fit_term_topics(documents, topics, num_passes)
        )
        tags = materialize(
            _select_main_topics(documents, model, max_per_movie, min_share)
        )
        topic_names = materialize(
            _build_topic_names(documents.join(tags.filter("place = 1"), "movie_id"))
        )
    tags_with_names = tags.join(broadcast(topic_names), "topic_id", "left").select(
        *tags.columns, "topic_terms"
    )
    return (
        descriptions.select("movie_id")
        .join(tags_with_names, "movie_id", "left")
        .fillna({"place": 1})
    )


def _select_main_topics(
    documents: DataFrame, model: DataFrame, max_topics: int, min_share: float
) -> DataFrame:
    weighted = documents.select("movie_id", explode("term_ids").alias("term_id")).join(
        broadcast(model), "term_id"
    )
    movie_window = Window.partitionBy("movie_id")
    tags = (
        weighted.groupBy("movie_id", "topic_id")
        .agg(F.sum("weight").alias("score"))
        .select(
            "movie_id",
            row_number()
            .over(movie_window.orderBy(desc("score"), "topic_id"))
            .alias("place"),
            "topic_id",
            F.round(col("score") / F.sum("score").over(movie_window), 6).alias(
                "topic_share"
            ),
        )
    )
    return tags.filter(
        (col("place") == 1)
        | ((col("place") <= max_topics) & (col("topic_share") >= min_share))
    )


def _build_topic_names(tagged_docs: DataFrame) -> DataFrame:
    """Label each topic with terms that are frequent in its movies and rare in the others."""
    counts = (
        tagged_docs.select("topic_id", explode("terms").alias("term"))
        .groupBy("term", "topic_id")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored_terms = counts.withColumn("merit", col("count") * exclusivity**4)
    top_terms = top_k_per_group(
        scored_terms, ["topic_id"], [desc("merit"), "term"], _TERMS_IN_NAME
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topic_id").agg(
        array_join(sorted_terms, ", ").alias("topic_terms")
    )


def _fit_term_topics(documents: DataFrame, topics: int, num_passes: int) -> pa.Table:
    """Assign each hashed term a topic and a weight, dropping terms with zero weight."""
    term_counts = (
        documents.select(explode("term_ids").alias("term_id"))
        .groupBy("term_id")
        .count()
    )
    term_ids, counts = (
        column.to_numpy() for column in term_counts.toArrow().sort_by("term_id").columns
    )
    if not len(term_ids):
        return _TERM_TOPICS.empty_table()
    embeddings, scale = _compute_term_embeddings(
        documents, term_ids, counts, topics, num_passes
    )
    similarity = embeddings @ _fit_centroids(embeddings).T
    topic_ids = similarity.argmax(axis=1)
    weights = np.maximum(similarity.max(axis=1), 0) ** 2 * scale
    return pa.table(
        [column[weights > 0] for column in (term_ids, topic_ids, weights)],
        schema=_TERM_TOPICS,
    )


def _compute_term_embeddings(
    documents: DataFrame,
    term_ids: np.ndarray,
    counts: np.ndarray,
    num_dimensions: int,
    num_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's coordinates along the leading eigenvectors and its frequency normalization factor."""
    vectors = np.random.default_rng(0).normal(size=(len(counts), 2 * num_dimensions))
    scale = np.ones((len(counts), 1))
    for _ in range(max(num_passes, 2)):
        basis = np.linalg.qr(vectors)[0]
        scaled_basis = basis * scale
        diagonal, product = _multiply_cooccurrence(documents, term_ids, scaled_basis)
        degrees = counts[:, None] - diagonal
        expected_product = (
            degrees @ (degrees.T @ scaled_basis) / max(degrees.sum(), 1.0)
        )
        # Regularize degrees with the weighted median count so rare terms' noisy co-occurrences do not dominate.
        scale = 1 / np.sqrt(
            degrees + np.quantile(counts, 0.5, weights=counts, method="inverted_cdf")
        )
        vectors = (product - diagonal * scaled_basis - expected_product) * scale
    rotation = np.linalg.eigh(basis.T @ vectors)[1]
    return vectors @ rotation[:, -num_dimensions:], scale[:, 0]


def _multiply_cooccurrence(
    documents: DataFrame, term_ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the co-occurrence matrix's diagonal and its product with ``vectors`` (one row per sorted term ID).

    A description with n terms adds 1/n to each of its term pairs, so long descriptions do not dominate.
    """
    num_terms, num_vectors = vectors.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_vectors + 1, num_terms))
        for batch in batches:
            doc_lengths = batch["term_ids"].value_lengths().to_numpy()
            term_indices = np.searchsorted(
                term_ids, batch["term_ids"].flatten().to_numpy()
            )
            doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
            sums[0] += np.bincount(
                term_indices, 1 / doc_lengths[doc_indices], num_terms
            )
            for index, vector in enumerate(vectors.T, start=1):
                doc_means = (
                    np.bincount(doc_indices, vector[term_indices], len(doc_lengths))
                    / doc_lengths
                )
                sums[index] += np.bincount(
                    term_indices, doc_means[doc_indices], num_terms
                )
        yield pa.record_batch(
            [np.arange(num_terms), *sums], names=["term_id", *value_columns]
        )

    value_columns = [f"v{index}" for index in range(num_vectors + 1)]
    ddl = ", ".join(["term_id bigint", *(f"{name} double" for name in value_columns)])
    totals = (
        documents.select("term_ids")
        .mapInArrow(compute_partial_sums, ddl)
        .groupBy("term_id")
        .sum(*value_columns)
    )
    matrix = np.column_stack(totals.toArrow().sort_by("term_id").columns[1:])
    return matrix[:, :1], matrix[:, 1:]


def _fit_centroids(embeddings: np.ndarray) -> np.ndarray:
    """Fit spherical k-means with one centroid per dimension, using farthest-first seeding weighted by squared norm."""
    squared_norms = (embeddings**2).sum(axis=1)
    unit_vectors = _normalize_rows(embeddings)
    centroids = unit_vectors[[squared_norms.argmax()]]
    while len(centroids) < embeddings.shape[1]:
        weighted_distances = squared_norms * (
            1 - (unit_vectors @ centroids.T).max(axis=1)
        )
        centroids = np.vstack([centroids, unit_vectors[weighted_distances.argmax()]])
    for _ in range(_CLUSTERING_STEPS):
        assignments = np.eye(len(centroids))[
            (unit_vectors @ centroids.T).argmax(axis=1)
        ]
        centroids = _normalize_rows(
            assignments.T @ (unit_vectors * squared_norms[:, None])
        )
    return centroids


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
