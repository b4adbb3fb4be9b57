"""Bounded stratified sampling of classifier training data."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

MAX_SAMPLE_ROWS = 500_000

_ROWS_PER_BUCKET = 25


def sample_per_label(
    docs: DataFrame, labels: DataFrame, per_label: int, max_rows: int = MAX_SAMPLE_ROWS
) -> tuple[DataFrame, dict]:
    """Return up to ``per_label`` rows of ``draw, label, text`` for each label, and the document count per label.

    The per-label limit is reduced if needed to keep the sample within ``max_rows``. ``labels`` has two columns,
    ``doc_id`` and ``label``; rows with a null in either are ignored. Documents are sampled by a hash of their id, so
    the result is independent of partitioning, and that hash, ``draw``, is its sort key. Only ids are shuffled to
    select the sample, and only the selected ids are broadcast.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    counts = labels.groupBy("label").count().limit(max_rows + 1).toArrow()
    per_label = min(per_label, max_rows // max(1, len(counts)))
    if per_label < 1:
        raise ValueError("a sample needs room for at least one row per label")

    # Downsample each label to about twice the target size, then apply the limit across many small buckets.
    strides = pa.array((counts["count"].to_numpy() // (2 * per_label + 32)).clip(1))
    strides = docs.sparkSession.createDataFrame(counts.append_column("stride", strides))
    hashed = labels.withColumn("draw", xxhash64("doc_id")).join(
        broadcast(strides), "label"
    )
    num_buckets = max(1, per_label // _ROWS_PER_BUCKET)
    row_number = F.row_number().over(
        Window.partitionBy("label", pmod(F.hash("draw"), lit(num_buckets))).orderBy(
            "draw"
        )
    )
    ranked = hashed.filter(pmod("draw", "stride") == 0).withColumn("place", row_number)
    texts = docs.select("doc_id", "text").join(
        broadcast(ranked.filter(col("place") <= per_label // num_buckets)), "doc_id"
    )
    label_counts = dict(zip(counts["label"].to_pylist(), counts["count"].to_pylist()))
    return texts.groupBy("draw", "label").agg(F.max("text").alias("text")), label_counts
