"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last filters rows without modifying them. ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm.decontamination import drop_contaminated
from filmlake.llm.language import train_language_identifier
from filmlake.llm.piece_sampling import sample_pieces
from filmlake.llm.simhash import drop_near_duplicates
from filmlake.llm.tables import read_corpus_table
from filmlake.llm.toxicity import train_toxicity_model
from filmlake.session import build_session
from filmlake.workspace import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a labelled language.

    Text is classified without truncation. Duplicate rows get the same result, and extra columns are preserved.
    """
    return train_language_identifier(docs).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, whether labelled or not. Null and empty texts are also scored.

    The model is trained on the labelled documents in ``sf_dir``. Text is scored without truncation. Duplicate rows
    get the same result, and extra columns are preserved.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(*training_tables).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster.

    Text is fingerprinted without truncation. Identical rows are also deduplicated, and extra columns are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or paraphrased benchmark item. Null and empty texts are kept.

    Text is searched without truncation. Duplicate rows get the same result, and extra columns are preserved.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip decoding check. Null text produces null ids.

    Text is encoded without truncation. Duplicate rows get the same ids, and extra columns are dropped.
    """
    return sample_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        docs = scratch.save(
            first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
