"""Inverted index that maps each term to the movies whose descriptions contain it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
)

from filmlake.functions.text import DEFAULT_TOKENIZER, Tokenizer
from filmlake.operators.frames import create_literal_df
from filmlake.operators.sizing import repartition_if_small
from filmlake.sources.versions import VersionStore
from filmlake.workspace import Scratch

_POSTINGS_DDL = "term string, movie_id string, generation int"
_TOMBSTONES_DDL = "removed_id string, last_generation int"
_MAX_PUSHDOWN_TERMS = 1_000


def build_postings(
    descriptions: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return one ``(term, movie_id)`` row per distinct term in each description."""
    terms = explode(tokenizer.terms(col("description")))
    return repartition_if_small(descriptions, "movie_id").select(
        terms.alias("term"), "movie_id"
    )


class WordIndex:
    """Postings stored as Parquet, one segment per update.

    Segments are range-partitioned by term, so a lookup can skip files using Parquet's statistics. The partitioning
    key also includes the movie id, which spreads a very frequent term over several files. A sentinel row with a
    null term marks a movie as indexed, even if its description has no terms.

    A movie's postings can span as many files as it has terms, so removing it only writes a tombstone, which masks its
    postings in all earlier segments. Segments are compacted once the fraction of tombstoned movies exceeds
    ``max_hidden``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
        max_hidden: float = 0.25,
    ):
        self.tokenizer = tokenizer
        self._spark = spark
        self._segments = VersionStore(spark, path)
        self._tombstones = VersionStore(spark, f"{path}/tombstones")
        self._max_hidden = max_hidden

    def exists(self) -> bool:
        return self._segments.latest() is not None

    def update(self, descriptions: DataFrame) -> None:
        """Index the descriptions that are not indexed yet."""
        terms = array_append(
            self.tokenizer.terms(coalesce("description", lit(""))), lit(None)
        ).alias("terms")
        with Scratch(self._spark) as scratch:
            # Range partitioning reads its input twice, so materialize the tokenized descriptions first.
            tokenized = scratch.save(
                repartition_if_small(self.lacking(descriptions), "movie_id").select(
                    terms, "movie_id"
                )
            )
            if not self.exists() or not tokenized.isEmpty():
                self._add_segment(
                    tokenized.select(explode("terms").alias("term"), "movie_id")
                )

    def lacking(self, descriptions: DataFrame) -> DataFrame:
        """Return the descriptions that are not indexed."""
        indexed = self._rows().filter(isnull("term"))
        return (
            descriptions.join(indexed, "movie_id", "left_anti")
            if self.exists()
            else descriptions
        )

    def remove(self, movies: DataFrame) -> None:
        """Soft-delete the postings for these ``movie_id`` values. The movies can be reindexed later."""
        indexed = (
            self._rows().filter(isnull("term")).join(movies, "movie_id", "left_semi")
        )
        if indexed.isEmpty():
            return
        tombstones = indexed.select("movie_id", lit(self._tombstones.generation()))
        self._tombstones.add(
            tombstones.toDF("removed_id", "last_generation").write.format("parquet")
        )
        sentinel_rows = self._read(self._segments, _POSTINGS_DDL).filter(isnull("term"))
        if (
            self._read(self._tombstones, _TOMBSTONES_DDL).count()
            > self._max_hidden * sentinel_rows.count()
        ):
            self.compact()

    def compact(self) -> None:
        """Merge all segments into one without the deleted postings, and clear the tombstones."""
        self._add_segment(self._rows(), self._segments.current())
        empty_df = create_literal_df(self._spark, [], _TOMBSTONES_DDL)
        self._tombstones.add(
            empty_df.write.format("parquet"), self._tombstones.current()
        )

    def postings(self) -> DataFrame:
        """Return all ``(term, movie_id)`` rows."""
        return self._rows().filter(isnotnull("term"))

    def covering(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for the given ``term`` values.

        A short list of terms is pushed down as a filter that skips files and pages. A long one would skip nothing,
        so the whole index is returned for the caller to join.
        """
        lookup_terms = [
            row.term
            for row in terms.select("term")
            .distinct()
            .limit(_MAX_PUSHDOWN_TERMS + 1)
            .collect()
        ]
        return (
            self.postings()
            if len(lookup_terms) > _MAX_PUSHDOWN_TERMS
            else self._rows().filter(col("term").isin(lookup_terms))
        )

    def _add_segment(self, postings: DataFrame, supersedes: Sequence[str] = ()) -> None:
        partitioned = postings.repartitionByRange(
            "term", "movie_id"
        ).sortWithinPartitions("term", "movie_id")
        segment = partitioned.withColumn(
            "generation", lit(self._tombstones.generation())
        )
        self._segments.add(segment.write.format("parquet"), supersedes)

    def _rows(self) -> DataFrame:
        df = self._read(self._segments, _POSTINGS_DDL)
        if self._tombstones.latest():
            is_deleted = expr(
                "movie_id = removed_id AND coalesce(generation, 0) <= last_generation"
            )
            df = df.join(
                self._read(self._tombstones, _TOMBSTONES_DDL), is_deleted, "left_anti"
            )
        return df.drop("generation")

    def _read(self, store: VersionStore, ddl: str) -> DataFrame:
        paths = store.current()
        return (
            self._spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], ddl)
        )
