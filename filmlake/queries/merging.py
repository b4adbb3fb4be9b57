"""Queries that merge the crawl into a copy of the existing catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from filmlake import schema
from filmlake.jobs import load, refresh, repair
from filmlake.jobs.decoding import DecodedCrawl
from filmlake.operators.frames import union_labelled
from filmlake.queries.inputs import get_landing, read_responses, create_writable_copy
from filmlake.schema import CATALOG_TABLES, Table
from filmlake.sources.service import ReplaySource
from filmlake.sources.tables import read_table
from filmlake.workspace import new_temp_path, run_concurrently


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl into all eight tables, then rerun the merge to confirm that it is idempotent."""
    landing = get_landing(spark, data_dir)
    catalog = create_writable_copy(spark, data_dir, *CATALOG_TABLES)
    with DecodedCrawl(landing.read()) as crawl:
        first_run = load.merge_catalog(crawl, catalog)
        second_run = load.merge_catalog(crawl, catalog)
    return first_run.join(
        second_run.selectExpr("table_name", "added_rows AS added_again"), "table_name"
    )


def refetch_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch missing responses, merge them along with the crawl, and count the rows recovered by the refetch."""
    source = ReplaySource(read_table(spark, data_dir, schema.REFETCHED_RESPONSES))
    catalog, baseline = (
        create_writable_copy(spark, data_dir, *CATALOG_TABLES) for _ in range(2)
    )
    with DecodedCrawl(read_responses(spark, data_dir)) as crawl:
        run_repair = partial(
            repair.refetch_and_merge,
            crawl,
            source,
            catalog,
            new_temp_path(spark, "repair"),
        )
        repaired, unrepaired = run_concurrently(
            spark, [run_repair, partial(load.merge_responses, crawl, baseline)]
        )
    return repaired.row_counts.join(
        unrepaired.selectExpr("table_name", "added_rows AS anyway"), "table_name"
    ).select(
        *repaired.row_counts.columns,
        (col("added_rows") - col("anyway")).alias("recovered_rows"),
        lit(repaired.requests).cast("bigint").alias("requests"),
        lit(repaired.unsettled).cast("bigint").alias("unsettled"),
    )


def retire_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete movies whose crawled rating is too low, cascading to their descriptions, credits and postings."""
    catalog = create_writable_copy(
        spark, data_dir, schema.MOVIES, schema.DESCRIPTIONS, schema.CREDITS
    )
    catalog.index_descriptions()
    return refresh.retire_movies(read_responses(spark, data_dir), catalog)


def append_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crawl's new movies and return the movies table. Existing rows are not updated."""
    return _merge_table(spark, data_dir, schema.MOVIES)


def merge_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crawl's new awards, with IDs above the highest in use, and return the awards table."""
    return _merge_table(spark, data_dir, schema.AWARDS, schema.MOVIE_AWARDS)


def merge_movie_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl's award links and return the table. Links may reference existing or new award IDs."""
    return _merge_table(spark, data_dir, schema.MOVIE_AWARDS)


def merge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl's credits and return the table. Credits may reference existing or newly loaded parent rows."""
    return _merge_table(spark, data_dir, schema.CREDITS)


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl's latest movie values and return the movies table."""
    return refresh.upsert_movies(
        read_responses(spark, data_dir),
        create_writable_copy(spark, data_dir, schema.MOVIES),
    )


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the crawl's new descriptions to the inverted index, and count existing and added movies per term."""
    catalog = create_writable_copy(spark, data_dir, schema.MOVIES, schema.DESCRIPTIONS)
    catalog.index_descriptions()
    postings_before = catalog.word_index.postings()
    load.merge_tables(read_responses(spark, data_dir), catalog, [schema.DESCRIPTIONS])
    postings = union_labelled(
        {"before": postings_before, "after": catalog.word_index.postings()}, "state"
    )
    existing, total = (count_if(col("state") == state) for state in ("before", "after"))
    return postings.groupBy("term").agg(
        existing.alias("stored_movies"), (total - existing).alias("added_movies")
    )


def _merge_table(
    spark: SparkSession, data_dir: str, table: Table, *also_needed: Table
) -> DataFrame:
    """One row per key of the table as written after the merge, with ``is_new`` for the keys that it gained."""
    catalog = create_writable_copy(spark, data_dir, table, *table.parents, *also_needed)
    existing = catalog.read(table)
    load.merge_tables(read_responses(spark, data_dir), catalog, [table])
    # Merges only append files, so new rows can be identified without a join. Only award links may have duplicates.
    added_files = sorted(
        set(catalog.read(table).inputFiles()) - set(existing.inputFiles())
    )
    added = (
        spark.read.schema(table.ddl).parquet(*added_files)
        if added_files
        else existing.limit(0)
    )
    existing = existing.distinct() if table is schema.MOVIE_AWARDS else existing
    return existing.withColumn("is_new", lit(False)).union(
        added.withColumn("is_new", lit(True))
    )
