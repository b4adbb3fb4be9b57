"""Catalog maintenance queries: audits, clustering, imports and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    struct,
)

from filmlake import schema
from filmlake.jobs import audit, unify
from filmlake.operators.frames import union_labelled
from filmlake.plans import quality, summaries
from filmlake.plans.awards import is_win
from filmlake.plans.questions import GOOD_RATING
from filmlake.queries.inputs import create_empty_catalog, create_writable_copy
from filmlake.schema import CATALOG_TABLES, DIRECTOR, Table
from filmlake.sources.catalog import Catalog
from filmlake.sources.database import Database
from filmlake.sources.sql_dump import describe_dump, write_dump
from filmlake.sources.text_form import from_text_form, to_text_form
from filmlake.sources.versions import publish
from filmlake.workspace import new_temp_path, run_concurrently

JDBC_URL_SETTING = "spark.filmlake.jdbc.url"


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling references and unreferenced rows, and write the failing ids."""
    return audit.audit_catalog(
        Catalog(spark, data_dir), new_temp_path(spark, "failing-ids")
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or accents, which exact-match filters treat as distinct."""
    return quality.label_spellings(Catalog(spark, data_dir))


def unify_catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize label spellings and deduplicate awards in a copy of the catalog, and count the changes."""
    return unify.unify_labels(
        create_writable_copy(spark, data_dir, *unify.UNIFIED_TABLES)
    )


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested document per movie as JSON Lines and read the result back."""
    return publish(
        summaries.movie_profiles(Catalog(spark, data_dir)),
        new_temp_path(spark, "profiles"),
        "json",
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four tables clustered by their filter columns, and count the rows matching a typical filter in each."""
    filters = {
        schema.MOVIES: col("rating") >= GOOD_RATING,
        schema.AWARDS: is_win() & (col("event_name") == "BAFTA Awards"),
        schema.CREDITS: col("role_name") == DIRECTOR,
        schema.ACTORS: col("age").between(30, 50),
    }
    clustered_catalog = Catalog(spark, data_dir).copy_to(
        new_temp_path(spark, "catalog"), filters
    )
    counts = {}
    for table, predicate in filters.items():
        df = clustered_catalog.read(table)
        match_count = df.filter(predicate).agg(count("*").alias("matching_rows"))
        counts[table.name] = match_count.select(
            df.agg(count("*")).scalar().alias("total_rows"), "matching_rows"
        )
    return union_labelled(counts, "table_name")


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog over JDBC, read it back, and return per-table statistics.

    Uses the database at ``spark.filmlake.jdbc.url`` if set in the session, otherwise an embedded database.
    """
    database = _get_database(spark)
    database.export_catalog(Catalog(spark, data_dir))
    table_stats = {
        table.name: _compute_table_stats(database.read(table), table)
        for table in CATALOG_TABLES
    }
    return union_labelled(table_stats, "table_name")


def export_keyed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog twice with key constraints and indexes, and describe the resulting tables.

    The database is selected as in :func:`jdbc_roundtrip`.
    """
    database = _get_database(spark)
    rejects_catalog = create_empty_catalog(spark)
    for _ in range(2):
        database.export_with_keys(Catalog(spark, data_dir), rejects_catalog)
    return database.describe()


def dump_catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a MySQL dump that creates and populates all tables, then read it back and describe each table."""
    return describe_dump(
        spark,
        write_dump(
            Catalog(spark, data_dir),
            new_temp_path(spark, "dump"),
            create_empty_catalog(spark),
        ),
    )


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movies and actors as string columns, and return each number's stored text and parsed value."""
    catalog = Catalog(spark, data_dir)
    movies, actors = run_concurrently(
        spark,
        (
            partial(_extract_numeric_cells, catalog, t)
            for t in (schema.MOVIES, schema.ACTORS)
        ),
    )
    return union_labelled(movies | actors, "column_name")


def _get_database(spark: SparkSession) -> Database:
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return Database(spark, url) if url else Database.embedded(spark)


def _extract_numeric_cells(catalog: Catalog, table: Table) -> dict[str, DataFrame]:
    text_df = publish(
        to_text_form(catalog.read(table), table),
        new_temp_path(catalog.spark, f"{table.name}-as-text"),
    )
    typed_df = from_text_form(text_df.withColumn("text", struct(*table.columns)), table)
    return {
        column: typed_df.selectExpr(
            f"{table.key[0]} AS row_id",
            f"text.{column} AS stored_text",
            f"double({column}) AS parsed_value",
        )
        for column in table.columns
        if column not in table.text_columns
    }


def _compute_table_stats(df: DataFrame, table: Table) -> DataFrame:
    null_count = sum(count_if(isnull(column)) for column in table.columns)
    text_bytes = sum(
        coalesce(F.sum(octet_length(column)), lit(0)) for column in table.text_columns
    )
    return df.agg(
        count("*").alias("row_count"),
        null_count.alias("null_values"),
        text_bytes.alias("text_bytes"),
    )
