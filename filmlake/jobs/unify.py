"""Normalize label spellings and deduplicate awards, so exact-match filters miss no rows and wins are counted once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct

from filmlake.operators.frames import create_literal_df
from filmlake.operators.joins import join_skewed, anti_join_null_safe
from filmlake.plans.quality import label_spellings
from filmlake.schema import (
    AWARD_NATURAL_KEY,
    AWARDS,
    CREDITS,
    LABEL_COLUMNS,
    MOVIE_AWARDS,
    MOVIES,
    Table,
)
from filmlake.sources.catalog import Catalog
from filmlake.sources.revisions import Transform
from filmlake.sources.tables import append_new
from filmlake.workspace import Scratch, run_concurrently

UNIFIED_TABLES = (MOVIES, CREDITS, MOVIE_AWARDS, AWARDS)


def unify_labels(catalog: Catalog) -> DataFrame:
    """Normalize genres, events, outcomes and roles to their most common spelling, then deduplicate the awards.

    Duplicate awards keep their lowest id, and movie-award links are remapped and deduplicated. Only files containing
    affected rows are rewritten. The mappings are appended to ``replaced_spellings`` and ``replaced_award_ids`` in the
    catalogue directory. The awards table is updated last, so links are never orphaned and the job is safe to rerun
    after an interruption.

    Returns ``table_name``, ``stored_rows``, ``total_rows`` and ``changed_rows`` (rows matching no previous row).
    """
    with Scratch(catalog.spark) as scratch:
        variants = label_spellings(catalog).filter("spelling != usual_spelling")
        spellings = scratch.save(
            variants.select("column_name", "spelling", "usual_spelling")
        )
        normalize = partial(_normalize_spellings, spellings)
        id_mapping = scratch.save(_build_award_id_mapping(normalize(catalog.awards)))
        for name, mapping in (
            ("replaced_spellings", spellings),
            ("replaced_award_ids", id_mapping),
        ):
            append_new(mapping, f"{catalog.path}/{name}", mapping.columns)

        clean_table = partial(_normalize_table, catalog, scratch)
        remap_ids = partial(_replace_values, id_mapping, "award_id")
        steps = [
            (MOVIES, normalize),
            (CREDITS, normalize),
            (MOVIE_AWARDS, remap_ids, lambda links: links.distinct()),
        ]
        counts = run_concurrently(
            catalog.spark, (partial(clean_table, *step) for step in steps)
        )
        counts.append(clean_table(AWARDS, normalize, _deduplicate_awards))
    ddl = "table_name string, stored_rows long, total_rows long, changed_rows long"
    return create_literal_df(catalog.spark, counts, ddl)


def _replace_values(pairs: DataFrame, column: str, rows: DataFrame) -> DataFrame:
    """Replace values in ``column`` using ``pairs``, a two-column mapping from old value to new value."""
    joined = join_skewed(rows, pairs.toDF(column, "_new"), column, rows.columns, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*rows.columns)


def _normalize_spellings(spellings: DataFrame, rows: DataFrame) -> DataFrame:
    for column in filter(LABEL_COLUMNS.__contains__, rows.columns):
        rows = _replace_values(
            spellings.filter(col("column_name") == column).drop("column_name"),
            column,
            rows,
        )
    return rows


def _deduplicate_awards(awards: DataFrame) -> DataFrame:
    return awards.groupBy(*AWARD_NATURAL_KEY).agg(F.min("award_id").alias("award_id"))


def _build_award_id_mapping(awards: DataFrame) -> DataFrame:
    """Map each duplicate ``award_id`` to its canonical ``kept_id``. The struct join key makes the join null-safe."""
    natural_key = struct(*AWARD_NATURAL_KEY).alias("triple")
    canonical = _deduplicate_awards(awards).select(
        natural_key, col("award_id").alias("kept_id")
    )
    duplicates = join_skewed(
        awards.select(natural_key, "award_id"), canonical, "triple", ["award_id"]
    ).filter("award_id != kept_id")
    return duplicates.groupBy("award_id").agg(F.min("kept_id").alias("kept_id"))


def _normalize_table(
    catalog: Catalog,
    scratch: Scratch,
    table: Table,
    rewrite: Transform,
    merge: Transform | None = None,
) -> tuple:
    """Apply the row-wise transform ``rewrite`` to a table, then deduplicate the result with ``merge`` if given."""
    existing = catalog.read(table)
    row_struct = struct(*table.columns)
    dedup_key = struct(*AWARD_NATURAL_KEY) if table is AWARDS else row_struct

    def find_affected_rows(rows: DataFrame) -> DataFrame:
        rewritten = rewrite(rows.withColumn("_stored", row_struct))
        is_changed = row_struct != col("_stored")
        if merge is None:
            return rewritten.filter(is_changed)
        rewritten = rewritten.withColumn("_identity", dedup_key)
        groups = rewritten.groupBy("_identity").agg(
            ((count("*") > 1) | bool_or(is_changed)).alias("changes")
        )
        return join_skewed(
            rewritten,
            scratch.save(groups.filter("changes")),
            "_identity",
            ["_stored"],
            "left_semi",
        )

    def apply_changes(rows: DataFrame) -> DataFrame:
        return merge(rewrite(rows)) if merge else rewrite(rows)

    # An existing row that equals a written row shares its key, so it must have been in a superseded file.
    superseded, written = catalog.revise(table, find_affected_rows, apply_changes)
    changed = anti_join_null_safe(written, superseded, list(table.columns))
    return table.name, existing.count(), catalog.read(table).count(), changed.count()
