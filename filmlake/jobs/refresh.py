"""Upsert and retire stored movies, which insert-only loads never update."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from filmlake.operators.constraints import filter_accepted
from filmlake.operators.frames import create_literal_df
from filmlake.operators.ranking import last_per_key
from filmlake.plans.crawl import find_downgraded_movies
from filmlake.plans.loading import build_movie_candidates
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import CREDITS, DESCRIPTIONS, MOVIES, RESPONSE_ORDER
from filmlake.sources.catalog import Catalog
from filmlake.sources.payloads import movie_details
from filmlake.sources.tables import append_new
from filmlake.workspace import Scratch, materialize


def upsert_movies(
    responses: DataFrame, catalog: Catalog, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert each movie from its latest valid response.

    No movies are deleted. Only files containing an updated movie are rewritten, and the change is committed
    atomically, so an interruption loses no rows. Returns the table with a ``change_type`` of ``inserted``,
    ``updated`` or ``unchanged``.
    """
    catalog.create(MOVIES)
    existing = catalog.movies
    accepted = filter_accepted(build_movie_candidates(movie_details(responses), rules))
    latest = last_per_key(accepted, MOVIES.key, RESPONSE_ORDER)

    values = struct(*MOVIES.value_columns)
    joined = latest.join(
        existing.select("movie_id", values.alias("stored")), "movie_id", "left"
    )
    change_type = (
        when(isnull("stored"), "inserted").otherwise("updated").alias("change_type")
    )
    changes = materialize(
        joined.filter(~values.eqNullSafe(col("stored"))).select(
            *MOVIES.columns, change_type
        )
    )

    if not changes.isEmpty():
        catalog.delete(
            MOVIES, changes.select("movie_id"), adding=changes.drop("change_type")
        )
    labelled = catalog.movies.join(
        changes.select("movie_id", "change_type"), "movie_id", "left"
    )
    return labelled.fillna({"change_type": "unchanged"})


def retire_movies(
    responses: DataFrame, catalog: Catalog, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Delete movies rated too low in their latest response, cascading to their descriptions, credits and postings.

    People and award links are retained. The ids and the old and new ratings are appended to ``retired_movies`` in the
    catalogue directory. Only files containing a retired movie are rewritten; the word index just records tombstones.
    Each table is committed atomically and movies are deleted last, so the job is safe to rerun after an interruption.

    Returns ``table_name``, ``stored_rows``, ``removed_rows`` and ``total_rows``.
    """
    before = _sizes(catalog)
    with Scratch(catalog.spark) as scratch:
        retired = scratch.save(find_downgraded_movies(responses, catalog.movies, rules))
        append_new(retired, f"{catalog.path}/retired_movies", retired.columns)
        for child_table in (CREDITS, DESCRIPTIONS):
            catalog.delete(child_table, retired.select("movie_id"))
        if catalog.word_index.exists():
            catalog.word_index.remove(retired)
            catalog.index_descriptions()
        catalog.delete(MOVIES, retired.select("movie_id"))
    counts = [
        (name, before[name], before[name] - total, total)
        for name, total in _sizes(catalog).items()
    ]
    ddl = "table_name string, stored_rows long, removed_rows long, total_rows long"
    return create_literal_df(catalog.spark, counts, ddl)


def _sizes(catalog: Catalog) -> dict[str, int]:
    row_counts = dict(catalog.row_counts([MOVIES, DESCRIPTIONS, CREDITS]).collect())
    return row_counts | {"postings": catalog.word_index.postings().count()}
