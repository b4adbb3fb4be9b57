"""Award and win counts. A win is a link from a movie to a stored award whose outcome is ``Winner``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from filmlake.operators.joins import join_skewed
from filmlake.schema import WINNER
from filmlake.sources.catalog import Catalog


def is_win() -> Column:
    return col("outcome") == WINNER


def join_award_links(
    catalog: Catalog, awards: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the catalogue's movie-award links to ``awards``. Orphaned links to missing awards are never counted."""
    return join_skewed(
        catalog.movie_awards, awards, "award_id", spread_by=["movie_id"], how=how
    )


def count_wins_per_movie(catalog: Catalog, event: str | None = None) -> DataFrame:
    """Count ``wins`` for each movie that has at least one, optionally filtered to a single event.

    Aggregating before any join with credits avoids a people-by-awards fan-out.
    """
    winning_awards = catalog.awards.filter(is_win())
    if event is not None:
        winning_awards = winning_awards.filter(col("event_name") == event)
    links = join_award_links(catalog, winning_awards.select("award_id"), "left_semi")
    return links.groupBy("movie_id").agg(count("*").alias("wins"))


def count_awards_per_movie(catalog: Catalog) -> DataFrame:
    """Return ``award_count`` (all outcomes) and ``wins`` for each movie that has an award."""
    links = join_award_links(
        catalog, catalog.awards.select("award_id", is_win().alias("is_win"))
    )
    return links.groupBy("movie_id").agg(
        count("*").alias("award_count"), count_if("is_win").alias("wins")
    )


def get_movies_with_wins(catalog: Catalog, *columns: str) -> DataFrame:
    """Return every movie's id, the given columns and its ``wins``, defaulting to 0."""
    movies = catalog.movies.select("movie_id", *columns)
    return movies.join(count_wins_per_movie(catalog), "movie_id", "left").fillna(
        {"wins": 0}
    )
