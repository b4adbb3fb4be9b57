"""Rankings computed across all genres, years or events at once, ready for pagination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from filmlake.operators.ranking import number_rows, page_index, top_k_per_group
from filmlake.plans import questions
from filmlake.plans.awards import is_win, join_award_links
from filmlake.plans.questions import (
    GOOD_RATING,
    MIN_CREDITS,
    MIN_WINS,
    MOVIES_PER_EVENT,
    TITLES_PER_PAGE,
)
from filmlake.sources.catalog import Catalog


def browse_titles(catalog: Catalog, page_size: int = TITLES_PER_PAGE) -> DataFrame:
    """Paginate all movies by title, adding ``place`` and ``page_number``."""
    page_number = page_index(col("place"), page_size)
    ranked = number_rows(
        catalog.movies.select("movie_id", "title"), questions.order_by_title()
    )
    return ranked.withColumn("page_number", page_number)


def top_genres_by_year(
    catalog: Catalog, min_rating: float = GOOD_RATING, k: int = 3
) -> DataFrame:
    """Return each year's top ``k`` genres by number of well-rated movies, with their share of that year's total."""
    movies = catalog.movies.filter(
        (col("rating") >= min_rating) & isnotnull("release_year")
    )
    counts = movies.groupBy("release_year", "genre").agg(
        count("*").alias("number_of_movies")
    )
    totals = counts.groupBy("release_year").agg(
        F.sum("number_of_movies").alias("year_total")
    )
    top_genres = top_k_per_group(
        counts, ["release_year"], [desc("number_of_movies"), "genre"], k
    )
    share = (col("number_of_movies") / col("year_total")).alias("year_share")
    return top_genres.join(totals, "release_year").select(
        "release_year", "place", "genre", "number_of_movies", share
    )


def winning_movies_per_genre(
    catalog: Catalog,
    min_rating: float = GOOD_RATING,
    min_wins: int = MIN_WINS,
    page_size: int = TITLES_PER_PAGE,
) -> DataFrame:
    """Paginate each genre's movies that meet ``min_rating`` and ``min_wins``, ordered by title."""
    page_number = page_index(col("place"), page_size).alias("page_number")
    movies = questions.winning_movies(catalog, min_rating, min_wins).dropna(
        subset="genre"
    )
    ranked = number_rows(
        movies.select("genre", "movie_id", "title", "wins"),
        questions.order_by_title(),
        ["genre"],
    )
    return ranked.select("genre", "place", page_number, "movie_id", "title", "wins")


def winning_movies_per_event(catalog: Catalog, k: int = MOVIES_PER_EVENT) -> DataFrame:
    """Return the top ``k`` catalog movies by wins at each event, excluding null event names."""
    won_awards = catalog.awards.filter(is_win() & isnotnull("event_name")).select(
        "award_id", "event_name"
    )
    wins = (
        join_award_links(catalog, won_awards)
        .groupBy("event_name", "movie_id")
        .agg(count("*").alias("wins"))
    )
    wins_with_titles = wins.join(
        catalog.movies.select("movie_id", col("title").alias("movie_name")), "movie_id"
    )
    top_movies = top_k_per_group(
        wins_with_titles, ["event_name"], questions.order_by_wins("movie_id"), k
    )
    return top_movies.select("event_name", "place", "movie_id", "movie_name", "wins")


def director_leaderboard(catalog: Catalog, min_credits: int = MIN_CREDITS) -> DataFrame:
    """Rank all directors with at least ``min_credits`` credits by mean rating, highest first."""
    return number_rows(
        questions.experienced_directors(catalog, min_credits),
        [desc("mean_rating"), "director_id"],
    )
