"""User-facing catalog queries. Keyword search is in :mod:`filmlake.plans.search`.

Each function validates its arguments before reading any data, and ranks its rows in ``place`` with a unique
tiebreaker, so results are deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc

from filmlake.functions.numbers import exact_mean
from filmlake.functions.text import collate_alphabetically
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import number_rows, top_k
from filmlake.plans.awards import count_awards_per_movie, count_wins_per_movie
from filmlake.rules import EVENTS, GENRES, require_ages, require_choice
from filmlake.schema import DIRECTOR
from filmlake.sources.catalog import Catalog

# Default lower bounds for release year, rating, award wins and director credits.
RECENT_YEAR = 2017
GOOD_RATING = 7.0
MIN_WINS = 3
MIN_CREDITS = 5

# Default row limits for query results.
TITLES_PER_PAGE = 10
ACTORS_PER_ANSWER = 20
MOVIES_PER_EVENT = 5


def order_by_title() -> list[Column | str]:
    """Return sort keys that order movies alphabetically by title, breaking ties by ``movie_id``."""
    return [collate_alphabetically("title"), "movie_id"]


def order_by_wins(id_column: str) -> list[Column | str]:
    """Return sort keys that order by wins descending, breaking ties by ``id_column``."""
    return [desc("wins"), id_column]


def top_genres(
    catalog: Catalog,
    min_year: int = RECENT_YEAR,
    min_rating: float = GOOD_RATING,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` genres by number of recent, well-rated movies."""
    return top_genres_from_movies(catalog.movies, min_year, min_rating, k)


def top_genres_from_movies(
    movies: DataFrame,
    min_year: int = RECENT_YEAR,
    min_rating: float = GOOD_RATING,
    k: int = 3,
) -> DataFrame:
    """Compute :func:`top_genres` from a movies DataFrame instead of a catalog."""
    recent_movies = movies.filter(
        (col("release_year") >= min_year) & (col("rating") >= min_rating)
    )
    counts = recent_movies.groupBy("genre").agg(count("*").alias("number_of_movies"))
    return top_k(counts, [desc("number_of_movies"), "genre"], k)


def winning_movies_in_genre(
    catalog: Catalog,
    genre: str,
    min_rating: float = GOOD_RATING,
    min_wins: int = MIN_WINS,
    k: int = TITLES_PER_PAGE,
    offset: int = 0,
    genres: tuple[str, ...] = GENRES,
) -> DataFrame:
    """Return one page of a genre's movies that meet ``min_rating`` and ``min_wins``, ordered by title."""
    require_choice("genre", genre, genres)
    movies = winning_movies(catalog, min_rating, min_wins).filter(col("genre") == genre)
    return top_k(movies.select("movie_id", "title"), order_by_title(), k, offset)


def avg_length_by_genre(
    catalog: Catalog, min_rating: float = GOOD_RATING, min_awards: int = 3
) -> DataFrame:
    """Return the mean running time per genre of well-rated movies with at least ``min_awards`` awards, won or not."""
    award_counts = count_awards_per_movie(catalog).filter(
        col("award_count") >= min_awards
    )
    movies = catalog.movies.filter(col("rating") >= min_rating).join(
        award_counts, "movie_id", "left_semi"
    )
    avg_lengths = movies.groupBy("genre").agg(
        avg("movie_length").alias("avg_length_minutes")
    )
    ranked = number_rows(avg_lengths, [collate_alphabetically("genre"), "genre"])
    return ranked.select(col("place").cast("int"), "genre", "avg_length_minutes")


def rank_directors(
    catalog: Catalog, min_credits: int = MIN_CREDITS, k: int = 5, ascending: bool = True
) -> DataFrame:
    """Rank directors with at least ``min_credits`` credits by the mean rating of the movies they directed.

    Returns the ``k`` lowest rated by default; pass ``ascending=False`` for the highest rated.
    """
    directors = experienced_directors(catalog, min_credits).select(
        "director_id", "full_name", "mean_rating"
    )
    return top_k(
        directors,
        [asc("mean_rating") if ascending else desc("mean_rating"), "director_id"],
        k,
    )


def winning_actors_by_age(
    catalog: Catalog,
    min_age: float,
    max_age: float,
    min_wins: int = MIN_WINS,
    k: int = ACTORS_PER_ANSWER,
) -> DataFrame:
    """Return the top ``k`` actors in an age range by their movies' total wins. A reversed range returns no rows."""
    require_ages(min_age, max_age)
    actors = winning_actors(catalog, min_wins).filter(
        col("age").between(min_age, max_age)
    )
    return top_k(
        actors.select("actor_id", "full_name", "wins"), order_by_wins("actor_id"), k
    )


def winning_movies_at_event(
    catalog: Catalog,
    event: str,
    k: int = MOVIES_PER_EVENT,
    events: tuple[str, ...] = EVENTS,
) -> DataFrame:
    """Return the top ``k`` movies by wins at the given event."""
    require_choice("event", event, events)
    winners = catalog.movies.join(count_wins_per_movie(catalog, event), "movie_id")
    return top_k(
        winners.select("movie_id", col("title").alias("movie_name"), "wins"),
        order_by_wins("movie_id"),
        k,
    )


def winning_movies(
    catalog: Catalog, min_rating: float = GOOD_RATING, min_wins: int = MIN_WINS
) -> DataFrame:
    """Return the movies that meet ``min_rating`` and ``min_wins``, with a ``wins`` column."""
    winners = count_wins_per_movie(catalog).filter(col("wins") >= min_wins)
    return catalog.movies.filter(col("rating") >= min_rating).join(winners, "movie_id")


def winning_actors(catalog: Catalog, min_wins: int = MIN_WINS) -> DataFrame:
    """Return actors with at least ``min_wins`` total ``wins`` across the movies that credit them in any role."""
    credits = catalog.credits.select(col("person_id").alias("actor_id"), "movie_id")
    credited_wins = join_skewed(
        credits, count_wins_per_movie(catalog), "movie_id", spread_by=["actor_id"]
    )
    win_totals = credited_wins.groupBy("actor_id").agg(F.sum("wins").alias("wins"))
    return catalog.actors.join(win_totals.filter(col("wins") >= min_wins), "actor_id")


def experienced_directors(
    catalog: Catalog, min_credits: int = MIN_CREDITS
) -> DataFrame:
    """Return directors with at least ``min_credits`` credits in any role who directed a movie in the catalog.

    Adds ``credit_count``, ``movies_directed`` and the ``mean_rating`` of the movies they directed.
    """
    credits = catalog.credits.withColumnRenamed("person_id", "director_id")
    credit_counts = credits.groupBy("director_id").agg(count("*").alias("credit_count"))
    directed_movies = join_skewed(
        credits.filter(col("role_name") == DIRECTOR),
        catalog.movies.select("movie_id", "rating"),
        "movie_id",
        spread_by=["director_id"],
    )
    director_stats = directed_movies.groupBy("director_id").agg(
        count("*").alias("movies_directed"),
        exact_mean(col("rating")).alias("mean_rating"),
    )
    experienced = catalog.directors.join(
        credit_counts.filter(col("credit_count") >= min_credits), "director_id"
    )
    return experienced.join(director_stats, "director_id")
