"""Catalog summaries aggregated by genre, year, event, person and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from filmlake.operators.frames import union_all
from filmlake.operators.joins import join_skewed
from filmlake.plans.awards import (
    count_awards_per_movie,
    is_win,
    join_award_links,
    get_movies_with_wins,
)
from filmlake.schema import DIRECTOR
from filmlake.sources.catalog import Catalog

# Aggregation levels of the genre/year cube, indexed by Spark's grouping ID.
_GRAINS = ["genre_year", "genre", "year", "total"]


def genre_year_summary(catalog: Catalog) -> DataFrame:
    """Aggregate movie count, mean rating, mean length and wins by genre and year, with subtotals and a grand total."""
    movies = get_movies_with_wins(
        catalog, "genre", "release_year", "rating", "movie_length"
    )
    partial_aggs = movies.groupBy("genre", "release_year").agg(
        count("*").alias("movies"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("rated"),
        F.sum("movie_length").alias("length_sum"),
        count("movie_length").alias("timed"),
        F.sum("wins").alias("wins"),
    )
    return _with_subtotals(
        partial_aggs,
        F.sum("movies").alias("movie_count"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        try_divide(F.sum("length_sum"), F.sum("timed")).alias("mean_length"),
        F.sum("wins").alias("wins"),
    )


def people_per_genre_year(catalog: Catalog, precision_bits: int = 15) -> DataFrame:
    """Return the credit count and approximate distinct count of people by genre and year, with subtotals.

    Builds one HyperLogLog sketch per genre and year, then merges the sketches for subtotals. The standard error is
    about ``1.04 / sqrt(2 ** precision_bits)``: 0.6% by default.
    """
    movies = catalog.movies.select("movie_id", "genre", "release_year")
    credits = join_skewed(
        catalog.credits.select("person_id", "movie_id"),
        movies,
        "movie_id",
        ["person_id"],
    )
    partial_aggs = credits.groupBy("genre", "release_year").agg(
        count("*").alias("credits"),
        hll_sketch_agg(xxhash64("person_id"), precision_bits).alias("people"),
    )
    return _with_subtotals(
        partial_aggs,
        F.sum("credits").alias("credit_count"),
        hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
    )


def _with_subtotals(partial_aggs: DataFrame, *measures: Column) -> DataFrame:
    """Cube rows that are pre-aggregated by genre and year; cubing the raw rows would expand each one into four."""
    grain = lit(_GRAINS)[grouping_id().cast("int")].alias("grain")
    cube = partial_aggs.cube("genre", "release_year").agg(grain, *measures)
    return cube.select(
        "grain", *(column for column in cube.columns if column != "grain")
    )


def length_quantiles(
    catalog: Catalog,
    percentiles: tuple[int, ...] = (25, 50, 75, 95),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate running time percentiles per genre using a mergeable sketch with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        "movie_length", [pct / 100 for pct in percentiles], accuracy
    )
    movies_with_length = catalog.movies.filter(isnotnull("movie_length"))
    genre_stats = movies_with_length.groupBy("genre").agg(
        count("*").alias("movie_count"), quantiles.alias("lengths")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "lengths")).alias(
        "pct", "length_minutes"
    )
    return genre_stats.select("*", by_percentile).select(
        "genre", "pct", "movie_count", "length_minutes"
    )


def award_event_summary(catalog: Catalog) -> DataFrame:
    """Summarize each event's award links to catalog movies, its win rate and the mean rating of its winners."""
    links = join_award_links(
        catalog,
        catalog.awards.select("award_id", "event_name", is_win().alias("is_win")),
    )
    counts_per_movie = links.groupBy("event_name", "movie_id").agg(
        count("*").alias("movie_links"), count_if("is_win").alias("movie_wins")
    )
    counts_with_ratings = counts_per_movie.join(
        catalog.movies.select("movie_id", "rating"), "movie_id"
    )
    # Add a zero-count row per award so that events with no links still appear in the result.
    zero_counts = catalog.awards.select(
        "event_name", lit(0).alias("movie_links"), lit(0).alias("movie_wins")
    )
    has_won = col("movie_wins") > 0
    return (
        union_all([counts_with_ratings, zero_counts])
        .groupBy("event_name")
        .agg(
            F.sum("movie_links").alias("links"),
            F.sum("movie_wins").alias("wins"),
            try_divide(F.sum("movie_wins"), F.sum("movie_links")).alias("win_rate"),
            count("movie_id").alias("movie_count"),
            count_if(has_won).alias("winning_movies"),
            avg(when(has_won, col("rating"))).alias("winner_rating"),
        )
    )


def person_careers(catalog: Catalog) -> DataFrame:
    """Summarize each person's credits on catalog movies: counts, active years, mean rating, wins and best movie."""
    movies = get_movies_with_wins(catalog, "release_year", "rating")
    rating_desc_key = when(isnotnull("rating"), struct(-col("rating"), "movie_id"))
    careers = (
        join_skewed(catalog.credits, movies, "movie_id", spread_by=["person_id"])
        .groupBy("person_id")
        .agg(
            count("*").alias("credit_count"),
            count_if(col("role_name") == DIRECTOR).alias("movies_directed"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            avg("rating").alias("mean_rating"),
            F.sum("wins").alias("wins"),
            F.min(rating_desc_key)["movie_id"].alias("best_movie_id"),
        )
    )
    return catalog.people.join(careers, "person_id", "left").fillna(
        0, ["credit_count", "movies_directed", "wins"]
    )


def movie_profiles(catalog: Catalog) -> DataFrame:
    """Build one denormalized record per movie with its description, nested ``credited`` people and award counts.

    Directors are listed first. Names come from the actors table, falling back to the directors table.
    """
    actor_names = catalog.actors.selectExpr(
        "actor_id AS person_id", "full_name AS actor_name"
    )
    director_names = catalog.directors.selectExpr(
        "director_id AS person_id", "full_name AS director_name"
    )
    names = actor_names.join(director_names, "person_id", "full").select(
        "person_id", coalesce("actor_name", "director_name").alias("full_name")
    )
    credits_with_names = join_skewed(
        catalog.credits, names, "person_id", spread_by=["movie_id"], how="left"
    )
    person = struct("person_id", "full_name", "role_name")
    is_director = col("role_name").eqNullSafe(DIRECTOR)
    people = concat(
        *(
            sort_array(collect_list(when(cond, person)))
            for cond in (is_director, ~is_director)
        )
    )
    credits_per_movie = credits_with_names.groupBy("movie_id").agg(
        people.alias("credited")
    )
    return (
        catalog.movies.join(catalog.descriptions, "movie_id", "left")
        .join(credits_per_movie, "movie_id", "left")
        .join(count_awards_per_movie(catalog), "movie_id", "left")
        .withColumn("credited", coalesce("credited", array()))
        .fillna(0, ["award_count", "wins"])
    )
