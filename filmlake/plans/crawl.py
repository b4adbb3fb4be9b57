"""Crawl queries: listed movies, pending requests, and differences from the catalogue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from filmlake.operators.frames import union_all
from filmlake.operators.ranking import first_per_key, last_per_key
from filmlake.plans import loading
from filmlake.rules import (
    DEFAULT_RULES,
    FIRST_YEAR,
    LAST_YEAR,
    MOVIES_PER_YEAR,
    LoadRules,
)
from filmlake.schema import MOVIES, RESPONSE_ORDER
from filmlake.sources import payloads
from filmlake.sources.service import MOVIE_KINDS
from filmlake.workspace import materialize


def build_work_list(
    responses: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    per_year: int = MOVIES_PER_YEAR,
) -> DataFrame:
    """Return the first ``per_year`` movies on each year's first listing page, numbered by ``list_order``.

    If a page was fetched more than once, the first valid response is used. Entries with a null id count
    towards the limit but are dropped from the result.
    """
    years = [str(year) for year in range(first_year, last_year + 1)]
    first_pages = responses.filter(col("request_key").isin(years) & (col("page") == 0))
    listings = payloads.listings(first_pages).filter(payloads.has_ok_status())
    listings = listings.select(
        "listing_year", "seq", F.slice("movie_ids", 1, per_year).alias("movie_ids")
    )
    entries = first_per_key(listings, ["listing_year"], ["seq"]).select(
        "listing_year", posexplode("movie_ids").alias("pos", "movie_id")
    )
    # The unpartitioned window is bounded at years x per_year rows, regardless of crawl size.
    list_order = (
        row_number().over(Window.orderBy("listing_year", "pos")).cast("bigint") - 1
    )
    return entries.dropna(subset="movie_id").withColumn("list_order", list_order)


def get_listed_movie_ids(responses: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values across all pages of all year listings."""
    return (
        payloads.explode_listings(payloads.listings(responses))
        .select("movie_id")
        .dropna()
        .distinct()
    )


def get_listing_order(responses: DataFrame) -> DataFrame:
    """Return a sort key (``turn``) per listed ``movie_id``: its first entry by year, page, response and position."""
    entries = payloads.explode_listings(payloads.listings(responses)).dropna(
        subset="movie_id"
    )
    return entries.groupBy("movie_id").agg(
        F.min(struct("listing_year", "page", "seq", "pos")).alias("turn")
    )


def get_cast_person_ids(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct ``person_id`` values that cast responses contribute to the catalogue."""
    return loading.build_people_rows(
        loading.billed_roles(payloads.casts(responses), rules), rules
    ).kept


def build_movie_requests(movies: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``request_key`` of the three requests required for each movie."""
    return movies.select(
        explode(lit(list(MOVIE_KINDS))).alias("kind"),
        col("movie_id").alias("request_key"),
    )


def find_pending_requests(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the requests for listed movies and referenced people that have no valid first page yet.

    An empty cast or awards response is valid; an empty movie or person response is not. ``attempts`` counts
    the responses received, and ``last_seq`` identifies the latest one.
    """
    return find_pending_in_ledgers(build_request_ledger(responses, rules))


def build_request_ledger(
    responses: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per required or attempted request, with ``wanted`` and ``settled`` flags and its attempts."""
    first_pages = responses.filter(
        (col("page") == 0) & col("kind").isin(*MOVIE_KINDS, "person")
    )
    attempts = payloads.with_status(first_pages).select(
        "kind", "request_key", "seq", _completes_request().alias("settles")
    )
    return _aggregate_ledger(
        attempts, get_required_requests(responses, payloads.casts(responses), rules)
    )


def get_required_requests(
    responses: DataFrame, casts: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the requests for movies listed in ``responses`` and people referenced in the decoded ``casts``."""
    people = loading.build_people_rows(loading.billed_roles(casts, rules), rules).kept
    person_requests = people.selectExpr("'person' AS kind", "person_id AS request_key")
    return union_all(
        [build_movie_requests(get_listed_movie_ids(responses)), person_requests]
    )


def get_completed_requests(decoded_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Return the requests whose decoded responses include a valid first page. May contain duplicates."""
    first_pages = union_all(
        decoded_by_kind[kind]
        .filter("page = 0")
        .select(lit(kind).alias("kind"), "movie_id", "status")
        for kind in MOVIE_KINDS
    )
    person_requests = (
        decoded_by_kind["person"]
        .filter("settles")
        .selectExpr("'person' AS kind", "person_id AS request_key")
    )
    return (
        first_pages.filter(_completes_request())
        .selectExpr("kind", "movie_id AS request_key")
        .union(person_requests)
    )


def ledger_of(wanted: DataFrame, responses: DataFrame) -> DataFrame:
    """Like :func:`build_request_ledger`, for ``wanted`` requests known to be pending. Reads no response bodies."""
    attempts = responses.filter("page = 0").select(
        "kind", "request_key", "seq", lit(False).alias("settles")
    )
    return _aggregate_ledger(
        attempts.join(wanted, ["kind", "request_key"], "left_semi"), wanted
    )


def _completes_request() -> Column:
    return payloads.has_ok_status() | (
        col("kind").isin("cast", "awards") & (col("status") == payloads.EMPTY)
    )


def _aggregate_ledger(attempts: DataFrame, wanted: DataFrame) -> DataFrame:
    return (
        union_all([attempts, wanted])
        .groupBy("kind", "request_key")
        .agg(
            bool_or(isnull("seq")).alias("wanted"),
            count_distinct("seq").alias("attempts"),
            F.max("seq").alias("last_seq"),
            bool_or("settles").alias("settled"),
        )
    )


def find_pending_in_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Like :func:`find_pending_requests`, but from a crawl's partial ledgers, which must not share a ``seq``."""
    agg_funcs = {
        "wanted": bool_or,
        "attempts": F.sum,
        "last_seq": F.max,
        "settled": bool_or,
    }
    by_request = union_all(ledgers).groupBy("kind", "request_key")
    merged = by_request.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    return merged.filter("wanted AND settled IS NOT TRUE").drop("wanted", "settled")


def get_person_versions(responses: DataFrame) -> DataFrame:
    """Return each distinct name and birth date per person, with its response count and first occurrence."""
    persons = (
        payloads.persons(responses)
        .filter(payloads.has_ok_status())
        .drop("status")
        .distinct()
    )
    versions = persons.groupBy("person_id", "full_name", "birth_date").agg(
        count("*").alias("responses"), F.min(struct(*RESPONSE_ORDER)).alias("first")
    )
    return versions.withColumns(
        {"first_seq": col("first.seq"), "first_page": col("first.page")}
    ).drop("first")


def find_changed_movies(
    responses: DataFrame, movies: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the stored movies that differ from their latest valid response, with the changed columns.

    ``below_gate`` flags movies whose rating no longer passes the load threshold.
    """
    details = (
        payloads.movie_details(responses)
        .filter(payloads.has_ok_status())
        .withColumn("genre", get("genres", 0))
    )
    latest = last_per_key(
        details.select(*RESPONSE_ORDER, *MOVIES.columns), MOVIES.key, RESPONSE_ORDER
    )
    differences = [
        when(~col(f"stored.{column}").eqNullSafe(col(f"crawled.{column}")), column)
        for column in MOVIES.value_columns
    ]
    joined = movies.alias("stored").join(latest.alias("crawled"), "movie_id")
    return joined.select(
        "movie_id",
        array_compact(array(*differences)).alias("changed_columns"),
        col("stored.rating").alias("stored_rating"),
        col("crawled.rating").alias("crawled_rating"),
        (col("crawled.rating") <= rules.rating_above)
        .eqNullSafe(True)
        .alias("below_gate"),
    ).filter(array_size("changed_columns") > 0)


def find_downgraded_movies(
    responses: DataFrame, movies: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return stored movies rated at or below the threshold in their latest valid response, with both ratings."""
    ratings = (
        payloads.movie_details(responses)
        .filter(payloads.has_ok_status())
        .select(*RESPONSE_ORDER, "movie_id", "rating")
    )
    downgraded = last_per_key(ratings, MOVIES.key, RESPONSE_ORDER).filter(
        col("rating") <= rules.rating_above
    )
    stored = movies.selectExpr("movie_id", "rating AS stored_rating")
    return stored.join(
        downgraded.selectExpr("movie_id", "rating AS crawled_rating"), "movie_id"
    )


def count_genre_pairs(responses: DataFrame) -> DataFrame:
    """Count the movies for each genre pair and compute the pair's co-occurrence ``lift``.

    A movie's genres come from its first response with a non-empty genre list. Movies are pre-aggregated by
    genre set, so pairs are generated once per set instead of once per movie.
    """
    genre_set = array_sort(array_distinct(array_compact("genres"))).alias("genres")
    response_genres = payloads.movie_details(responses).select(
        "movie_id", *RESPONSE_ORDER, genre_set
    )
    movie_genres = first_per_key(
        response_genres.filter(array_size("genres") > 0), ["movie_id"], RESPONSE_ORDER
    )
    set_counts = materialize(
        movie_genres.groupBy("genres").agg(count("*").alias("movies"))
    )

    exploded = set_counts.select("*", posexplode("genres").alias("pos", "genre_a"))
    later_genres = F.slice("genres", col("pos") + 2, array_size("genres"))
    pairs = exploded.select("genre_a", explode(later_genres).alias("genre_b"), "movies")
    pair_counts = pairs.groupBy("genre_a", "genre_b").agg(
        F.sum("movies").alias("movie_count")
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("movies").cast("double"))
    total_movies = set_counts.agg(F.sum("movies").cast("double")).scalar()
    lift = col("movie_count") * total_movies / (col("movies_a") * col("movies_b"))
    return (
        pair_counts.join(genre_counts.toDF("genre_a", "movies_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "movies_b"), "genre_b")
        .select("genre_a", "genre_b", "movie_count", lift.alias("lift"))
    )
