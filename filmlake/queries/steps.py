"""Individual load and query steps, each run in isolation over the full tables.

Use these to debug an unexpected job result by inspecting a single rule, join or aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    desc,
    get,
    isnotnull,
    length,
    when,
)

from filmlake import schema
from filmlake.functions.documents import parse_documents, reassemble_string
from filmlake.functions.numbers import age_in_year, birth_year_text
from filmlake.functions.text import collate_alphabetically, is_none_of, is_single_word
from filmlake.jobs.crawl import year_keys
from filmlake.operators import constraints, keys
from filmlake.operators.constraints import ForeignKey
from filmlake.operators.frames import union_all
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import number_rows, top_k, top_k_per_group
from filmlake.plans import loading
from filmlake.plans.awards import is_win, join_award_links, count_wins_per_movie
from filmlake.plans.questions import (
    GOOD_RATING,
    MIN_CREDITS,
    MIN_WINS,
    RECENT_YEAR,
    TITLES_PER_PAGE,
    order_by_title,
    order_by_wins,
)
from filmlake.queries.inputs import (
    read_keywords,
    read_user_requests,
    read_responses,
    create_writable_copy,
)
from filmlake.rules import DEFAULT_RULES, MOVIES_PER_YEAR
from filmlake.schema import (
    CATALOG_TABLES,
    DIRECTOR,
    ENTRY_ORDER,
    RESPONSE_ORDER,
    WRITER,
)
from filmlake.sources import payloads
from filmlake.sources.catalog import Catalog
from filmlake.sources.service import build_request_path

# Storage


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables in a movies-only catalog and return row counts. Existing movies must be preserved."""
    catalog = create_writable_copy(spark, data_dir, schema.MOVIES)
    for table in CATALOG_TABLES:
        catalog.create(table)
    return catalog.row_counts()


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people table after appending the crawl's requested person ids, except existing and overlong ones."""
    catalog = create_writable_copy(spark, data_dir, schema.PEOPLE)
    requested_ids = (
        read_responses(spark, data_dir)
        .filter(col("kind") == "person")
        .selectExpr("request_key AS person_id")
    )
    catalog.append_checked(schema.PEOPLE, requested_ids)
    return catalog.people


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table with its declared schema."""
    return Catalog(spark, data_dir).movies


# Projections and filters


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select movie title and length, aliased to their output column names. Duplicates are kept."""
    return Catalog(spark, data_dir).movies.selectExpr(
        "title AS movie_name", "movie_length AS length_minutes"
    )


def filter_rating_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie responses that pass the catalog's rating threshold."""
    details = payloads.movie_details(read_responses(spark, data_dir))
    return (
        details.filter(loading.passes_rating_threshold())
        .select(*RESPONSE_ORDER, "movie_id", "rating")
        .distinct()
    )


def filter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that meet both the release year and rating thresholds."""
    is_recent = col("release_year") >= RECENT_YEAR
    is_well_rated = col("rating") >= GOOD_RATING
    return Catalog(spark, data_dir).movies.filter(is_recent & is_well_rated)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose genre is Drama, ignoring case and accents, and flag exact matches."""
    dramas = Catalog(spark, data_dir).movies.filter(
        collate_alphabetically("genre") == "Drama"
    )
    return dramas.select(
        "movie_id", "genre", (col("genre") == "Drama").alias("is_exact")
    )


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actors aged 30 to 50, inclusive."""
    return Catalog(spark, data_dir).actors.filter(col("age").between(30, 50))


def filter_exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acting credits by excluding writer and director roles. Credits with no role name are kept."""
    return Catalog(spark, data_dir).credits.filter(
        is_none_of(col("role_name"), WRITER, DIRECTOR)
    )


def filter_blocked_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled award records, excluding parody awards whose name contains the blocked word."""
    return _award_records(spark, data_dir).filter(~loading.is_blocked())


def filter_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast and awards responses that contain at least one record."""
    responses = read_responses(spark, data_dir).filter(
        col("kind").isin("cast", "awards")
    )
    non_empty_responses = payloads.with_status(responses).filter(
        payloads.has_ok_status()
    )
    return non_empty_responses.select(*RESPONSE_ORDER, "kind", "request_key").distinct()


# Joins


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie-award link to its event, award and outcome."""
    catalog = Catalog(spark, data_dir)
    return join_award_links(catalog, catalog.awards)


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join directors to their movies through the directing credits."""
    catalog = Catalog(spark, data_dir)
    director_credits = catalog.credits.filter(col("role_name") == DIRECTOR).selectExpr(
        "person_id AS director_id", "movie_id"
    )
    credits_with_names = join_skewed(
        director_credits, catalog.directors, "director_id", spread_by=["movie_id"]
    )
    filmography = join_skewed(
        credits_with_names,
        catalog.movies,
        "movie_id",
        spread_by=["director_id"],
        probe=director_credits,
    )
    return filmography.select("director_id", "full_name", "movie_id", "title", "rating")


def join_semi_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with at least three wins."""
    catalog = Catalog(spark, data_dir)
    return catalog.movies.join(
        count_wins_per_movie(catalog).filter(col("wins") >= MIN_WINS),
        "movie_id",
        "left_semi",
    )


def join_semi_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directing credits of people with at least five credits in any role."""
    director_credits = Catalog(spark, data_dir).credits.filter(
        col("role_name") == DIRECTOR
    )
    return join_skewed(
        director_credits,
        agg_having(spark, data_dir),
        "person_id",
        ["movie_id"],
        "left_semi",
    )


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the top-billed people in the crawled casts to their fetched names."""
    responses = read_responses(spark, data_dir)
    people = loading.build_people_rows(
        loading.billed_roles(payloads.casts(responses))
    ).kept
    people_with_names = people.join(
        loading.select_best_person_responses(payloads.persons(responses)),
        "person_id",
        "left",
    )
    return people_with_names.select(
        "person_id", isnotnull("seq").alias("found"), "full_name"
    )


# Aggregations


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre."""
    return (
        Catalog(spark, data_dir)
        .movies.groupBy("genre")
        .agg(count("*").alias("number_of_movies"))
    )


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average running time per genre, ignoring null lengths."""
    return (
        Catalog(spark, data_dir)
        .movies.groupBy("genre")
        .agg(avg("movie_length").alias("avg_length_minutes"))
    )


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people with at least five credits."""
    counts = (
        Catalog(spark, data_dir)
        .credits.groupBy("person_id")
        .agg(count("*").alias("credit_count"))
    )
    return counts.filter(col("credit_count") >= MIN_CREDITS)


def agg_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of movies with a win, including ids missing from the movies table."""
    catalog = Catalog(spark, data_dir)
    return (
        join_award_links(catalog, catalog.awards.filter(is_win()), "left_semi")
        .select("movie_id")
        .distinct()
    )


def agg_dependent_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per director. Grouping by id keeps directors with the same name separate."""
    return (
        join_chain(spark, data_dir)
        .groupBy("director_id", "full_name")
        .agg(count("*").alias("movies_directed"))
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of actor and director ids."""
    catalog = Catalog(spark, data_dir)
    return (
        catalog.actors.select("actor_id")
        .union(catalog.directors.select("director_id"))
        .toDF("person_id")
        .distinct()
    )


# Ranking and sorting


def first_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 entries per year in crawl order, across all listing pages."""
    entries = payloads.explode_listings(
        payloads.deduplicate_responses(
            payloads.listings(read_responses(spark, data_dir))
        )
    )
    return top_k_per_group(entries, ["listing_year"], ENTRY_ORDER, MOVIES_PER_YEAR)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based surrogate keys to the crawled award categories in first-seen order."""
    records = payloads.explode_awards(
        payloads.award_pages(read_responses(spark, data_dir))
    )
    return keys.assign_surrogate_keys(
        records, ["event_name", "award"], ENTRY_ORDER, "category_id"
    )


def sort_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies alphabetically by title within each release year."""
    movies = Catalog(spark, data_dir).movies.select("release_year", "movie_id", "title")
    return number_rows(movies, order_by_title(), within=["release_year"])


def top_k_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five people with the most credits."""
    counts = (
        Catalog(spark, data_dir)
        .credits.groupBy("person_id")
        .agg(count("*").alias("credit_count"))
    )
    return top_k(counts, [desc("credit_count"), "person_id"], 5)


def limit_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of movies sorted by title."""
    movies = Catalog(spark, data_dir).movies.select("movie_id", "title")
    return top_k(movies, order_by_title(), TITLES_PER_PAGE, offset=TITLES_PER_PAGE)


def limit_ranked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty catalog movies with the most wins across all events."""
    catalog = Catalog(spark, data_dir)
    winners = catalog.movies.select("movie_id", "title").join(
        count_wins_per_movie(catalog), "movie_id"
    )
    return top_k(winners, order_by_wins("movie_id"), 20)


# Column expressions


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie response's requested id alongside the id in its JSON body."""
    responses = read_responses(spark, data_dir).filter(col("kind") == "movie")
    parsed, document = parse_documents(responses, "body")
    claimed_id = when(
        document.is_object(), reassemble_string(document.get("results.imdb_id"))
    ).alias("claimed_id")
    return parsed.select(
        *RESPONSE_ORDER, col("request_key").alias("movie_id"), claimed_id
    ).distinct()


def array_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first genre of each valid movie response, or null if it has none."""
    details = payloads.movie_details(read_responses(spark, data_dir)).filter(
        payloads.has_ok_status()
    )
    return details.select(
        *RESPONSE_ORDER, "movie_id", get("genres", 0).alias("genre")
    ).distinct()


def array_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each cast before and after truncating it to the top-billed roles."""
    casts = payloads.casts(read_responses(spark, data_dir)).withColumn(
        "cast_size", array_size("roles")
    )
    truncated_casts = loading.truncate_casts(casts).filter(isnotnull("roles"))
    return truncated_casts.select(
        *RESPONSE_ORDER, "movie_id", "cast_size", array_size("roles").alias("billed")
    ).distinct()


def string_lower_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled records per award name and flag the names that contain the blocked word."""
    award_counts = (
        _award_records(spark, data_dir)
        .groupBy("award")
        .agg(count("*").alias("records"))
    )
    return award_counts.withColumn("is_blocked", loading.is_blocked())


def string_length_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct crawled birth date with its length and year substring."""
    dates = _read_valid_persons(spark, data_dir).select("birth_date").distinct()
    return dates.withColumns(
        {
            "characters": length("birth_date"),
            "year_text": birth_year_text(col("birth_date")),
        }
    )


def age_from_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age from each birth date fetched for a person."""
    dates = (
        _read_valid_persons(spark, data_dir)
        .select("person_id", "birth_date")
        .distinct()
    )
    return dates.withColumn(
        "age", age_in_year(col("birth_date"), DEFAULT_RULES.as_of_year)
    )


def string_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL path of each distinct request in the crawl."""
    requests = read_responses(spark, data_dir).select("kind", "request_key").distinct()
    return requests.withColumn(
        "request_path", build_request_path(col("kind"), col("request_key"))
    )


def regex_single_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each saved or user-entered keyword is a valid single-word search term."""
    user_keywords = (
        read_user_requests(spark, data_dir)
        .filter(col("question") == "keyword")
        .selectExpr("first_input AS keyword")
    )
    keywords = union_all(
        [user_keywords, read_keywords(spark, data_dir).select("keyword")]
    ).distinct()
    return keywords.withColumn("is_single_word", is_single_word(col("keyword")))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog movies per release year in the crawl range, including years with none."""
    years = year_keys(spark).selectExpr("int(request_key) AS release_year")
    counts = (
        Catalog(spark, data_dir)
        .movies.groupBy("release_year")
        .agg(count("*").alias("stored_movies"))
    )
    return years.join(counts, "release_year", "left").fillna({"stored_movies": 0})


# Constraints


def enforce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate crawled roles as credits, adding a reject reason for null ids and overlong strings."""
    return constraints.check_columns(_roles(spark, data_dir), schema.CREDITS)


def enforce_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie-award links, with a reject reason where the referenced movie or award is missing."""
    catalog = Catalog(spark, data_dir)
    foreign_keys = [
        ForeignKey("movie_id", catalog.movies, "no_movie"),
        ForeignKey("award_id", catalog.awards, "no_award"),
    ]
    links = constraints.check_foreign_keys(
        catalog.movie_awards, foreign_keys, spread_by=schema.MOVIE_AWARDS.key
    )
    return links.select("movie_id", "award_id", "reason")


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all crawled roles, with a reject reason where an earlier role has the same (person, movie) key."""
    return constraints.check_keys(
        _roles(spark, data_dir), schema.CREDITS.key, ENTRY_ORDER
    )


def _roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.explode_casts(
        payloads.deduplicate_responses(payloads.casts(read_responses(spark, data_dir)))
    )


def _award_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.explode_awards(
        payloads.deduplicate_responses(
            payloads.award_pages(read_responses(spark, data_dir))
        )
    )


def _read_valid_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.persons(read_responses(spark, data_dir)).filter(
        payloads.has_ok_status()
    )
