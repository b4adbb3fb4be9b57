"""Queries that fetch API responses and inspect a crawl before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from filmlake.jobs import crawl as jobs
from filmlake.plans import crawl, loading
from filmlake.queries.inputs import read_responses
from filmlake.sources import payloads
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing
from filmlake.sources.service import ReplaySource
from filmlake.workspace import new_temp_path


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and load all movies listed for 2010 to 2021 by replaying the recorded responses."""
    source = ReplaySource(read_responses(spark, data_dir))
    return jobs.crawl_catalog(
        spark,
        source,
        new_temp_path(spark, "crawl"),
        per_year=None,
        awards_in_listing_order=False,
    )


def crawl_awards_in_listing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the awards of all movies listed for 2010 to 2021, and assign award IDs in listing order."""
    source = ReplaySource(read_responses(spark, data_dir))
    return jobs.crawl_awards(
        spark, source, new_temp_path(spark, "crawl"), per_year=None
    )


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the details, cast and awards of every listed movie from the recorded responses."""
    responses = read_responses(spark, data_dir)
    landing = Landing(spark, new_temp_path(spark, "responses"))
    return jobs.fetch_movies(
        ReplaySource(responses), landing, crawl.get_listed_movie_ids(responses)
    )


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through every recorded awards request, and report why pagination stopped for each."""
    responses = read_responses(spark, data_dir)
    movies = responses.filter(col("kind") == "awards").select(
        col("request_key").alias("movie_id")
    )
    return jobs.fetch_award_pages(
        ReplaySource(responses),
        Landing(spark, new_temp_path(spark, "responses")),
        movies,
    )


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawl as JSON Lines partitioned by kind and day, then read it back and summarize it."""
    return jobs.archive_crawl(
        read_responses(spark, data_dir),
        Landing(spark, new_temp_path(spark, "archive"), "json"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as valid, empty or invalid, and quarantine the invalid ones."""
    return jobs.validate_crawl(
        read_responses(spark, data_dir), new_temp_path(spark, "broken-responses")
    )


def plan_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests for listed movies and referenced people that still have no valid response."""
    return jobs.plan_refetch(
        read_responses(spark, data_dir), new_temp_path(spark, "refetch")
    )


def scan_year_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the year listings into one row per entry."""
    return payloads.explode_listings(
        payloads.deduplicate_responses(
            payloads.listings(read_responses(spark, data_dir))
        )
    )


def scan_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid movie response into a typed record with all its genres, without filtering by rating."""
    details = payloads.movie_details(read_responses(spark, data_dir))
    return payloads.deduplicate_responses(
        details.filter(payloads.has_ok_status()).drop("status")
    )


def scan_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the casts into one row per role, including writers and minor roles."""
    casts = payloads.deduplicate_responses(
        payloads.casts(read_responses(spark, data_dir))
    )
    return payloads.explode_casts(casts, array_size("roles").alias("cast_size"))


def scan_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the award pages into one row per record, flagging the parody awards that the load excludes."""
    pages = payloads.deduplicate_responses(
        payloads.award_pages(read_responses(spark, data_dir))
    )
    return payloads.explode_awards(pages).withColumn("is_blocked", loading.is_blocked())


def scan_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each person's name and birth date."""
    return crawl.get_person_versions(read_responses(spark, data_dir))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose crawled values differ from those in the catalog."""
    return crawl.find_changed_movies(
        read_responses(spark, data_dir), Catalog(spark, data_dir).movies
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre co-occurrences in the crawl's full genre lists."""
    return crawl.count_genre_pairs(read_responses(spark, data_dir))
