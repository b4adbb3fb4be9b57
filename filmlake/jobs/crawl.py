"""Jobs that fetch and validate responses from the web service.

Responses are always persisted to the landing zone before they are read, so neither a second Spark action nor a
restart repeats the requests.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    to_date,
    when,
    xxhash64,
)

from filmlake.jobs.load import CatalogInUse, load_catalog, load_tables, merge_catalog
from filmlake.operators.frames import union_labelled
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import first_per_key
from filmlake.plans import crawl, paging
from filmlake.rules import (
    DEFAULT_RULES,
    FIRST_YEAR,
    LAST_YEAR,
    MOVIES_PER_YEAR,
    LoadRules,
)
from filmlake.schema import AWARD_NATURAL_KEY, MOVIE_AWARDS, RESPONSE_ORDER
from filmlake.sources import payloads
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing
from filmlake.sources.service import (
    MOVIE_KINDS,
    REQUEST_PATHS,
    Source,
    build_request_path,
)
from filmlake.sources.tables import append_new
from filmlake.sources.versions import publish
from filmlake.workspace import Scratch, materialize


def crawl_catalog(
    spark: SparkSession,
    source: Source,
    output_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    per_year: int | None = MOVIES_PER_YEAR,
    rules: LoadRules = DEFAULT_RULES,
    instalments: int = 1,
    awards_in_listing_order: bool = True,
) -> DataFrame:
    """Crawl the listings for a range of years, then their movies and people, and load them into a catalogue.

    ``per_year`` limits the movies taken from the first page of each listing; ``None`` fetches all pages. The
    catalogue is written to ``output_path``, with raw responses under ``responses`` and failed requests and their
    causes under ``unanswered``. A rerun retries only the failed requests and merges in the new responses.
    ``instalments`` is passed to :func:`fetch`. Award ids are assigned in listing order if
    ``awards_in_listing_order`` is set, and in response order otherwise.

    Returns ``table_name`` and ``row_count`` for each of the eight tables.
    """
    landing = Landing(spark, f"{output_path}/responses")
    catalog = Catalog(spark, output_path)
    with Scratch(spark) as scratch:
        listing_order = scratch.save(
            _fetch_listings(source, landing, first_year, last_year, per_year)
        )
        movie_keys = listing_order.selectExpr("movie_id AS request_key")
        for kind in MOVIE_KINDS:
            fetch(source, landing, kind, movie_keys, instalments=instalments)

        person_keys = scratch.save(
            crawl.get_cast_person_ids(landing.read(), rules).toDF("request_key")
        )
        fetch(source, landing, "person", person_keys, instalments=instalments)

        years = year_keys(spark, first_year, last_year)
        keys_by_kind = {
            "year": years,
            **dict.fromkeys(MOVIE_KINDS, movie_keys),
            "person": person_keys,
        }
        publish(
            find_unanswered_requests(landing, keys_by_kind), f"{output_path}/unanswered"
        )
        try:
            load_catalog(
                landing,
                catalog,
                rules,
                listing_order if awards_in_listing_order else None,
            )
        except CatalogInUse:
            merge_catalog(landing, catalog, rules)
            catalog.index_descriptions()
    return catalog.row_counts()


def crawl_awards(
    spark: SparkSession,
    source: Source,
    output_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    per_year: int | None = MOVIES_PER_YEAR,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Crawl like :func:`crawl_catalog`, but load only the two award tables. The catalogue must be empty.

    Returns every movie-award link joined to the award's text columns, which are null if the award was rejected
    for exceeding the length limit.
    """
    landing = Landing(spark, f"{output_path}/responses")
    catalog = Catalog(spark, output_path)
    if not catalog.is_empty():
        raise CatalogInUse(
            f"{catalog.path} holds data already, so award ids would clash"
        )
    with Scratch(spark) as scratch:
        listing_order = scratch.save(
            _fetch_listings(source, landing, first_year, last_year, per_year)
        )
        keys_by_kind = {
            "year": year_keys(spark, first_year, last_year),
            "awards": listing_order.selectExpr("movie_id AS request_key"),
        }
        fetch(source, landing, "awards", keys_by_kind["awards"])
        publish(
            find_unanswered_requests(landing, keys_by_kind), f"{output_path}/unanswered"
        )
        load_tables(landing.read(), catalog, [MOVIE_AWARDS], rules, listing_order)
    award_details = join_skewed(
        catalog.movie_awards, catalog.awards, "award_id", ["movie_id"], "left"
    )
    return award_details.select(*MOVIE_AWARDS.columns, *AWARD_NATURAL_KEY)


def find_unanswered_requests(
    landing: Landing, keys_by_kind: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``kind``, ``request_key`` and latest failure ``cause`` for each key with no stored response."""
    missing = union_labelled(
        {
            kind: _find_pending_keys(landing, kind, keys)
            for kind, keys in keys_by_kind.items()
        },
        "kind",
    )
    causes = (
        landing.failures()
        .groupBy(*missing.columns)
        .agg(max_by("failure", "fetched_at").alias("cause"))
    )
    return missing.join(causes, missing.columns, "left").fillna({"cause": "no answer"})


def _fetch_listings(
    source: Source,
    landing: Landing,
    first_year: int,
    last_year: int,
    per_year: int | None,
) -> DataFrame:
    """Fetch the year listings and return the ``movie_id`` and listing order (``turn``) of each movie to crawl."""
    years = year_keys(landing.spark, first_year, last_year)
    fetch(source, landing, "year", years, all_pages=per_year is None)
    listings = landing.read().join(years, "request_key", "left_semi")
    if per_year is None:
        return crawl.get_listing_order(listings)
    work_list = crawl.build_work_list(listings, first_year, last_year, per_year)
    return work_list.groupBy("movie_id").agg(F.min("list_order").alias("turn"))


def year_keys(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the ``request_key`` of every year listing from ``first_year`` to ``last_year``, inclusive."""
    years = spark.range(first_year, last_year + 1, numPartitions=1)
    return years.select(col("id").cast("string").alias("request_key"))


def fetch(
    source: Source,
    landing: Landing,
    kind: str,
    keys: DataFrame,
    all_pages: bool = True,
    instalments: int = 1,
) -> None:
    """Fetch and store responses for the ``request_key`` values not yet in the landing zone. Keys must be distinct.

    Responses are committed when their Spark job finishes. For long-running fetches, set ``instalments`` to split
    the keys into batches. Each batch runs as a separate job, so an interruption loses at most one batch.
    """
    if instalments < 1:
        raise ValueError("instalments must be at least 1")
    landing.create()
    for batch_id in range(instalments):
        batch_keys = (
            keys.filter(pmod(xxhash64("request_key"), lit(instalments)) == batch_id)
            if instalments > 1
            else keys
        )
        landing.add(
            source.answer(
                kind, _find_pending_keys(landing, kind, batch_keys), all_pages
            )
        )


def fetch_movies(source: Source, landing: Landing, movies: DataFrame) -> DataFrame:
    """Fetch the first page of details, cast and awards for every ``movie_id``.

    Returns one row per request with its ``request_path``, whether a response was ``found``, and the ``body``.
    Failed requests do not abort the job; :meth:`Landing.failures` lists them with their causes.
    """
    movies = materialize(movies.select("movie_id").dropna().distinct())
    for kind in MOVIE_KINDS:
        fetch(source, landing, kind, movies.toDF("request_key"), all_pages=False)
    first_pages = landing.read().filter(
        col("kind").isin(*MOVIE_KINDS) & (col("page") == 0)
    )
    responses = first_per_key(
        first_pages.select("kind", "request_key", "seq", "body"),
        ["kind", "request_key"],
        ["seq"],
    )
    return (
        crawl.build_movie_requests(movies)
        .join(responses, ["kind", "request_key"], "left")
        .select(
            "kind",
            "request_key",
            build_request_path(col("kind"), col("request_key")).alias("request_path"),
            isnotnull("seq").alias("found"),
            "body",
        )
    )


def fetch_award_pages(source: Source, landing: Landing, movies: DataFrame) -> DataFrame:
    """Paginate through the awards for every ``movie_id`` and write one row per visited page to the landing zone.

    Returns one row per request, with the reason pagination stopped.
    """
    keys = movies.select(col("movie_id").alias("request_key")).dropna().distinct()
    with Scratch(movies.sparkSession) as scratch:
        responses = landing.note_failures(
            scratch.save(
                payloads.deduplicate_responses(
                    source.answer("awards", keys, all_pages=True)
                )
            )
        )
        page_chains = paging.follow_page_chains(responses)
        landing.add(
            responses.join(
                page_chains.filter("landed"), list(RESPONSE_ORDER), "left_semi"
            )
        )
    return paging.summarize_chains(page_chains)


def validate_crawl(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Assign each response a ``status``, and append invalid responses with their bodies to a quarantine table.

    Empty responses are valid and are not quarantined.
    """
    # Null out valid bodies so that only invalid ones go through the deduplication shuffle.
    classified = payloads.with_status(responses).withColumn(
        "body", when(payloads.has_error_status(), col("body"))
    )
    classified = materialize(classified.distinct())
    append_new(
        classified.filter(payloads.has_error_status()), quarantine_path, RESPONSE_ORDER
    )
    return classified.select(*RESPONSE_ORDER, "kind", "request_key", "status")


def plan_refetch(
    responses: DataFrame, output_path: str, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Publish the requests that have no usable response yet, as the work list for resuming a crawl."""
    return publish(crawl.find_pending_requests(responses, rules), output_path)


def refetch(source: Source, landing: Landing, requests: DataFrame) -> None:
    """Refetch every ``kind`` and ``request_key`` in a work list, even if a response is already stored."""
    for kind in REQUEST_PATHS:
        keys = requests.filter(col("kind") == kind).select("request_key").distinct()
        if not keys.isEmpty():
            landing.add(source.answer(kind, keys, all_pages=True))


def archive_crawl(responses: DataFrame, archive: Landing) -> DataFrame:
    """Append responses to an archive, and return the archive's statistics by kind and day."""
    archive.add(responses)
    by_kind_and_day = archive.read().groupBy(
        "kind", to_date("fetched_at").alias("fetch_day")
    )
    return by_kind_and_day.agg(
        count("*").alias("responses"),
        count_if(isnull("body")).alias("null_bodies"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _find_pending_keys(landing: Landing, kind: str, keys: DataFrame) -> DataFrame:
    if landing.lacks(kind):
        return keys
    fetched_keys = (
        landing.read().filter(col("kind") == kind).select("request_key").distinct()
    )
    return keys.join(fetched_keys, "request_key", "left_anti")
