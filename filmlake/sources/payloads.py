"""Decode the web service's five kinds of JSON response into typed columns.

Every decoder returns one row per response, including malformed ones, with the response's ``status``. Decoders are
stateless, so they also work on streams; :func:`deduplicate_responses` removes duplicate responses from a batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, struct, when

from filmlake.functions.documents import (
    PARSED,
    Document,
    json_integer,
    json_number,
    parse_documents,
    reassemble_string,
)
from filmlake.functions.numbers import digits_to_int
from filmlake.operators.frames import with_column_once
from filmlake.schema import RESPONSE_ORDER

# Schema of the "results" field for each kind of response. Variant is used where the value's JSON type matters.
RESULT_SCHEMAS = {
    "year": "array<struct<imdb_id: string>>",
    "movie": (
        "struct<title: string, gen: array<struct<genre: string>>, year: variant, movie_length: variant,"
        " rating: variant, description: string>"
    ),
    "cast": "struct<roles: array<struct<role: string, actor: struct<imdb_id: string>>>>",
    "awards": "array<struct<event_name: string, award: string, type: string>>",
    "person": "struct<name: string, birth_date: string>",
}

# Fast-path checks that the typed results are non-empty. Nearly all responses pass and skip full classification.
_NON_EMPTY_PREDICATES = {
    "year": "array_size(results) > 0",
    "movie": "results.title IS NOT NULL",
    "cast": "array_size(results.roles) > 0",
    "awards": "array_size(results) > 0",
    "person": "results.name IS NOT NULL",
}

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
NO_RESULTS = "no_results"
WRONG_SHAPE = "wrong_shape"


def has_ok_status() -> Column:
    return col("status") == OK


def has_error_status() -> Column:
    return col("status").isin(UNREADABLE, NO_RESULTS, WRONG_SHAPE)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, even if it was ingested more than once."""
    return responses.dropDuplicates(list(RESPONSE_ORDER))


def with_status(responses: DataFrame) -> DataFrame:
    """Add a ``status`` column to responses of any kind, using the first rule that matches.

    ``unreadable``: the body is not a single JSON object. ``no_results``: its results are missing or null.
    ``empty``: the service has no data for this key. ``wrong_shape``: the results do not match the kind's structure.
    Otherwise ``ok``, even if individual fields contain invalid values.
    """
    parsed, document = parse_documents(responses, "body")
    return parsed.withColumn("status", _classify_status(document, col("kind"))).drop(
        PARSED
    )


def listings(responses: DataFrame) -> DataFrame:
    """Decode year listings into ``listing_year`` and each page's ``movie_ids``."""
    return _decode(responses, "year").select(
        *RESPONSE_ORDER,
        "status",
        digits_to_int(col("request_key")).alias("listing_year"),
        col("results.imdb_id").alias("movie_ids"),
    )


def movie_details(responses: DataFrame) -> DataFrame:
    """Decode movie responses. ``movie_id`` comes from the request key, not from the body."""
    return _decode(responses, "movie").select(
        *RESPONSE_ORDER,
        "status",
        col("request_key").alias("movie_id"),
        reassemble_string("results.title").alias("title"),
        col("results.gen.genre").alias("genres"),
        json_integer(col("results.year")).alias("release_year"),
        json_integer(col("results.movie_length")).alias("movie_length"),
        json_number(col("results.rating")).alias("rating"),
        reassemble_string("results.description").alias("description"),
    )


def casts(responses: DataFrame) -> DataFrame:
    """Decode cast responses into each movie's ``roles``, in billing order."""
    movie_id = col("request_key").alias("movie_id")
    return _decode(responses, "cast").select(
        *RESPONSE_ORDER, "status", movie_id, "results.roles"
    )


def award_pages(responses: DataFrame) -> DataFrame:
    """Decode award pages into ``records``, ``next_link`` and a flag for a reported count of 0."""
    document = Document(col(PARSED))
    pagination_cols = [
        document.get("next").alias("next_link"),
        _count_is_zero(document).alias("count_is_zero"),
    ]
    pages = _decode(responses, "awards", *pagination_cols)
    return pages.withColumnsRenamed({"request_key": "movie_id", "results": "records"})


def persons(responses: DataFrame) -> DataFrame:
    """Decode person responses. The birth date stays a string because it may not be a valid date."""
    return _decode(responses, "person").select(
        *RESPONSE_ORDER,
        "status",
        col("request_key").alias("person_id"),
        reassemble_string("results.name").alias("full_name"),
        reassemble_string("results.birth_date").alias("birth_date"),
    )


def explode_listings(decoded_listings: DataFrame) -> DataFrame:
    """Return one row per listed movie, with its zero-based ``pos``."""
    entries = decoded_listings.select(
        "*", posexplode("movie_ids").alias("pos", "movie_id")
    )
    return entries.select(*RESPONSE_ORDER, "pos", "listing_year", "movie_id")


def explode_casts(decoded_casts: DataFrame, *cast_level_cols: Column) -> DataFrame:
    """Return one row per role, with its zero-based ``pos`` and any ``cast_level_cols``, evaluated before exploding."""
    per_cast = decoded_casts.select(
        *RESPONSE_ORDER, "movie_id", "roles", struct(*cast_level_cols).alias("cast")
    )
    return per_cast.select("*", posexplode("roles").alias("pos", "entry")).select(
        *RESPONSE_ORDER,
        "pos",
        "movie_id",
        col("entry.actor.imdb_id").alias("person_id"),
        reassemble_string("entry.role").alias("role_name"),
        "cast.*",
    )


def explode_awards(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per award record, with its zero-based ``pos``. Pages reporting a count of 0 are skipped."""
    entries = decoded_pages.filter(has_ok_status()).select(
        "*", posexplode("records").alias("pos", "entry")
    )
    fields = {"event_name": "event_name", "award": "award", "outcome": "type"}
    text_cols = (
        reassemble_string(f"entry.{field}").alias(name)
        for name, field in fields.items()
    )
    return entries.select(*RESPONSE_ORDER, "pos", "movie_id", *text_cols)


def _decode(responses: DataFrame, kind: str, *extra_cols: Column) -> DataFrame:
    parsed, document = parse_documents(responses.filter(col("kind") == kind), "body")
    results = when(document.is_valid(), document.get("results", RESULT_SCHEMAS[kind]))
    has_content = expr(_NON_EMPTY_PREDICATES[kind])
    if kind == "awards":
        has_content &= ~_count_is_zero(document)
    status = (
        when(has_content, OK)
        .otherwise(_classify_status(document, lit(kind)))
        .alias("status")
    )
    return with_column_once(parsed, "results", results).select(
        *RESPONSE_ORDER, "request_key", status, "results", *extra_cols
    )


def _count_is_zero(document: Document) -> Column:
    # The first check is cheap and rules out nearly all pages; the second distinguishes 0 from "0" and 0.5.
    return document.get("count", "bigint").eqNullSafe(0) & json_number(
        document.get("count", "variant")
    ).eqNullSafe(0)


def _classify_status(document: Document, kind: Column) -> Column:
    size = (
        when(kind.isin("year", "awards"), document.list_size("results"))
        .when(kind.isin("cast"), document.list_size("results.roles"))
        .otherwise(document.object_size("results"))
    )
    no_awards = kind.isin("awards") & _count_is_zero(document)
    size_with_fallback = coalesce(
        size, document.list_size("results"), document.object_size("results")
    )
    return (
        when(document.is_valid() & (size > 0) & ~no_awards, OK)
        .when(~document.is_object(), UNREADABLE)
        .when(document.get("results").isNull(), NO_RESULTS)
        .when((size_with_fallback == 0) | no_awards, EMPTY)
        .otherwise(WRONG_SHAPE)
    )
