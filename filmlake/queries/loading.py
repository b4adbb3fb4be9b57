"""Queries that load the crawl into an empty catalog, in full or one table at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from filmlake import schema
from filmlake.jobs import load
from filmlake.plans import crawl, loading, questions
from filmlake.queries.inputs import create_empty_catalog, get_landing, read_responses
from filmlake.schema import ENTRY_ORDER, RESPONSE_ORDER, Table
from filmlake.sources import payloads
from filmlake.sources.catalog import Catalog


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full crawl and return the loaded and rejected row counts per table."""
    return load.load_catalog(get_landing(spark, data_dir), create_empty_catalog(spark))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies rated above 6, using each movie's first accepted response and first genre."""
    return _load_table(spark, data_dir, schema.MOVIES).movies


def load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the descriptions table for the loaded movies."""
    return _load_table(spark, data_dir, schema.DESCRIPTIONS).descriptions


def load_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the awards table: one row per distinct event, award and outcome, with IDs assigned in first-seen order."""
    return _load_table(spark, data_dir, schema.AWARDS).awards


def load_movie_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bridge table that links movies to award IDs."""
    return _load_table(spark, data_dir, schema.MOVIE_AWARDS).movie_awards


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people table with everyone who appears as an actor or director."""
    return _load_table(spark, data_dir, schema.PEOPLE).people


def load_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the actors table with names and ages."""
    return _load_table(spark, data_dir, schema.ACTORS).actors


def load_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directors table with names."""
    return _load_table(spark, data_dir, schema.DIRECTORS).directors


def load_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credits table with each known person's first top-billed role in each loaded movie."""
    return _load_table(spark, data_dir, schema.CREDITS).credits


def movie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie responses rejected by the load, with the rejection reason."""
    rejects = _load_table(spark, data_dir, schema.MOVIES).rejects_of(schema.MOVIES)
    return rejects.select(*RESPONSE_ORDER, "movie_id", "reason")


def credit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-billed roles rejected from the credits table, with the rejection reason."""
    rejects = _load_table(spark, data_dir, schema.CREDITS).rejects_of(schema.CREDITS)
    return rejects.filter(isnotnull("pos")).select(
        *ENTRY_ORDER, "movie_id", "person_id", "reason"
    )


def load_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl work list: the first 50 listed movies of each year from 2010 to 2021."""
    return crawl.build_work_list(read_responses(spark, data_dir))


def load_actor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-billed acting roles of each cast."""
    acting_roles = _read_billed_roles(spark, data_dir).filter(
        loading.is_acting() & isnotnull("person_id")
    )
    return acting_roles.select(*ENTRY_ORDER, "movie_id", "person_id")


def load_director_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director roles near the top of each cast, with the IDs of the first-listed person and the role holder."""
    director_roles = _read_billed_roles(spark, data_dir).filter(
        loading.is_eligible_director()
    )
    person_id_exprs = ["lead_person_id AS person_id", "person_id AS matched_person_id"]
    return director_roles.selectExpr(*ENTRY_ORDER, "movie_id", *person_id_exprs)


def top_genres_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crawl's top three genres directly from the raw JSON."""
    candidates = loading.build_movie_candidates(
        payloads.movie_details(read_responses(spark, data_dir))
    )
    return questions.top_genres_from_movies(
        loading.first_movies(candidates.drop("title", "movie_length"))
    )


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> Catalog:
    catalog = create_empty_catalog(spark)
    load.load_tables(read_responses(spark, data_dir), catalog, [table])
    return catalog


def _read_billed_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.billed_roles(
        payloads.deduplicate_responses(
            loading.truncate_casts(payloads.casts(read_responses(spark, data_dir)))
        )
    )
