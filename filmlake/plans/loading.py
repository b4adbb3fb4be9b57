"""Transformation and validation rules that turn decoded responses into catalogue rows.

Inputs come from :mod:`filmlake.sources.payloads`. *Candidates* and *verdicts* are rows with a rejection ``reason``,
which is null for valid rows. The accepted rows do not depend on input order or duplicate responses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, isnull, lit, when

from filmlake.functions.numbers import age_in_year
from filmlake.functions.text import any_too_long, contains_ignoring_case, is_none_of
from filmlake.operators.constraints import (
    REASON,
    ValidationResult,
    ForeignKey,
    filter_accepted,
    check_columns,
    check_keys,
    flag_rejects,
    filter_rejected,
)
from filmlake.operators.frames import union_all
from filmlake.operators.joins import join_skewed
from filmlake.operators.keys import assign_surrogate_keys, lookup_surrogate_keys
from filmlake.operators.ranking import first_per_key
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import (
    ACTORS,
    AWARD_NATURAL_KEY,
    CREDITS,
    DESCRIPTIONS,
    DIRECTOR,
    DIRECTORS,
    ENTRY_ORDER,
    MOVIES,
    PEOPLE,
    RESPONSE_ORDER,
    WRITER,
    Table,
)
from filmlake.sources.payloads import (
    explode_awards,
    explode_casts,
    has_error_status,
    has_ok_status,
)

# Movies and descriptions


def passes_rating_threshold(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Return whether ``rating`` exceeds the catalogue's rating threshold."""
    return col("rating") > rules.rating_above


def build_movie_candidates(
    details: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Build a candidate row from each movie response, using its first genre."""
    flagged = flag_rejects(
        details.withColumn("genre", get("genres", 0)),
        bad_body=~has_ok_status(),
        no_rating=isnull("rating"),
        low_rating=~passes_rating_threshold(rules),
        no_genre=isnull("genres") | (array_size("genres") == 0),
    )
    return check_columns(flagged, MOVIES).select(
        *RESPONSE_ORDER, *MOVIES.columns, REASON
    )


def first_movies(candidates: DataFrame) -> DataFrame:
    """Return the first accepted candidate for each movie."""
    return first_per_key(filter_accepted(candidates), MOVIES.key, RESPONSE_ORDER)


def build_movie_rows(
    details: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> ValidationResult:
    """Split movie responses into accepted movie rows and rejects."""
    candidates = build_movie_candidates(details, rules)
    return ValidationResult(
        first_movies(candidates), _find_rejected_responses(candidates)
    )


def build_description_rows(
    details: DataFrame, movies: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> ValidationResult:
    """Select the first valid description for each of ``movies``, from responses above the rating threshold."""
    above_threshold = details.filter(passes_rating_threshold(rules)).select(
        *RESPONSE_ORDER, *DESCRIPTIONS.columns
    )
    candidates = check_columns(above_threshold, DESCRIPTIONS)
    deduplicated = first_per_key(
        filter_accepted(candidates), DESCRIPTIONS.key, RESPONSE_ORDER
    )
    rejected = _find_rejected_responses(
        candidates, ForeignKey("movie_id", movies, "no_movie")
    )
    return ValidationResult(
        deduplicated.join(movies, "movie_id", "left_semi"), rejected
    )


def _find_rejected_responses(
    candidates: DataFrame, *foreign_keys: ForeignKey
) -> DataFrame:
    """Find rejects from the key columns alone, so text columns are shuffled only once, for the accepted rows."""
    keys = candidates.select(*RESPONSE_ORDER, "movie_id", REASON)
    return filter_rejected(check_keys(keys, ["movie_id"], RESPONSE_ORDER, foreign_keys))


# People and credits


def truncate_casts(casts: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Truncate each cast to its top-billed roles. This precedes filtering, so writers count towards the limit."""
    return casts.withColumn("roles", F.slice("roles", 1, rules.billed_roles))


def billed_roles(casts: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per top-billed role, with the cast's first-listed person as ``lead_person_id``."""
    lead_person_id = get("roles", 0)["actor"]["imdb_id"].alias("lead_person_id")
    return explode_casts(truncate_casts(casts, rules), lead_person_id)


def is_acting() -> Column:
    """Return whether a role counts as acting: anything but writer or director, including a null role name."""
    return is_none_of(col("role_name"), WRITER, DIRECTOR)


def is_eligible_director(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Return whether a role is a director credit billed high enough to be loaded."""
    return (col("role_name") == DIRECTOR) & (col("pos") < rules.director_places)


def eligible_person_id(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Return the id of the person to load for a billed role, or null if there is none."""
    director_id = col(
        "lead_person_id" if rules.director_pick == "first" else "person_id"
    )
    return when(is_acting(), col("person_id")).when(
        is_eligible_director(rules), director_id
    )


def extract_appearances(
    roles: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible billed roles, with the ``person_id`` to load and an ``as_actor`` flag."""
    eligible = roles.filter(is_acting() | is_eligible_director(rules))
    return eligible.select(
        *ENTRY_ORDER,
        eligible_person_id(rules).alias("person_id"),
        is_acting().alias("as_actor")
    )


def build_people_rows(
    roles: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> ValidationResult:
    """Build one row per actor or director. Repeat appearances are deduplicated, not rejected."""
    candidates = check_columns(extract_appearances(roles, rules), PEOPLE)
    return ValidationResult(
        filter_accepted(candidates).select("person_id").distinct(),
        filter_rejected(candidates),
    )


def select_best_person_responses(persons: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the first valid response per person, preferring those whose name is within the length limit."""
    return deduplicate_person_responses(
        persons.filter(has_ok_status()).drop("status"), *aggregates
    )


def deduplicate_person_responses(
    valid_responses: DataFrame, *aggregates: Column
) -> DataFrame:
    """Like :func:`select_best_person_responses` for pre-filtered input, with optional per-person ``aggregates``."""
    return first_per_key(
        valid_responses,
        ["person_id"],
        [any_too_long("full_name"), *RESPONSE_ORDER],
        aggregates,
    )


def actor_verdicts(
    roles: DataFrame, best_persons: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per actor, with name, age and any rejection reason."""
    with_age = best_persons.withColumn(
        "age", age_in_year(col("birth_date"), rules.as_of_year)
    )
    return _join_person_details(
        extract_appearances(roles, rules).filter("as_actor"),
        with_age.drop("birth_date"),
        ACTORS,
    )


def director_verdicts(
    roles: DataFrame, best_persons: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per selected director, with name and any rejection reason."""
    return _join_person_details(
        extract_appearances(roles, rules).filter("NOT as_actor"),
        best_persons.drop("birth_date"),
        DIRECTORS,
    )


def _join_person_details(
    appearances: DataFrame, best_persons: DataFrame, table: Table
) -> DataFrame:
    enriched = (
        appearances.select("person_id")
        .dropna()
        .distinct()
        .join(best_persons, "person_id", "left")
    )
    enriched = flag_rejects(
        enriched.withColumnRenamed("person_id", table.key[0]), no_response=isnull("seq")
    )
    return check_columns(enriched, table)


def build_credit_candidates(roles: DataFrame) -> DataFrame:
    """Build credit candidates from the billed roles, excluding writers."""
    credits = roles.filter(is_none_of(col("role_name"), WRITER)).select(
        *ENTRY_ORDER, *CREDITS.columns
    )
    return check_columns(credits, CREDITS)


def get_credit_foreign_keys(movies: DataFrame, people: DataFrame) -> list[ForeignKey]:
    return [
        ForeignKey("movie_id", movies, "no_movie"),
        ForeignKey("person_id", people, "no_person"),
    ]


def validate_credits(
    roles: DataFrame, movies: DataFrame, people: DataFrame
) -> DataFrame:
    """Validate credit candidates, accepting the first per person and movie if both foreign keys resolve."""
    return check_keys(
        build_credit_candidates(roles),
        CREDITS.key,
        ENTRY_ORDER,
        get_credit_foreign_keys(movies, people),
    )


# Awards


def is_blocked(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Return whether ``award`` contains the blocked word for parody awards. The event name is not checked."""
    return contains_ignoring_case(col("award"), rules.blocked_word)


def award_candidates(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return every award record, with a rejection reason if its award cannot be stored."""
    return flag_rejects(
        explode_awards(pages),
        no_award_name=isnull("award"),
        blocked_word=is_blocked(rules),
        too_long=any_too_long(*AWARD_NATURAL_KEY),
    )


def filter_initial_load_awards(candidates: DataFrame) -> DataFrame:
    """Return the records that get ids and links in an initial load, which checks lengths only when storing awards."""
    return candidates.filter(isnull(REASON) | (col(REASON) == "too_long")).drop(REASON)


def assign_award_ids(
    records: DataFrame, existing: DataFrame | None = None, first_id: int = 0
) -> DataFrame:
    """Assign an ``award_id`` to each distinct (event, award, outcome) not in ``existing``, in first-seen order."""
    return assign_surrogate_keys(
        records, AWARD_NATURAL_KEY, ENTRY_ORDER, "award_id", existing, first_id
    )


def assign_award_ids_in_listing_order(
    records: DataFrame, listing_order: DataFrame
) -> DataFrame:
    """Like :func:`assign_award_ids`, but order movies by listing position (``turn``) instead of response arrival."""
    with_order = join_skewed(
        records, listing_order, "movie_id", ENTRY_ORDER, "left"
    ).withColumn("comes_last", isnull("turn"))
    return assign_surrogate_keys(
        with_order, AWARD_NATURAL_KEY, ["comes_last", "turn", *ENTRY_ORDER], "award_id"
    )


def get_next_award_id(awards: DataFrame, movie_awards: DataFrame) -> int:
    """Return the id after the highest in use. Includes links, so an orphaned link never points to a new award."""
    used_ids = union_all([awards.select("award_id"), movie_awards.select("award_id")])
    max_id = used_ids.agg(F.max("award_id")).first()[0]
    return 0 if max_id is None else max_id + 1


def build_movie_award_rows(records: DataFrame, awards: DataFrame) -> ValidationResult:
    """Build distinct links from the records' movies to ``awards``. The movie need not be in the catalogue."""
    candidates = flag_rejects(records, too_long=any_too_long("movie_id"))
    links = lookup_surrogate_keys(
        filter_accepted(candidates), "movie_id", awards, AWARD_NATURAL_KEY, "award_id"
    )
    return ValidationResult(links, filter_rejected(candidates))


def broken_responses(decoded: DataFrame) -> DataFrame:
    """Return the movie-related responses that could not be parsed, as ``bad_body`` rejects."""
    return decoded.filter(has_error_status()).select(
        *RESPONSE_ORDER, "movie_id", lit("bad_body").alias(REASON)
    )
