"""Streaming jobs that load movies and credits as API responses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from filmlake.operators.constraints import filter_accepted, check_columns
from filmlake.operators.ranking import first_per_key
from filmlake.plans import loading
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import CREDITS, ENTRY_ORDER, MOVIES, PEOPLE
from filmlake.session import DISK_STATE_SETTINGS
from filmlake.sources import payloads
from filmlake.streaming.base import StreamingJob
from filmlake.streaming.foreign_keys import (
    read_checkpointed_rows,
    buffer_until_parent_arrives,
)
from filmlake.streaming.merged_table import MergedTable

_ORDERED_CREDIT_DDL = f"{CREDITS.ddl}, seq bigint, page int, pos int"

_deduplicate_credits = partial(first_per_key, key=CREDITS.key, order=ENTRY_ORDER)


class MovieLoad(StreamingJob):
    """Maintains the movies table. Rows store their crawl order, so the earliest is kept even if it arrives late."""

    def __init__(
        self, spark: SparkSession, path: str, rules: LoadRules = DEFAULT_RULES
    ):
        super().__init__(spark, path)
        self._rules = rules
        ordered_movie_ddl = f"{MOVIES.ddl}, seq bigint, page int"
        self._movies = MergedTable(
            spark, f"{path}/movies", ordered_movie_ddl, loading.first_movies
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        candidates = loading.build_movie_candidates(
            payloads.movie_details(stream), self._rules
        )
        return candidates.writeStream.foreachBatch(
            lambda batch_df, _: self._movies.merge(loading.first_movies(batch_df))
        )

    def result(self) -> DataFrame:
        return self._movies.read().select(*MOVIES.columns)


class CreditLoad(StreamingJob):
    """Maintains the credits table, buffering each credit until both its movie and its person have arrived.

    Known IDs and buffered credits are stored in keyed state, so a micro-batch accesses only its own keys. A role that
    makes its person eligible, as every acting role does, waits only for the movie. This avoids skew from shuffling all
    of a prolific actor's credits to one task. The state grows with the crawl, so it is kept on disk unless the session
    configures a state store provider.
    """

    state_settings = DISK_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, path: str, rules: LoadRules = DEFAULT_RULES
    ):
        super().__init__(spark, path)
        self._rules = rules
        self._credits = MergedTable(
            spark, f"{path}/credits", _ORDERED_CREDIT_DDL, _deduplicate_credits
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        roles = loading.billed_roles(payloads.casts(stream), self._rules)
        movies = filter_accepted(
            loading.build_movie_candidates(payloads.movie_details(stream), self._rules)
        )
        people = filter_accepted(
            check_columns(loading.extract_appearances(roles, self._rules), PEOPLE)
        )

        is_eligible = loading.eligible_person_id(self._rules).eqNullSafe(
            col("person_id")
        )
        eligible_credits, other_credits = (
            filter_accepted(loading.build_credit_candidates(roles.filter(condition)))
            for condition in (is_eligible, ~is_eligible)
        )
        credits_with_person = eligible_credits.unionByName(
            buffer_until_parent_arrives(other_credits, people, "person_id")
        )
        matched_credits = buffer_until_parent_arrives(
            credits_with_person, movies, "movie_id"
        )
        return matched_credits.writeStream.foreachBatch(
            lambda batch_df, _: self._credits.merge(_deduplicate_credits(batch_df))
        )

    def result(self) -> DataFrame:
        return self._credits.read().select(*CREDITS.columns)

    def waiting(self) -> DataFrame:
        """Return the buffered credits whose movie or person has not arrived yet."""
        checkpointed_credits = _deduplicate_credits(
            read_checkpointed_rows(
                self.spark, f"{self.path}/checkpoint", _ORDERED_CREDIT_DDL
            )
        )
        return checkpointed_credits.join(
            self._credits.unresolved(), list(CREDITS.key), "left_anti"
        ).select(*CREDITS.columns)
