"""Running counts over a crawl.

Spark's state store tracks what has been counted, and each micro-batch upserts only the counts that changed. Counts
never decrease, so the stored version of a row with the highest count is the latest.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    hour,
    lit,
    stack,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from filmlake.operators.constraints import filter_accepted
from filmlake.operators.ranking import last_per_key
from filmlake.plans import loading
from filmlake.plans.awards import is_win
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import AWARD_NATURAL_KEY, RESPONSE_ORDER
from filmlake.sources import payloads
from filmlake.streaming.base import StreamingJob, first_sightings
from filmlake.streaming.merged_table import MergedTable

_HOURLY_GROUP_KEY = ["kind", "fetch_day", "fetch_hour"]


class AwardCounts(StreamingJob):
    """Counts the distinct awards per movie, and how many of them are wins."""

    def __init__(
        self, spark: SparkSession, path: str, rules: LoadRules = DEFAULT_RULES
    ):
        super().__init__(spark, path)
        self._rules = rules
        self._counts = MergedTable(
            spark,
            f"{path}/award_counts",
            "movie_id string, award_count bigint, wins bigint",
            partial(last_per_key, key=["movie_id"], order=["award_count"]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = filter_accepted(
            loading.award_candidates(payloads.award_pages(stream), self._rules)
        )
        awards = first_sightings(records.select("movie_id", *AWARD_NATURAL_KEY))
        counts = awards.groupBy("movie_id").agg(
            count("*").alias("award_count"), count_if(is_win()).alias("wins")
        )
        return _create_upsert_writer(counts, self._counts)

    def result(self) -> DataFrame:
        return self._counts.read()


class CrawlHealth(StreamingJob):
    """Counts responses, distinct keys and failures per kind and UTC hour. An empty response is not a failure."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._figures = MergedTable(
            spark,
            f"{path}/hourly_figures",
            "kind string, fetch_day date, fetch_hour int, responses bigint, distinct_keys bigint, failures bigint",
            partial(last_per_key, key=_HOURLY_GROUP_KEY, order=["responses"]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Structured Streaming does not support distinct counts. Expand each row into two events, one for its
        # response and one for its key, so that a single deduplication pass serves both counts.
        is_failure = col("status").isin(payloads.UNREADABLE, payloads.NO_RESULTS)
        response_event = when(is_failure, "failure").otherwise("answer"), concat_ws(
            "/", *RESPONSE_ORDER
        )
        key_event = lit("key"), col("request_key")
        events = payloads.with_status(stream).select(
            "kind",
            to_date("fetched_at").alias("fetch_day"),
            hour("fetched_at").alias("fetch_hour"),
            stack(lit(2), *response_event, *key_event).alias("sighted", "id"),
        )
        event_type = col("sighted")
        hourly_metrics = (
            first_sightings(events)
            .groupBy(*_HOURLY_GROUP_KEY)
            .agg(
                count_if(event_type != "key").alias("responses"),
                count_if(event_type == "key").alias("distinct_keys"),
                count_if(event_type == "failure").alias("failures"),
            )
        )
        return _create_upsert_writer(hourly_metrics, self._figures)

    def result(self) -> DataFrame:
        return self._figures.read()


def _create_upsert_writer(counts: DataFrame, table: MergedTable) -> DataStreamWriter:
    return counts.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
