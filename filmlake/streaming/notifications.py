"""Streaming jobs that write alerts and answers exactly once, using Spark's transactional file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode
from pyspark.sql.streaming import DataStreamWriter

from filmlake.functions.text import DEFAULT_TOKENIZER
from filmlake.operators.joins import join_stream
from filmlake.plans.loading import passes_rating_threshold
from filmlake.plans.search import check_keywords, keyword_terms
from filmlake.plans.user_requests import choice_answers, is_valid_request
from filmlake.rules import DEFAULT_RULES, LoadRules
from filmlake.schema import USER_REQUESTS
from filmlake.sources import payloads
from filmlake.sources.catalog import Catalog
from filmlake.streaming.base import StreamingJob, first_sightings
from filmlake.workspace import materialize


class KeywordAlerts(StreamingJob):
    """Emits one alert per saved keyword and movie, as soon as the description of a well-rated movie matches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keywords: DataFrame,
        rules: LoadRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path)
        self._keywords = keywords
        self._rules = rules
        self._output = f"{path}/alerts"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        well_rated_movies = payloads.movie_details(stream).filter(
            passes_rating_threshold(self._rules)
        )
        terms = well_rated_movies.select(
            "movie_id",
            explode(DEFAULT_TOKENIZER.terms(col("description"))).alias("term"),
        )
        matches = join_stream(
            terms,
            keyword_terms(check_keywords(self._keywords).kept),
            "term",
            ["movie_id"],
        )
        alerts = first_sightings(matches.select("keyword_pos", "movie_id", "keyword"))
        return alerts.writeStream.format("parquet").option("path", self._output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            "keyword_pos bigint, movie_id string, keyword string"
        ).parquet(self._output)


class RequestResponder(StreamingJob):
    """Answers each genre or event request once, from a snapshot of the catalog taken when the job starts."""

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        super().__init__(spark, path)
        self._catalog = catalog
        self._output = f"{path}/answers"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        answers = broadcast(materialize(choice_answers(self._catalog)))
        requests = first_sightings(
            stream.filter(col("question").isin("genre", "event")), key=["request_id"]
        )
        # Answers and invalid requests go to separate partitions of the same sink, so one commit covers both.
        outcomes = (
            requests.withColumn("is_valid", is_valid_request())
            .join(answers, ["question", "first_input"], "left")
            .filter("place IS NOT NULL OR NOT is_valid")
        )
        return (
            outcomes.writeStream.format("parquet")
            .partitionBy("is_valid")
            .option("path", self._output)
        )

    def result(self) -> DataFrame:
        return (
            self._outcomes()
            .filter("is_valid")
            .select("request_id", "place", "question", "movie_id", "title")
        )

    def invalid_requests(self) -> DataFrame:
        """Return the genre and event requests that failed validation, with their original input."""
        return self._outcomes().filter("NOT is_valid").select(*USER_REQUESTS.columns)

    def _outcomes(self) -> DataFrame:
        ddl = f"{USER_REQUESTS.ddl}, place int, movie_id string, title string, is_valid boolean"
        return self.spark.read.schema(ddl).parquet(self._output)
