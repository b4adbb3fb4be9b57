"""User-facing queries: individual questions, the full report, and rankings across all parameter values."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.jobs import audit, report
from filmlake.jobs.report import ReportParameters
from filmlake.plans import questions, rankings, user_requests
from filmlake.queries.inputs import read_keywords, read_user_requests
from filmlake.sources.catalog import Catalog
from filmlake.workspace import new_temp_path

_DEFAULT_PARAMETERS = ReportParameters()


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres by number of recent, well-rated movies."""
    return questions.top_genres(Catalog(spark, data_dir))


def winning_movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten titles of well-rated dramas with at least three wins."""
    return questions.winning_movies_in_genre(
        Catalog(spark, data_dir), _DEFAULT_PARAMETERS.genre
    )


def avg_length_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average running time per genre for well-rated movies with at least three awards."""
    return questions.avg_length_by_genre(Catalog(spark, data_dir))


def rank_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five experienced directors with the lowest average rating."""
    return questions.rank_directors(Catalog(spark, data_dir))


def winning_actors_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty actors aged 30 to 50 whose movies have the most wins."""
    return questions.winning_actors_by_age(
        Catalog(spark, data_dir),
        _DEFAULT_PARAMETERS.min_age,
        _DEFAULT_PARAMETERS.max_age,
    )


def winning_movies_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies with the most wins at the BAFTA Awards."""
    return questions.winning_movies_at_event(
        Catalog(spark, data_dir), _DEFAULT_PARAMETERS.event
    )


def run_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven report queries, write each result, and list the outputs."""
    parameters = ReportParameters(keywords=read_keywords(spark, data_dir))
    return report.run_report(
        Catalog(spark, data_dir), new_temp_path(spark, "report"), parameters
    )


def browse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles in alphabetical order, paginated ten per page."""
    return rankings.browse_titles(Catalog(spark, data_dir))


def top_genres_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres of well-rated movies per year, with each genre's share."""
    return rankings.top_genres_by_year(Catalog(spark, data_dir))


def winning_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full paginated list of award-winning titles for each genre."""
    return rankings.winning_movies_per_genre(Catalog(spark, data_dir))


def winning_movies_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies with the most wins at each event."""
    return rankings.winning_movies_per_event(Catalog(spark, data_dir))


def director_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all experienced directors by average rating, descending."""
    return rankings.director_leaderboard(Catalog(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logged requests against the input rules and quarantine the invalid ones."""
    return audit.validate_requests(
        read_user_requests(spark, data_dir), new_temp_path(spark, "invalid-requests")
    )


def answer_age_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top actors for the age range of each logged age request."""
    return user_requests.answer_age_requests(
        Catalog(spark, data_dir), read_user_requests(spark, data_dir)
    )
