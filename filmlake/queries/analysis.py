"""Queries for summaries, collaboration graph analysis and ML models."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans import network, predictions, summaries, topics
from filmlake.sources.catalog import Catalog


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, ratings, running times and wins by genre and year, with subtotals."""
    return summaries.genre_year_summary(Catalog(spark, data_dir))


def award_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each award event's size, win rate and mean winner rating."""
    return summaries.award_event_summary(Catalog(spark, data_dir))


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's credits, active years, mean rating, wins and best movie."""
    return summaries.person_careers(Catalog(spark, data_dir))


def approx_people_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of credited people by genre and year, with subtotals."""
    return summaries.people_per_genre_year(Catalog(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of running time per genre."""
    return summaries.length_quantiles(Catalog(spark, data_dir))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs who collaborate repeatedly, with metrics for their shared movies."""
    return network.director_actor_pairs(Catalog(spark, data_dir))


def related_movies_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five related movies by number of shared people."""
    return network.related_movies(Catalog(spark, data_dir).credits)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of people linked by shared movies."""
    return network.collaboration_components(Catalog(spark, data_dir).credits)


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly work with each other."""
    return network.collaboration_communities(Catalog(spark, data_dir).credits)


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the most prolific director."""
    credits = Catalog(spark, data_dir).credits
    return network.collaboration_distance(
        credits, network.find_most_prolific_director(credits)
    )


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality in the collaboration graph."""
    return network.person_influence(Catalog(spark, data_dir).credits)


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the description for recent movies and movies with no genre."""
    return predictions.predict_genre(Catalog(spark, data_dir))


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ratings of recent movies from genre, length, and cast and crew history."""
    return predictions.predict_rating(Catalog(spark, data_dir))


def predict_award_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent movie's probability of winning an award."""
    return predictions.predict_award_winner(Catalog(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all descriptions and return each movie's main topics."""
    return topics.description_topics(Catalog(spark, data_dir).descriptions)
