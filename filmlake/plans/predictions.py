"""Models trained on older movies to make predictions for recent ones."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    min_by,
    struct,
    when,
    zeroifnull,
)

from filmlake.functions.text import DEFAULT_TOKENIZER
from filmlake.operators.joins import join_skewed
from filmlake.operators.sizing import repartition_if_small
from filmlake.plans.awards import get_movies_with_wins
from filmlake.schema import DIRECTOR
from filmlake.sources.catalog import Catalog
from filmlake.workspace import materialize

FIRST_PREDICTED_YEAR = 2020

_SMOOTHING_WORDS_PER_TERM = 2
_MIDDLE_RATING = 5.0
_PLAUSIBLE_MINUTES = (40, 240)

# Target encodings are smoothed with this many average movies, shrinking small samples towards the global mean.
_PERSON_PRIOR_MOVIES = 2
_GENRE_PRIOR_MOVIES = 20


def predict_genre(
    catalog: Catalog, first_predicted_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return a ``predicted_genre`` and ``confidence`` for movies that are recent or lack a year or genre.

    Uses Naive Bayes on description terms. The model is a table of counts per term and genre, and scoring is a join,
    so the number of terms and genres is unbounded. Only genres that share a term with the movie are candidates.
    If there are none, the prediction falls back to the most frequent genre.
    """
    is_training = (
        (col("release_year") < first_predicted_year) & isnotnull("genre")
    ).eqNullSafe(True)
    movies = catalog.movies.select(
        "movie_id", "genre", is_training.alias("is_training")
    )
    terms = DEFAULT_TOKENIZER.occurrences(coalesce("description", lit("")))
    documents = repartition_if_small(movies, "movie_id").join(
        catalog.descriptions, "movie_id", "left"
    )
    documents = materialize(documents.withColumn("terms", terms).drop("description"))
    training = documents.filter("is_training")
    unlabelled = documents.filter("NOT is_training")

    aggregates = count("*").alias("movies"), F.sum(array_size("terms")).alias(
        "occurrences"
    )
    genre_stats = materialize(training.groupBy("genre").agg(*aggregates))
    most_frequent = min_by("genre", struct(-col("movies"), "genre"))
    fallback_genre, fallback_prior = genre_stats.agg(
        most_frequent, F.max("movies") / F.sum("movies")
    ).first()
    return unlabelled.join(
        _predict_naive_bayes(training, genre_stats, unlabelled), "movie_id", "left"
    ).select(
        "movie_id",
        "genre",
        coalesce("predicted_genre", lit(fallback_genre)).alias("predicted_genre"),
        coalesce("confidence", lit(fallback_prior or 0.0)).alias("confidence"),
    )


def _predict_naive_bayes(
    training: DataFrame, genre_stats: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    """Predict each movie's genre, scoring candidates as a no-match baseline plus a gain per matching term.

    Dirichlet smoothing adds pseudo-counts in proportion to corpus frequency, limiting the weight of rare terms.
    Gains are integers scaled by 1e6, so their sums and any ties do not depend on row order.
    """
    counts = materialize(
        training.select("genre", explode("terms").alias("term"))
        .groupBy("term", "genre")
        .count()
    )
    vocabulary = materialize(
        counts.groupBy("term").agg(F.sum("count").alias("overall"))
    )
    n_terms, n_tokens = vocabulary.agg(count("*"), F.sum("overall")).first()
    pseudo_count = _SMOOTHING_WORDS_PER_TERM * n_terms
    gain = F.round(
        1e6 * log1p(col("count") / col("overall") / pseudo_count * lit(n_tokens))
    ).cast("bigint")
    term_gains = materialize(
        counts.join(vocabulary, "term").select("term", "genre", gain.alias("gain"))
    )

    tokens = unlabelled.select("movie_id", explode("terms").alias("term"))
    movie_window = Window.partitionBy("movie_id")
    known_tokens = join_skewed(tokens, vocabulary, "term", ["movie_id"]).withColumn(
        "length", count("*").over(movie_window)
    )
    movie_gains = join_skewed(
        known_tokens, term_gains, "term", ["movie_id"], probe=tokens
    ).groupBy("movie_id", "length", "genre")
    movie_gains = materialize(movie_gains.agg(F.sum("gain").alias("gain")))

    score = (
        log("movies")
        - col("length") * log(col("occurrences") + pseudo_count)
        + col("gain") / 1e6
    )
    scored = join_skewed(movie_gains, genre_stats, "genre", ["movie_id"]).withColumn(
        "behind", F.max(score).over(movie_window) - score
    )
    return scored.groupBy("movie_id").agg(
        min_by("genre", struct("behind", "genre")).alias("predicted_genre"),
        F.round(1 / F.sum(exp(-col("behind"))), 9).alias("confidence"),
    )


def predict_rating(
    catalog: Catalog, first_predicted_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return a ``predicted_rating`` for each recent movie, using linear regression trained on older, rated ones.

    The features are the running time and the historical ratings of the genre, directors and cast.
    """
    label = when(col("release_year") < first_predicted_year, col("rating"))
    movies = (
        catalog.movies.filter(isnotnull("release_year"))
        .drop("title")
        .withColumn("label", label)
    )
    is_recent = col("release_year") >= first_predicted_year
    means = movies.filter(isnotnull("label")).agg(*_mean_aggregates()).first()
    if means.label is None:
        return movies.filter(is_recent).select(
            "movie_id", "rating", lit(_MIDDLE_RATING).alias("predicted_rating")
        )

    movies = movies.withColumn("excess", col("label") - means.label)
    movies = _with_genre_encoding(movies).join(
        _compute_people_encodings(catalog.credits, movies), "movie_id", "left"
    )
    features = [
        col("genre_record"),
        col("director_record"),
        col("cast_record"),
        _clamped_minutes() - means.minutes,
    ]
    examples = _build_examples(movies, features, "rating")

    model = LinearRegression(regParam=1e-4, solver="normal").fit(
        _to_labelled_vectors(examples)
    )
    clamped_rating = least(greatest(_linear_score(model), lit(0.0)), lit(10.0))
    return examples.filter(is_recent).select(
        "movie_id", "rating", clamped_rating.alias("predicted_rating")
    )


def predict_award_winner(
    catalog: Catalog, first_predicted_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return a ``win_probability`` for each recent movie, using logistic regression trained on older ones.

    The features are the rating, the running time, and the historical win rates of the directors and cast.
    """
    movies = get_movies_with_wins(
        catalog, "release_year", "rating", "movie_length"
    ).filter(isnotnull("release_year"))
    has_won = col("wins") > 0
    is_recent = col("release_year") >= first_predicted_year
    movies = materialize(
        movies.withColumns(
            {"has_won": has_won, "label": when(~is_recent, has_won.cast("double"))}
        )
    )
    means = movies.filter(~is_recent).agg(*_mean_aggregates()).first()
    if means.label in (None, 0.0, 1.0):
        baseline = lit(0.5 if means.label is None else means.label).alias(
            "win_probability"
        )
        return movies.filter(is_recent).select("movie_id", "has_won", baseline)

    movies = movies.withColumn("excess", col("label") - means.label)
    movies = movies.join(
        _compute_people_encodings(catalog.credits, movies), "movie_id", "left"
    )
    centred_rating = col("rating") - means.rating
    features = [
        centred_rating,
        col("director_record"),
        col("cast_record"),
        _clamped_minutes() - means.minutes,
    ]
    examples = _build_examples(movies, features, "has_won")

    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _to_labelled_vectors(examples)
    )
    probability = 1 / (1 + exp(-_linear_score(model)))
    return examples.filter(is_recent).select(
        "movie_id", "has_won", probability.alias("win_probability")
    )


def _clamped_minutes() -> Column:
    """Return the running time with outliers clamped to the plausible range."""
    min_minutes, max_minutes = _PLAUSIBLE_MINUTES
    length = col("movie_length")
    return (
        when(length < min_minutes, min_minutes)
        .when(length > max_minutes, max_minutes)
        .otherwise(length)
    )


def _mean_aggregates() -> list[Column]:
    return [
        avg("label").alias("label"),
        avg("rating").alias("rating"),
        avg(_clamped_minutes()).alias("minutes"),
    ]


def _with_genre_encoding(movies: DataFrame) -> DataFrame:
    """Target-encode genre as the smoothed mean ``excess`` of its training movies. Null genres form one category."""
    movies = movies.withColumn("genre_key", struct("genre"))
    encoding = F.sum("excess") / (count("excess") + _GENRE_PRIOR_MOVIES)
    encodings = movies.groupBy("genre_key").agg(encoding.alias("genre_record"))
    return join_skewed(movies, encodings, "genre_key", spread_by=["movie_id"])


def _compute_people_encodings(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's mean director and cast target encodings, computed separately per role.

    The encoding is leave-one-out: the smoothed mean ``excess`` of the person's *other* training movies. Most
    people have only a few, so including the movie itself would leak its label into its features.
    """
    roles = credits.select(
        "movie_id",
        struct("person_id", col("role_name").eqNullSafe(DIRECTOR).alias("directs")),
    )
    roles = roles.toDF("movie_id", "person")
    roles = materialize(
        join_skewed(
            roles, movies.select("movie_id", "excess"), "movie_id", spread_by=["person"]
        )
    )
    totals = roles.groupBy("person").agg(
        F.sum("excess").alias("total"), count("excess").alias("movies")
    )

    other_excess = zeroifnull("total") - zeroifnull("excess")
    other_count = col("movies") - isnotnull("excess").cast("int")
    encoding = other_excess / (other_count + _PERSON_PRIOR_MOVIES)
    is_director = col("person.directs")
    per_movie = join_skewed(roles, totals, "person", spread_by=["movie_id"]).groupBy(
        "movie_id"
    )
    return per_movie.agg(
        avg(when(is_director, encoding)).alias("director_record"),
        avg(when(~is_director, encoding)).alias("cast_record"),
    )


def _build_examples(
    movies: DataFrame, features: list[Column], target_column: str
) -> DataFrame:
    """Assemble a feature array per movie. Features are mean-centred, so missing values are imputed with 0."""
    values = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return materialize(
        movies.select(
            "movie_id", "release_year", "label", target_column, values.alias("features")
        )
    )


def _to_labelled_vectors(examples: DataFrame) -> DataFrame:
    return examples.filter(isnotnull("label")).select(
        "label", array_to_vector(col("features")).alias("features")
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a column expression, so executors do not need the model object."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
