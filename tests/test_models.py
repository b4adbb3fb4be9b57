"""Evaluate ML models and approximate aggregations against holdout data or exact results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from filmlake import Catalog
from filmlake.plans.topics import description_topics
from filmlake.queries import analysis
from tests import odd_tables
from tests.building import write_tables
from tests.comparing import connect, collect_sorted_rows


def run_query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_genre_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = collect_sorted_rows(analysis.predict_genre(spark, sample_dir))
    training_filter = "release_year < 2020 AND genre IS NOT NULL"
    holdout_rows = run_query(
        sample_dir,
        f"SELECT movie_id, genre FROM movies WHERE ({training_filter}) IS NOT TRUE ORDER BY 1",
    )
    assert [row[:2] for row in predictions] == holdout_rows
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)

    [(majority_genre,)] = run_query(
        sample_dir, f"SELECT mode(genre) FROM movies WHERE {training_filter}"
    )
    accuracy_gains = [
        (genre == predicted) - (genre == majority_genre)
        for _, genre, predicted, _ in predictions
        if genre
    ]
    assert np.mean(accuracy_gains) >= 0.2


def test_genre_model_handles_high_cardinality_labels(spark, tmp_path):
    cases = [
        (f"{genre}-{i}", genre, 2014 + i) for genre in range(400) for i in range(7)
    ]
    movies = [
        (movie_id, None, f"Genre {genre}", year, None, None)
        for movie_id, genre, year in cases
    ]
    descriptions = [
        (movie_id, f"A story of sign{genre} and mark{genre}")
        for movie_id, genre, _ in cases
    ]
    predictions = analysis.predict_genre(
        spark, write_tables(tmp_path, movies=movies, descriptions=descriptions)
    )
    assert predictions.filter("genre = predicted_genre").count() == 400


def test_rating_model_beats_mean_baseline(spark, sample_dir):
    predictions = collect_sorted_rows(analysis.predict_rating(spark, sample_dir))
    holdout_rows = run_query(
        sample_dir,
        "SELECT movie_id, rating FROM movies WHERE release_year >= 2020 ORDER BY 1",
    )
    assert [row[:2] for row in predictions] == holdout_rows

    [(mean,)] = run_query(
        sample_dir, "SELECT avg(rating) FROM movies WHERE release_year < 2020"
    )
    actual, predicted = zip(
        *(
            (rating, prediction)
            for _, rating, prediction in predictions
            if rating is not None
        )
    )
    assert math.dist(actual, predicted) <= 0.95 * math.dist(
        actual, [mean] * len(actual)
    )


def test_award_model_ranks_winners_higher(spark, sample_dir):
    _, has_won, probability = map(
        np.array,
        zip(*collect_sorted_rows(analysis.predict_award_winner(spark, sample_dir))),
    )
    assert ((0 <= probability) & (probability <= 1)).all()
    assert (probability[has_won, None] > probability[None, ~has_won]).mean() >= 0.62
    assert abs(probability.mean() - has_won.mean()) <= 0.05


@pytest.mark.parametrize(
    "query, target",
    [
        (analysis.predict_genre, 2),
        (analysis.predict_rating, 5),
        (analysis.predict_award_winner, None),
    ],
)
def test_predictions_have_no_target_leakage(spark, odd_dir, tmp_path, query, target):
    tables = odd_tables.TABLES
    holdout_ids = {movie[0] for movie in tables["movies"] if (movie[3] or 0) >= 2020}
    masked_tables = {
        "movies": [
            tuple(
                None if movie[0] in holdout_ids and index == target else value
                for index, value in enumerate(movie)
            )
            for movie in tables["movies"]
        ],
        "movie_awards": [
            link for link in tables["movie_awards"] if link[0] not in holdout_ids
        ],
    }
    data_dirs = odd_dir, write_tables(tmp_path, **tables | masked_tables)
    with_labels, without_labels = (
        [row[-1] for row in collect_sorted_rows(query(spark, data_dir))]
        for data_dir in data_dirs
    )
    assert None not in with_labels and with_labels == pytest.approx(without_labels)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)

    def make_description(topic: int) -> str:
        topic_words = [f"theme{topic}word{rng.randrange(25)}" for _ in range(4)]
        return " ".join(
            topic_words
            + [f"filler{rng.randrange(300)}" for _ in range(12)]
            + ["everywhere"]
        )

    descriptions = [(f"{i % 4}-{i}", make_description(i % 4)) for i in range(600)]
    data_dir = write_tables(
        tmp_path, descriptions=[*descriptions, ("null", None), ("empty", "")]
    )
    assignments = (
        description_topics(Catalog(spark, data_dir).descriptions, topics=4)
        .filter("place = 1")
        .collect()
    )

    assert len(assignments) == 602 and {
        row.movie_id for row in assignments if row.topic_id is None
    } == {"null", "empty"}
    correct_counts = Counter(
        row.topic_id
        for row in assignments
        if row.topic_terms
        and all(
            term.startswith(f"theme{row.movie_id[0]}")
            for term in row.topic_terms.split(", ")
        )
    )
    assert len(correct_counts) == 4 and correct_counts.total() >= 570


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(0)
    fillers = [f"filler{i}" for i in range(4_500)] * 20
    rng.shuffle(fillers)
    descriptions = [
        (f"plain{start}", " ".join(fillers[start : start + 15]))
        for start in range(0, len(fillers), 15)
    ]
    rare_words = [f"rare{i}" for i in range(20)]
    descriptions += [
        (f"rare{i}", " ".join(rng.sample(rare_words, 6))) for i in range(40)
    ]
    assignments = description_topics(
        Catalog(spark, write_tables(tmp_path, descriptions=descriptions)).descriptions,
        topics=4,
    )
    [(topic_terms, movie_count)] = (
        assignments.filter("place = 1 AND movie_id LIKE 'rare%'")
        .groupBy("topic_terms")
        .count()
        .collect()
    )
    assert movie_count == 40 and all(
        term.startswith("rare") for term in topic_terms.split(", ")
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_distinct_people_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_query(
        data_dir,
        """SELECT ['genre_year', 'genre', 'year', 'total'][grouping(genre, release_year) + 1], genre, release_year,
            count(*), count(DISTINCT person_id)
        FROM credits JOIN movies USING (movie_id) GROUP BY CUBE (genre, release_year)""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            analysis.approx_people_per_genre_year(spark, data_dir)
        )
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.03
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_length_quantiles_are_within_one_percent_rank_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    lengths_by_genre = dict(
        run_query(
            data_dir,
            "SELECT genre, list(movie_length) FROM movies WHERE movie_length NOT NULL GROUP BY 1",
        )
    )
    quantiles = analysis.approx_length_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * len(lengths_by_genre)
    for genre, percentile, movie_count, minutes in quantiles:
        lengths = np.array(lengths_by_genre[genre])
        assert movie_count == len(lengths) and minutes in lengths
        assert (
            100 * (lengths < minutes).mean() <= percentile + 1
            and 100 * (lengths <= minutes).mean() >= percentile - 1
        )


@pytest.mark.parametrize(
    "query",
    [analysis.predict_genre, analysis.predict_rating, analysis.predict_award_winner],
)
@pytest.mark.parametrize("training_movies", [0, 1, 2])
def test_models_predict_with_little_or_no_training_data(
    spark, tmp_path, query, training_movies
):
    training_rows = [
        (f"old{i}", None, "Drama", 2010, None, 7.0 + i) for i in range(training_movies)
    ]
    data_dir = write_tables(
        tmp_path,
        movies=[*training_rows, ("new", None, None, 2021, None, None)],
        awards=[(0, "Fair", "Film", "Winner")],
        movie_awards=[("old1", 0)],
    )
    [(movie_id, *_, prediction)] = query(spark, data_dir).collect()
    assert movie_id == "new" and 0 <= prediction <= 10
