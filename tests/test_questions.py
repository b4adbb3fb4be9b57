import pytest
from pyspark.sql import DataFrame

from filmlake import Catalog
from filmlake.plans import questions
from filmlake.schema import KEYWORDS
from tests.comparing import collect_sorted_rows


def collect_ordered_values(df: DataFrame, column: str) -> list:
    ranks, values = zip(*collect_sorted_rows(df, "place", column))
    assert ranks == tuple(range(1, len(ranks) + 1))
    return list(values)


def test_top_genres_uses_inclusive_bounds_and_breaks_ties_by_name(small_catalog):
    assert collect_sorted_rows(questions.top_genres(small_catalog)) == [
        (1, "Drama", 2),
        (2, "Comedy", 1),
        (3, "Crime", 1),
    ]


def test_title_sort_is_case_and_accent_insensitive(small_catalog):
    dramas = questions.winning_movies_in_genre(small_catalog, "Drama")
    assert collect_ordered_values(dramas, "title") == ["amber Road", "Élan", "Zephyr"]
    assert collect_sorted_rows(
        questions.winning_movies_in_genre(small_catalog, "Drama", k=2, offset=2)
    ) == [(3, "m1", "Zephyr")]


def test_duplicate_wins_are_counted_once(small_catalog):
    assert questions.winning_movies_in_genre(small_catalog, "Comedy").isEmpty()


def test_avg_length_includes_nominations_and_ignores_null_lengths(small_catalog):
    assert collect_sorted_rows(questions.avg_length_by_genre(small_catalog)) == [
        (1, "Comedy", 90.0),
        (2, "Drama", 110.5),
    ]


def test_rank_directors_sorts_ascending_by_default(small_catalog):
    assert collect_ordered_values(
        questions.rank_directors(small_catalog), "full_name"
    ) == ["Gil", "Fen"]
    assert collect_ordered_values(
        questions.rank_directors(small_catalog, ascending=False), "full_name"
    ) == ["Fen", "Gil"]


def test_age_range_is_inclusive(small_catalog):
    assert collect_sorted_rows(
        questions.winning_actors_by_age(small_catalog, 30, 50)
    ) == [(1, "a1", "Ada", 6), (2, "a2", "Bo", 5)]
    assert collect_ordered_values(
        questions.winning_actors_by_age(small_catalog, 30.5, 50.5), "full_name"
    ) == ["Bo"]
    assert questions.winning_actors_by_age(small_catalog, 50, 30).isEmpty()


def test_event_winners_must_exist_in_movies_table(small_catalog):
    winners = questions.winning_movies_at_event(small_catalog, "BAFTA Awards")
    assert collect_ordered_values(winners, "movie_name") == [
        "Zephyr",
        "amber Road",
        "Élan",
    ]


@pytest.mark.parametrize(
    "question, arguments",
    [
        (questions.winning_movies_in_genre, ["drama"]),
        (questions.winning_movies_at_event, ["Other Festival"]),
        (questions.winning_actors_by_age, [0, 50]),
        (questions.winning_actors_by_age, [30, 121]),
        (questions.winning_actors_by_age, [30, float("nan")]),
    ],
)
def test_invalid_arguments_raise_before_reading_data(
    spark, tmp_path, question, arguments
):
    with pytest.raises(ValueError):
        question(Catalog(spark, tmp_path / "missing"), *arguments)
