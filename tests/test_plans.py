"""Test physical plan properties that affect performance at scale but are not visible in results on small data."""

import re

import pytest
from filmlake.queries.lookup import discover_queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        (
            discover_queries()[query](spark, sample_dir)
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("top_genres")
    assert (
        "GreaterThanOrEqual(release_year,2017)" in plan
        and "GreaterThanOrEqual(rating,7.0)" in plan
    )
    assert "ReadSchema: struct<genre:string,release_year:int,rating:double>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_genres",
        "winning_movies_in_genre",
        "rank_directors",
        "winning_actors_by_age",
        "winning_movies_at_event",
    ],
)
def test_top_k_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "scan_movie_details",
        "scan_cast",
        "scan_awards",
        "scan_people",
        "top_genres_from_responses",
    ],
)
def test_json_is_parsed_once_and_kind_filter_is_pushed_down(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "EqualTo(kind," in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["winning_movies_per_event", "top_genres_by_year", "answer_age_requests"]
)
def test_grouped_rankings_use_partial_window_group_limit_and_equi_joins(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop", plan)
