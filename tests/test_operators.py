import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from filmlake.operators.constraints import (
    ForeignKey,
    check_columns,
    check_keys,
    split_by_reason,
)
from filmlake.operators.joins import join_skewed
from filmlake.operators.keys import assign_surrogate_keys, lookup_surrogate_keys
from filmlake.operators.ranking import number_rows, top_k, top_k_per_group
from filmlake.schema import CREDITS
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    rng = random.Random(0)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), score)
        for score in rng.sample(range(9999), 3000)
    ]


def rank_within_teams(scores: list[tuple]) -> dict[int, int]:
    team_counts, ranks = Counter(), {}
    for team, score in sorted(scores, key=lambda row: -row[1]):
        team_counts[team] += 1
        ranks[score] = team_counts[team]
    return ranks


def test_number_rows_is_consecutive_across_partitions(shuffling_spark, scores):
    numbered_df = number_rows(
        make_df(shuffling_spark, "team string, score int", scores), ["score"], start=0
    )
    assert collect_sorted_rows(numbered_df, "place", "score") == list(
        enumerate(sorted(score for _, score in scores))
    )


def test_number_rows_restarts_in_each_group(shuffling_spark, scores):
    numbered_df = number_rows(
        make_df(shuffling_spark, "team string, score int", scores),
        [desc("score")],
        ["team"],
    )
    assert dict(
        collect_sorted_rows(numbered_df, "score", "place")
    ) == rank_within_teams(scores)


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_for_small_and_large_k(spark, scores, k):
    top_k_df = top_k_per_group(
        make_df(spark, "team string, score int", scores), ["team"], [desc("score")], k
    )
    expected = {
        score: rank for score, rank in rank_within_teams(scores).items() if rank <= k
    }
    assert dict(collect_sorted_rows(top_k_df, "score", "place")) == expected


def test_top_k_ranks_continue_from_offset(spark):
    assert collect_sorted_rows(
        top_k(spark.range(100), [desc("id")], k=2, offset=10)
    ) == [(11, 89), (12, 88)]


@pytest.fixture(scope="module")
def skewed(shuffling_spark):
    """Return a fact table with half its rows on one join key, and a dimension with most keys in a narrower type."""
    fact_df = shuffling_spark.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    return fact_df, shuffling_spark.range(900).selectExpr(
        "int(id) AS key", "id * 10 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    fact_df, dim_df = skewed
    salted_df = join_skewed(fact_df, dim_df, "key", ["id"], how)
    expected_df = fact_df.join(dim_df, "key", how)
    assert (
        salted_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    fact_df, dim_df = skewed
    joined_df = join_skewed(fact_df, dim_df, "key", ["id"]).select(
        "key", spark_partition_id().alias("task")
    )
    hot_rows_per_partition = (
        joined_df.filter("key = 0").groupBy("task").count().collect()
    )
    assert max(count for _, count in hot_rows_per_partition) < 25_000


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError):
        join_skewed(*skewed, "key", ["id"], "full")


def test_deduplication_ignores_rejected_rows(spark):
    rows = [
        (0, "p", "m", "x" * 256),
        (1, "p", "m", "First acceptable"),
        (2, "p", "m", "Later"),
        (3, None, "unknown", "No person"),
        (4, "p", "unknown", "No movie"),
    ]
    checked_df = check_columns(
        make_df(spark, f"arrival int, {CREDITS.ddl}", rows * 2), CREDITS
    )
    movie_fk = ForeignKey(
        "movie_id", make_df(spark, "movie_id string", [("m",)]), "no_movie"
    )
    valid_df, rejected_df = split_by_reason(
        check_keys(checked_df, CREDITS.key, ["arrival"], [movie_fk])
    )
    assert collect_sorted_rows(valid_df, "arrival", "role_name") == [
        (1, "First acceptable")
    ]
    reasons = [(0, "too_long"), (2, "duplicate_key"), (3, "null_key"), (4, "no_movie")]
    assert collect_sorted_rows(rejected_df, "arrival", "reason") == reasons


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_surrogate_keys_are_null_safe_and_skip_existing_values(request, session):
    spark = request.getfixturevalue(session)
    df = make_df(
        spark,
        "seen int, name string",
        [(3, "b"), (2, None), (1, "known"), (4, None), (0, "B")],
    )
    existing_keys = make_df(
        spark, "key bigint, name string", [(9, "known"), (7, "known")]
    )
    new_keys = assign_surrogate_keys(
        df, ["name"], ["seen"], "key", existing_keys, start=10
    )
    assert collect_sorted_rows(new_keys) == [(10, "B"), (11, None), (12, "b")]
    links = lookup_surrogate_keys(
        df.union(df), "seen", existing_keys.union(new_keys), ["name"], "key"
    )
    assert collect_sorted_rows(links) == [(0, 10), (1, 7), (2, 11), (3, 12), (4, 11)]
