"""Tests for key constraint checks when no parent table is small enough to broadcast."""

import pytest

from filmlake.operators.constraints import ForeignKey, check_keys
from filmlake.schema import CREDITS
from tests.building import make_df
from tests.comparing import collect_sorted_rows

ARRIVALS_DDL = "arrival int, person_id string, movie_id string"


def test_deduplication_and_key_checks_share_one_shuffle(shuffling_spark):
    movie_fk = ForeignKey(
        "movie_id", make_df(shuffling_spark, "movie_id string", [("m",)]), "no_movie"
    )
    checked_df = check_keys(
        make_df(shuffling_spark, ARRIVALS_DDL, [(0, "p", "m")] * 2),
        CREDITS.key,
        ["arrival"],
        [movie_fk],
    )
    # The second Exchange shuffles the parent table's keys.
    assert (
        checked_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


@pytest.mark.parametrize("repeats", [3, 10_000])
def test_rejection_reasons_are_independent_of_key_skew(shuffling_spark, repeats):
    expected = [
        (0, "p", "x", "no_movie"),
        (1, "x", "m", "no_person"),
        (2, None, "m", "no_person"),
        (3, "p", "m", None),
    ]
    expected += [(4 + i, "p", "m", "duplicate_key") for i in range(repeats)]
    foreign_keys = [
        ForeignKey(
            f"{name}_id",
            make_df(shuffling_spark, f"{name}_id string", [(name[0],)]),
            f"no_{name}",
        )
        for name in ("movie", "person")
    ]
    input_df = make_df(
        shuffling_spark, ARRIVALS_DDL, [row[:3] for row in reversed(expected)] * 2
    )
    assert (
        collect_sorted_rows(
            check_keys(input_df, CREDITS.key, ["arrival"], foreign_keys),
            *input_df.columns,
            "reason",
        )
        == expected
    )
