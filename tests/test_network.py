"""Compare network jobs with brute-force results on small graphs with hubs, large casts, chains and isolated nodes."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from filmlake import Catalog
from filmlake.operators import graph
from filmlake.operators.overlap import find_top_overlaps
from filmlake.operators.set_tiles import best_in_tiles
from filmlake.plans import network
from filmlake.queries.statements import load_statement
from filmlake.workspace import Scratch
from tests.building import write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

Casts = dict[str, set[str]]


def make_edge_case_casts() -> Casts:
    rng = random.Random(0)
    casts = {f"m{i}": {f"p{rng.randrange(25)}" for _ in range(3)} for i in range(30)}
    for movie in list(casts)[::2]:
        casts[movie].add("hub")
    casts |= {
        f"chain{step}": {f"link{step}" if step else "p0", f"link{step + 1}"}
        for step in range(5)
    }
    casts |= {
        f"island{step}": {f"i{step * 7 % 31}", f"i{(step + 1) * 7 % 31}"}
        for step in range(30)
    }
    return casts | {
        "solo": {"loner"},
        "solo again": {"loner"},
        "same": {"same", "", "Ä"},
    }


def make_large_casts() -> Casts:
    rng = random.Random(1)
    casts = {f"m{i:02}": {f"p{rng.randrange(40)}" for _ in range(3)} for i in range(70)}
    for cast in casts.values():
        cast.update(
            hub for hub in ("hub1", "hub2", "hub3", "hub4") if rng.random() < 0.6
        )
    casts |= {f"series{i}": {f"regular{j}" for j in range(14)} for i in range(9)}
    casts["spin-off"] = {"regular8", "regular9", "hub1"}
    return casts | {
        f"crowd{i}": {f"p{person}" for person in range(i, 60, 1 + i)} for i in range(3)
    }


def make_catalog(spark, data_dir, casts: Casts) -> Catalog:
    rng = random.Random(2)
    credits = [
        (person, movie, rng.choice(["Director", "Extra", None]))
        for movie, cast in casts.items()
        for person in sorted(cast)
    ]
    movies = [
        (movie, None, None, None, None, rng.choice([None, 7.0, 8.5]))
        for movie in list(casts)[1:]
    ]
    return Catalog(spark, write_tables(data_dir, credits=credits, movies=movies))


def compute_distances(casts: Casts, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbor in (
            set().union(*(cast for cast in casts.values() if person in cast))
            - distances.keys()
        ):
            distances[neighbor] = distances[person] + 1
            queue.append(neighbor)
    return distances


def test_connected_components_match_bfs(shuffling_spark, tmp_path):
    casts = make_edge_case_casts()
    reachable = {
        person: compute_distances(casts, person)
        for person in set().union(*casts.values())
    }
    components = network.collaboration_components(
        make_catalog(shuffling_spark, tmp_path, casts).credits
    )
    assert collect_sorted_rows(components) == sorted(
        (person, min(members), len(members)) for person, members in reachable.items()
    )


def test_collaboration_distance_matches_bfs(shuffling_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "_LAYERS_PER_TABLE", 3)
    casts = make_edge_case_casts()
    expected = compute_distances(casts, "p0")
    distances = network.collaboration_distance(
        make_catalog(shuffling_spark, tmp_path, casts).credits, "p0"
    )
    people = sorted(set().union(*casts.values()))
    assert collect_sorted_rows(distances) == [
        (person, "p0", expected.get(person)) for person in people
    ]


def test_most_prolific_director_breaks_ties_by_lowest_id(spark, tmp_path):
    roles = [("a", "director"), ("c", "Director"), ("b", "Director")]
    credits = [
        (person, movie, role) for person, role in roles for movie in ("m1", "m2")
    ]
    credits = Catalog(spark, write_tables(tmp_path, credits=credits)).credits
    assert network.find_most_prolific_director(credits) == "b"
    assert (
        network.find_most_prolific_director(credits.filter("person_id = 'a'")) is None
    )


def test_influence_is_within_one_percent_of_exact_pagerank(spark, tmp_path):
    casts = make_edge_case_casts() | make_large_casts()
    people = sorted(set().union(*casts.values()))
    incidence = np.array(
        [[person in cast for cast in casts.values()] for person in people], dtype=float
    )
    transition_matrix = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    expected = np.linalg.solve(
        np.eye(len(people)) - 0.85 * transition_matrix, np.full(len(people), 0.15)
    )

    ids, credit_counts, influence = zip(
        *collect_sorted_rows(
            network.person_influence(make_catalog(spark, tmp_path, casts).credits)
        )
    )
    assert list(ids) == people and list(credit_counts) == list(incidence.sum(axis=1))
    assert influence == pytest.approx(expected, rel=0.01)


def expected_related_movies(casts: Casts) -> list[tuple]:
    candidates = defaultdict(list)
    for movie, other in permutations(casts, 2):
        if len(casts[movie] & casts[other]) >= 2:
            candidates[movie].append((-len(casts[movie] & casts[other]), other))
    return [
        (movie, rank, other, -negated_overlap)
        for movie in sorted(candidates)
        for rank, (negated_overlap, other) in enumerate(
            sorted(candidates[movie])[:5], 1
        )
    ]


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"core_size": 4, "small_team": 1},
        {"core_size": 2, "small_team": 8},
        {"core_size": 6, "paired": 3},
    ],
)
def test_related_movies_are_exact_regardless_of_tuning(spark, tmp_path, tuning):
    casts = make_large_casts()
    credits = make_catalog(spark, tmp_path, casts).credits.select(
        "person_id", "movie_id"
    )
    assert collect_sorted_rows(
        find_top_overlaps(credits, 5, **tuning)
    ) == expected_related_movies(casts)


@pytest.fixture
def saved_rows(spark, tmp_path_factory, monkeypatch):
    """Return a function that verifies related movies for the given casts and counts materialized intermediate rows."""
    row_counts, original_save = [], Scratch.save

    def counting_save(scratch: Scratch, df):
        saved_df = original_save(scratch, df)
        row_counts.append(saved_df.count())
        return saved_df

    def count_intermediate_rows(casts: Casts) -> int:
        row_counts.clear()
        credits = make_catalog(spark, tmp_path_factory.mktemp("casts"), casts).credits
        assert collect_sorted_rows(
            network.related_movies(credits)
        ) == expected_related_movies(casts)
        return sum(row_counts)

    monkeypatch.setattr(Scratch, "save", counting_save)
    return count_intermediate_rows


def test_intermediate_rows_scale_linearly_for_series_with_changing_guests(saved_rows):
    def make_series_casts(num_episodes: int) -> Casts:
        regulars = {f"regular{i}" for i in range(13)}
        return {f"e{i}": regulars | {f"guest{i // 2}"} for i in range(num_episodes)}

    assert saved_rows(make_series_casts(400)) <= 2.1 * saved_rows(
        make_series_casts(200)
    )


@pytest.mark.parametrize("cast_size, people", [(12, 16), (14, 20)])
def test_intermediate_rows_are_bounded_for_highly_overlapping_casts(
    saved_rows, cast_size, people
):
    rng = random.Random(4)
    person_ids = [f"p{i}" for i in range(people)]
    assert (
        saved_rows(
            {f"m{i}": set(rng.sample(person_ids, cast_size)) for i in range(400)}
        )
        < 30_000
    )


def test_adaptive_threshold_prunes_most_comparisons_for_large_cast_pool(
    saved_rows, monkeypatch
):
    def counting_best_in_tiles(tiles, k: int):
        comparison_counts.append(
            tiles.selectExpr("coalesce(sum(size(sets) * size(rivals)), 0)").first()[0]
        )
        return best_in_tiles(tiles, k)

    monkeypatch.setattr(
        "filmlake.operators.overlap.best_in_tiles", counting_best_in_tiles
    )
    rng = random.Random(5)
    person_ids = [f"p{i}" for i in range(40)]
    comparison_counts = []
    saved_rows({f"m{i}": set(rng.sample(person_ids, 12)) for i in range(1500)})
    # Without pruning, each of a movie's 66 cast pairs (of 780 possible) is compared with every movie sharing that pair.
    assert 0 < sum(comparison_counts) < 1500 * 66 * (1500 * 66 / 780) / 3


@pytest.mark.parametrize("crowded_above", [0, 3])
def test_director_actor_pairs_are_exact_with_large_casts(
    spark, tmp_path, crowded_above
):
    pairs = network.director_actor_pairs(
        make_catalog(spark, tmp_path, make_large_casts()), crowded_above
    )
    assert_matches_sql(pairs, load_statement("director_actor_pairs"), tmp_path)


def test_recovers_synthetic_communities_despite_hub_noise_and_isolated_nodes(
    spark, tmp_path
):
    rng, casts = random.Random(3), {"solo": {"loner"}}
    casts |= {f"short{i}": {f"unconnected{i}"} for i in range(2_000)}
    for i in range(480):
        cast = {f"{i % 8}-{rng.randrange(40)}" for _ in range(4)}
        if rng.random() < 0.1:
            cast.add(f"{rng.randrange(8)}-{rng.randrange(40)}")
        casts[f"m{i}"] = cast | ({"hub"} if rng.random() < 0.5 else set())

    assignments = collect_sorted_rows(
        network.collaboration_communities(make_catalog(spark, tmp_path, casts).credits)
    )
    assert [person for person, *_ in assignments] == sorted(
        set().union(*casts.values())
    )
    assert ("loner", "loner", 1, 1.0) in assignments
    sizes = Counter(community for _, community, *_ in assignments)
    assert all(size == sizes[community] for _, community, size, _ in assignments)

    assignments = [row for row in assignments if not row[0].startswith("unconnected")]
    matches = Counter(
        (person[0], community) for person, community, *_ in assignments
    ).most_common(8)
    assert (
        len({true_label for (true_label, _), _ in matches})
        == len({community for (_, community), _ in matches})
        == 8
    )
    assert sum(count for _, count in matches) >= 0.95 * len(assignments)


@pytest.mark.parametrize("unrelated", [0, 5_000])
def test_two_disjoint_groups_form_two_communities_regardless_of_isolated_nodes(
    spark, tmp_path, unrelated
):
    casts = {f"short{i}": {f"unconnected{i}"} for i in range(unrelated)}
    for group in "ab":
        regulars = {f"{group} director", f"{group} star"}
        casts |= {
            f"{group}{i}": regulars | {f"{group} guest{i // 2}"} for i in range(60)
        }
    assignments = network.collaboration_communities(
        make_catalog(spark, tmp_path, casts).credits
    )
    group_communities = assignments.filter(
        "person_id NOT LIKE 'unconnected%'"
    ).selectExpr("left(person_id, 1)", "community_id")
    assert collect_sorted_rows(group_communities.distinct()) == [
        ("a", "a director"),
        ("b", "b director"),
    ]
