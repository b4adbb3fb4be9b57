import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from filmlake import Catalog, Landing, LoadRules, schema
from filmlake.jobs.load import CatalogInUse, load_catalog, merge_responses, merge_tables
from filmlake.jobs.refresh import retire_movies, upsert_movies
from filmlake.plans import loading
from filmlake.queries.inputs import get_landing
from filmlake.queries.merging import merge_catalog
from filmlake.queries.statements import load_statement
from filmlake.schema import CATALOG_TABLES, RESPONSES
from filmlake.sources import payloads
from tests import odd_tables, small_crawl
from tests.building import (
    awards_body,
    make_df,
    make_responses,
    movie_body,
    make_response,
    write_file,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


@pytest.fixture
def catalog_copy(spark, small_catalog, tmp_path) -> Catalog:
    return Catalog(spark, shutil.copytree(small_catalog.path, tmp_path / "catalog"))


def test_rating_threshold_is_exclusive_and_only_first_genre_is_kept(small_catalog):
    genres = {
        "m1": "Drama",
        "m2": "Drama",
        "m3": "Drama",
        "m4": "Comedy",
        "m5": "Comedy",
        "m7": "Crime",
    }
    assert (
        dict(collect_sorted_rows(small_catalog.movies, "movie_id", "genre")) == genres
    )
    assert dict(collect_sorted_rows(small_catalog.descriptions)).keys() == genres.keys()
    assert collect_sorted_rows(
        small_catalog.rejects_of(schema.MOVIES), "movie_id", "reason"
    ) == [("m6", "low_rating")]


def test_loads_actors_from_leading_roles_including_rejected_movies(small_catalog):
    ages = {"a1": 30, "a2": 50, "a3": None, "a5": 42, "d1": None, "d2": 51}
    assert dict(collect_sorted_rows(small_catalog.actors, "actor_id", "age")) == ages
    assert collect_sorted_rows(small_catalog.people) == [
        (person_id,) for person_id in ages
    ]


def test_director_selection_strategies(small_catalog, small_landing):
    assert collect_sorted_rows(small_catalog.directors) == [
        ("a2", "Bo"),
        ("d1", "Fen"),
        ("d2", "Gil"),
    ]
    responses = small_landing.read()
    roles = loading.billed_roles(payloads.casts(responses))
    persons = loading.select_best_person_responses(payloads.persons(responses))
    matched_df = loading.director_verdicts(
        roles, persons, LoadRules(director_pick="matched")
    )
    assert collect_sorted_rows(matched_df, "full_name") == [
        ("Fen",),
        ("Gil",),
        ("Hal",),
    ]


def test_credits_enforce_foreign_key_and_unique_constraints(small_catalog):
    assert small_catalog.credits.count() == 18
    assert collect_sorted_rows(
        small_catalog.rejects_of(schema.CREDITS), "movie_id", "person_id", "reason"
    ) == [
        ("m1", "d1", "duplicate_key"),
        ("m3", "d3", "no_person"),
        ("m6", "a5", "no_movie"),
        ("m6", "d2", "no_movie"),
    ]


def test_award_ids_follow_first_seen_order_and_orphan_links_are_kept(small_catalog):
    crawl = small_crawl
    ordered_awards = [
        crawl.GLOBES_FILM,
        crawl.GLOBES_SCORE,
        crawl.BAFTA_FILM,
        crawl.BAFTA_SOUND,
        crawl.BAFTA_NOMINATION,
    ]
    assert collect_sorted_rows(small_catalog.awards) == [
        (award_id, *award) for award_id, award in enumerate(ordered_awards)
    ]
    links = collect_sorted_rows(small_catalog.movie_awards)
    assert len(links) == 13 and ("m6", 2) in links


def test_rerunning_completed_load_writes_no_files(small_landing, catalog_copy):
    files_before = list_files(Path(catalog_copy.path))
    summary = {
        name: counts
        for name, *counts in load_catalog(small_landing, catalog_copy).collect()
    }
    assert list_files(Path(catalog_copy.path)) == files_before
    assert (
        len(summary) == 8
        and summary["credits"] == [18, 4]
        and summary["people"] == [6, 0]
    )


@pytest.mark.parametrize(
    "first",
    [[], [make_response(0, "year", "2017", "{}")]],
    ids=["one less", "another body"],
)
def test_initial_load_raises_if_catalog_contains_different_data(
    spark, catalog_copy, tmp_path, first
):
    write_file(tmp_path / "other.parquet", RESPONSES, first + small_crawl.RESPONSES[1:])
    with pytest.raises(CatalogInUse):
        load_catalog(Landing(spark, tmp_path / "other.parquet"), catalog_copy)


class FailingCatalog(Catalog):
    """Catalog that simulates a crash after writing one row to the awards or descriptions table."""

    def append_new(self, table, df):
        if table not in (schema.AWARDS, schema.DESCRIPTIONS):
            return super().append_new(table, df)
        super().append_new(table, df.orderBy(*table.key).offset(1).limit(1))
        raise ConnectionError("stopped")


def test_restarted_load_matches_uninterrupted_load(spark, odd_dir, tmp_path):
    landing = get_landing(spark, odd_dir)
    with pytest.raises(ConnectionError):
        load_catalog(landing, FailingCatalog(spark, tmp_path))
    movie_files_before = list_files(tmp_path / "movies.parquet")
    assert not (tmp_path / "movie_awards.parquet").exists()

    catalog = Catalog(spark, tmp_path)
    duplicates_path = tmp_path / "landed again.parquet"
    write_file(
        duplicates_path,
        RESPONSES,
        odd_tables.TABLES["api_responses"] + odd_tables.TABLES["api_responses"][:1],
    )
    load_catalog(Landing(spark, duplicates_path), catalog)
    assert list_files(tmp_path / "movies.parquet") == movie_files_before
    for table in CATALOG_TABLES:
        assert_matches_sql(
            catalog.read(table), load_statement(f"load_{table.name}"), odd_dir
        )
    assert catalog.rejects.count() == catalog.rejects.distinct().count()
    assert ("robot", "m1") in collect_sorted_rows(catalog.word_index.postings())


class CatalogFailingInRejects(FailingCatalog):
    """FailingCatalog that also crashes after quarantining one rejected credit."""

    def quarantine(self, table, rejected_df):
        if table is not schema.CREDITS:
            return super().quarantine(table, rejected_df)
        super().quarantine(table, rejected_df.limit(1))
        raise ConnectionError("stopped")


def test_restart_on_edge_case_crawl_writes_only_pending_rejects(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing = get_landing(spark, odd_dir)
    baseline = Catalog(spark, tmp_path / "unbroken")
    restarted = Catalog(spark, tmp_path / "restarted")
    load_catalog(landing, baseline)
    with pytest.raises(ConnectionError):
        load_catalog(landing, CatalogFailingInRejects(spark, restarted.path))

    quarantine_spy = spy_on(monkeypatch, restarted, "quarantine")
    load_catalog(landing, restarted)
    assert sorted(call.args[0].name for call in quarantine_spy.call_args_list) == [
        "credits",
        "movie_awards",
    ]
    for table in CATALOG_TABLES:
        assert collect_sorted_rows(restarted.read(table)) == collect_sorted_rows(
            baseline.read(table)
        )
        assert collect_sorted_rows(restarted.rejects_of(table)) == collect_sorted_rows(
            baseline.rejects_of(table)
        )


def test_merge_preserves_existing_rows_and_ids_and_updates_index_idempotently(
    spark, catalog_copy
):
    new_award = ("Fair", "Film", "Winner")
    requests = [
        ("movie", "m1", movie_body("Renamed", description="Rewritten")),
        ("movie", "m8", movie_body("New", description="Another robot")),
        ("movie", "m9", movie_body(rating=2)),
        ("awards", "m8", awards_body(new_award, small_crawl.BAFTA_FILM)),
    ]
    responses = make_df(spark, RESPONSES.ddl, make_responses(requests))
    rejects_before = catalog_copy.rejects.count()
    for _ in range(2):
        merge_tables(
            responses, catalog_copy, [schema.DESCRIPTIONS, schema.MOVIE_AWARDS]
        )

    assert collect_sorted_rows(
        catalog_copy.movies.filter("movie_id IN ('m1', 'm8')"), "title"
    ) == [("New",), ("Zephyr",)]
    assert collect_sorted_rows(catalog_copy.awards)[5:] == [(5, *new_award)]
    assert collect_sorted_rows(catalog_copy.movie_awards.filter("movie_id = 'm8'")) == [
        ("m8", 2),
        ("m8", 5),
    ]
    postings = catalog_copy.word_index.postings().filter(
        "term IN ('robot', 'rewritten')"
    )
    assert collect_sorted_rows(postings) == [
        ("robot", "m1"),
        ("robot", "m4"),
        ("robot", "m8"),
    ]
    assert catalog_copy.rejects.count() == rejects_before + 1


def test_merge_summary_scans_full_tables_only_for_total_counts(
    spark, catalog_copy, monkeypatch
):
    def append_movie(*_):
        catalog_copy.append_new(
            schema.MOVIES,
            make_df(spark, schema.MOVIES.ddl, [("m8", None, None, None, None, 7.0)]),
        )

    catalog_copy.delete(schema.MOVIES, make_df(spark, "movie_id string", [("m7",)]))
    write_file(
        Path(catalog_copy.path) / "people.parquet/odd rows.parquet",
        schema.PEOPLE,
        [("a1",), (None,)],
    )
    monkeypatch.setattr("filmlake.jobs.load.merge_tables", append_movie)
    counts_df = merge_responses(make_df(spark, RESPONSES.ddl, []), catalog_copy)
    catalog_copy.append_new(
        schema.PEOPLE, make_df(spark, schema.PEOPLE.ddl, [("after the merge",)])
    )

    summary = {name: counts for name, *counts in counts_df.collect()}
    assert (
        len(summary) == 8
        and summary["movies"] == [5, 1, 6]
        and summary["people"] == [8, 0, 8]
    )
    assert (
        counts_df.inputFiles()
        and not counts_df.select("table_name", "added_rows").inputFiles()
    )


def spy_on(monkeypatch, target, name: str) -> Mock:
    monkeypatch.setattr(target, name, spy := Mock(wraps=getattr(target, name)))
    return spy


def test_two_merges_of_edge_case_crawl_parse_and_validate_people_once(
    spark, odd_dir, monkeypatch
):
    parse_spy = spy_on(monkeypatch, payloads, "parse_documents")
    validation_spies = [
        spy_on(monkeypatch, loading, name)
        for name in ("actor_verdicts", "director_verdicts")
    ]
    append_spy = spy_on(monkeypatch, Catalog, "append_new")
    monkeypatch.setattr(Catalog, "append_new", lambda *args: append_spy(*args))
    assert_matches_sql(
        merge_catalog(spark, odd_dir), load_statement("merge_catalog"), odd_dir
    )
    assert [spy.call_count for spy in (parse_spy, *validation_spies)] == [4, 1, 1]
    assert append_spy.call_count == 2 * len(CATALOG_TABLES)


def test_upsert_recovers_from_partial_write_and_is_idempotent(spark, catalog_copy):
    requests = [
        ("movie", "m1", movie_body("Old")),
        ("movie", "m1", movie_body(None)),
        ("movie", "m8", movie_body()),
    ]
    responses = make_df(spark, RESPONSES.ddl, make_responses(requests))
    existing_rows = collect_sorted_rows(catalog_copy.movies)
    partial_write_path = (
        Path(catalog_copy.path) / "revisions/movies/v00000000/part-0.parquet"
    )
    write_file(partial_write_path, schema.MOVIES, existing_rows[:1])
    assert collect_sorted_rows(catalog_copy.movies) == existing_rows

    changed_df = upsert_movies(responses, catalog_copy).filter(
        "change_type != 'unchanged'"
    )
    changes = collect_sorted_rows(changed_df, "movie_id", "title", "change_type")
    assert changes == [("m1", None, "updated"), ("m8", "Title", "inserted")]

    files_before = list_files(Path(catalog_copy.path))
    assert (
        collect_sorted_rows(upsert_movies(responses, catalog_copy), "change_type")
        == [("unchanged",)] * 7
    )
    assert list_files(Path(catalog_copy.path)) == files_before


def test_append_checked_quarantines_constraint_violations(spark, catalog_copy):
    rows = [("a5", "m1", "Cameo")] * 2 + [
        ("a5", "m1", "Extra"),
        ("x" * 300, "m1", None),
        ("a5", "gone", None),
    ]
    catalog_copy.append_checked(
        schema.CREDITS, make_df(spark, schema.CREDITS.ddl, [*rows, (None, "m1", None)])
    )
    assert (
        collect_sorted_rows(
            catalog_copy.credits.filter("person_id NOT LIKE 'd%' AND person_id >= 'a5'")
        )
        == rows[:1]
    )
    reasons = collect_sorted_rows(
        catalog_copy.rejects_of(schema.CREDITS).filter("seq IS NULL"), "reason"
    )
    assert reasons == [("duplicate_key",), ("no_movie",), ("null_key",), ("too_long",)]


@pytest.mark.parametrize("settings", [{"director_pick": "last"}, {"billed_roles": 2}])
def test_load_rules_reject_invalid_settings(settings):
    with pytest.raises(ValueError):
        LoadRules(**settings)
