"""Incremental updates to a stored catalog must not rewrite unaffected files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from filmlake import Catalog, schema
from filmlake.files import Location
from filmlake.jobs.refresh import retire_movies, upsert_movies
from filmlake.jobs.unify import UNIFIED_TABLES, unify_labels
from filmlake.sources.versions import VersionStore, publish
from filmlake.sources.word_index import WordIndex
from tests.building import make_df, make_responses, movie_body, write_file
from tests.comparing import collect_sorted_rows

ROW_FACTORIES = {
    schema.MOVIES: lambda movie_id: (movie_id, "Title", "Drama", 2018, 100, 7.5),
    schema.DESCRIPTIONS: lambda movie_id: (movie_id, f"The plot of movie {movie_id}"),
    schema.CREDITS: lambda movie_id: ("p1", movie_id, "Hero"),
}


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    """Create a catalog with three files of ten movies per table, using paths that need URL encoding."""
    catalog_dir = tmp_path / "our catalogue"
    for table, make_row in ROW_FACTORIES.items():
        for file_index in range(3):
            rows = [make_row(f"m{file_index}{row_index}") for row_index in range(10)]
            write_file(
                catalog_dir / f"{table.name}.parquet/{file_index} +é.parquet",
                table,
                rows,
            )
    return Catalog(spark, catalog_dir)


def names(paths: list[str]) -> list[str]:
    return [Path(urlparse(path).path).name[0] for path in paths]


def make_movie_responses_df(spark, **bodies):
    return make_df(
        spark,
        schema.RESPONSES.ddl,
        make_responses(("movie", *item) for item in bodies.items()),
    )


def test_upsert_rewrites_only_file_containing_updated_movie(spark, catalog):
    movie_storage = catalog.storage(schema.MOVIES)
    upsert_movies(
        make_movie_responses_df(spark, new=movie_body(), m00=movie_body()), catalog
    )
    assert movie_storage.superseded_files() == []
    for title in ("Once", "Twice"):
        upsert_movies(make_movie_responses_df(spark, m15=movie_body(title)), catalog)
    assert (names(movie_storage.files()), names(movie_storage.superseded_files())) == (
        ["0", "2", "p", "p"],
        ["1", "p"],
    )
    catalog.append_new(
        schema.MOVIES,
        make_df(
            spark,
            schema.MOVIES.ddl,
            map(ROW_FACTORIES[schema.MOVIES], ["m15", "newer"]),
        ),
    )
    assert collect_sorted_rows(catalog.movies.groupBy("title").count()) == [
        ("Title", 31),
        ("Twice", 1),
    ]


def test_retire_movies_rewrites_one_file_per_table_and_no_index_files(spark, catalog):
    catalog.index_descriptions()
    counts_df = retire_movies(
        make_movie_responses_df(spark, m21=movie_body(rating=3)), catalog
    )
    assert collect_sorted_rows(counts_df) == sorted(
        [*((table.name, 30, 1, 29) for table in ROW_FACTORIES), ("postings", 90, 3, 87)]
    )
    assert all(
        names(catalog.storage(table).superseded_files()) == ["2"]
        for table in ROW_FACTORIES
    )
    assert (
        Location(spark, f"{catalog.path}/word_index").names()
        == ["tombstones", "v00000000"]
        and catalog.is_indexed()
    )


def test_revision_requires_manifest_to_commit_and_can_delete_all_rows(
    spark, catalog, monkeypatch
):
    person_ids_df = make_df(spark, "person_id string", [("p1",)])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "write_bytes")
        catalog.delete(schema.CREDITS, person_ids_df)
    before_df = catalog.credits
    catalog.delete(schema.CREDITS, person_ids_df)
    assert (before_df.count(), catalog.credits.count()) == (30, 0)


def test_published_revision_replaces_entire_table(spark, catalog):
    publish(
        catalog.credits.filter("movie_id < 'm02'"), f"{catalog.path}/revisions/credits"
    )
    catalog.append_new(
        schema.CREDITS, make_df(spark, schema.CREDITS.ddl, [("p1", "m29", None)])
    )
    catalog.delete(schema.CREDITS, make_df(spark, "movie_id string", [("m00",)]))
    assert collect_sorted_rows(catalog.credits, "movie_id") == [("m01",), ("m29",)]


def test_removed_movie_can_be_reindexed_and_bulk_removal_compacts_index(
    spark, catalog, tmp_path
):
    index = WordIndex(spark, str(tmp_path / "index"))
    index.update(catalog.descriptions)
    index.remove(catalog.movies.filter("movie_id = 'm00'"))
    index.update(make_df(spark, schema.DESCRIPTIONS.ddl, [("m00", "Revived")]))
    assert collect_sorted_rows(index.postings().filter("movie_id = 'm00'")) == [
        ("revived", "m00")
    ]
    index.remove(catalog.movies.filter("movie_id != 'm00'"))
    assert collect_sorted_rows(index.postings()) == [("revived", "m00")]
    (segment,) = VersionStore(spark, str(tmp_path / "index")).current()
    assert collect_sorted_rows(spark.read.parquet(segment), "term", "movie_id") == [
        (None, "m00"),
        ("revived", "m00"),
    ]


def test_unify_labels_recovers_from_interruption_preserves_awards_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    def interrupt_on_awards(catalog: Catalog, table: schema.Table, *args):
        if table is schema.AWARDS:
            raise InterruptedError
        return original_revise(catalog, table, *args)

    catalog = Catalog(spark, odd_dir).clone_to(str(tmp_path), UNIFIED_TABLES)
    original_revise = Catalog.revise
    expected_links = {
        (movie_id, 0 if award_id in (2, 4) else award_id)
        for movie_id, award_id in collect_sorted_rows(catalog.movie_awards)
    }
    write_file(
        tmp_path / "movie_awards.parquet/repeated.parquet",
        schema.MOVIE_AWARDS,
        [("s1", 40)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Catalog, "revise", interrupt_on_awards)
        unify_labels(catalog)
    unify_labels(catalog)

    assert collect_sorted_rows(catalog.movie_awards) == sorted(expected_links)
    assert collect_sorted_rows(catalog.awards, "award_id") == [(0,), (3,), (5,), (6,)]
    assert collect_sorted_rows(catalog.movies.select("genre").distinct()) == [
        (None,),
        ("Crime",),
        ("Drama",),
        ("Drama ",),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/replaced_award_ids")
    ) == [(2, 0), (4, 0)]
    assert ("genre", "Dráma", "Drama") in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/replaced_spellings")
    )
    revisions = set(tmp_path.glob("revisions/*/*"))
    assert all(
        stored == total and not changed
        for _, stored, total, changed in unify_labels(catalog).collect()
    )
    assert set(tmp_path.glob("revisions/*/*")) == revisions
