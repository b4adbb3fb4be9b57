import threading
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from filmlake import Catalog, Landing, schema
from filmlake.jobs.audit import audit_catalog, validate_requests
from filmlake.queries.inputs import read_user_requests, read_responses
from filmlake.sources.tables import table_path
from filmlake.sources.versions import publish, read_published
from filmlake.sources.word_index import WordIndex
from filmlake.workspace import Scratch
from tests.building import make_df, make_response, write_file
from tests.comparing import collect_sorted_rows


def assert_file_ranges_do_not_overlap(table_dir: Path, column: str) -> None:
    values_per_file = [
        pq.read_table(path)[column].drop_null().to_pylist()
        for path in table_dir.rglob("part-*.parquet")
    ]
    ranges = sorted((values[0], values[-1]) for values in values_per_file if values)
    assert all(values == sorted(values) for values in values_per_file)
    assert len(ranges) > 1 and all(
        lower[1] <= upper[0] for lower, upper in pairwise(ranges)
    )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_landing_is_lossless_and_ignores_duplicates(
    spark, odd_dir, tmp_path, file_format
):
    edge_case_rows = [
        make_response(1000, "", "key\r\n", '"\\\u2028\x00🎬'),
        make_response(1001, "007", "", ""),
    ]
    responses_df = read_responses(spark, odd_dir).union(
        make_df(spark, schema.RESPONSES.ddl, edge_case_rows)
    )
    landing = Landing(spark, tmp_path, file_format)
    landing.add(responses_df.filter("seq < 50"))
    landing.add(responses_df)
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(
        responses_df.distinct()
    )


def test_append_ignores_uncommitted_files_from_failed_write(spark, tmp_path):
    write_file(
        tmp_path / "people.parquet/_temporary/0/task_0/part-0.parquet",
        schema.PEOPLE,
        [("p1",)],
    )
    catalog = Catalog(spark, tmp_path)
    catalog.append_new(
        schema.PEOPLE, make_df(spark, schema.PEOPLE.ddl, [("p1",), ("p2",)])
    )
    assert collect_sorted_rows(catalog.people) == [("p1",), ("p2",)]


def test_tables_are_clustered_by_filter_column(shuffling_spark, sample_dir, tmp_path):
    source = Catalog(shuffling_spark, sample_dir)
    tables = [schema.MOVIES, schema.CREDITS, schema.ACTORS]
    target = source.copy_to(str(tmp_path), tables)
    for table in tables:
        assert_file_ranges_do_not_overlap(
            Path(table_path(target.path, table)), table.layout[0]
        )
        assert collect_sorted_rows(target.read(table)) == collect_sorted_rows(
            source.read(table)
        )


def test_word_index_is_clustered_by_term_and_update_is_idempotent(
    shuffling_spark, odd_dir, tmp_path
):
    index = WordIndex(shuffling_spark, str(tmp_path))
    assert index.postings().isEmpty()
    for _ in range(2):
        index.update(Catalog(shuffling_spark, odd_dir).descriptions)
    assert len(list(tmp_path.iterdir())) == 1
    assert_file_ranges_do_not_overlap(tmp_path, "term")


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(1).selectExpr("CAST(raise_error('stopped') AS BIGINT) AS id"),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 2
    publish(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3


def test_audit_saves_failing_ids(spark, odd_dir, tmp_path):
    audit_catalog(Catalog(spark, odd_dir), str(tmp_path))
    failures = collect_sorted_rows(
        read_published(spark, str(tmp_path)), "check_name", "id"
    )
    dangling_references = {
        ("descriptions_to_movies", "gone"),
        ("movie_awards_to_awards", "40"),
        ("actors_to_people", "p0"),
    }
    assert dangling_references < set(failures)


def test_invalid_requests_are_quarantined_once_with_their_input(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        validation_df = validate_requests(
            read_user_requests(spark, odd_dir), str(tmp_path)
        )
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "request_id") == collect_sorted_rows(
        validation_df.filter("NOT is_valid"), "request_id"
    )
    assert ("genre", "drama") in collect_sorted_rows(
        quarantined_df, "question", "first_input"
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        saved_file = Path(urlparse(scratch.save(spark.range(3)).inputFiles()[0]).path)
        assert saved_file.exists() and saved_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not saved_file.parent.exists()
