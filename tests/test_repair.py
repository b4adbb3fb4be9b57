import pytest

from filmlake import Catalog, Landing
from filmlake.jobs import repair
from filmlake.jobs.repair import refetch_and_merge
from filmlake.plans.crawl import find_pending_requests
from filmlake.schema import RESPONSES
from filmlake.sources import payloads
from filmlake.sources.service import ReplaySource
from filmlake.sources.versions import read_published
from tests.building import (
    cast_body,
    make_df,
    make_responses,
    listing_body,
    movie_body,
    person_body,
    write_file,
)
from tests.comparing import collect_sorted_rows


def test_repair_parses_crawl_once_per_response_kind(spark, tmp_path, monkeypatch):
    crawl_responses = [
        ("year", "2017", listing_body("m1")),
        ("movie", "m1", movie_body()),
        ("awards", "m1", None),
        ("person", "a1", person_body("Settled")),
        ("person", "a2", None, person_body("On a later page")),
    ]
    replay_responses = [
        ("cast", "m1", cast_body(("a1", "Hero"), ("a2", "Rival"), ("a3", "Cameo"))),
        *(
            ("person", person_id, person_body("Answered"))
            for person_id in ("a1", "a2", "a3")
        ),
    ]
    write_file(tmp_path / "crawl.parquet", RESPONSES, make_responses(crawl_responses))
    original_parse = payloads.parse_documents
    parsed_paths = []

    def counting_parse(df, column):
        parsed_paths.extend(
            path for path in df.inputFiles() if path.endswith("/crawl.parquet")
        )
        return original_parse(df, column)

    monkeypatch.setattr(payloads, "parse_documents", counting_parse)
    crawl_df = Landing(spark, tmp_path / "crawl.parquet").read()
    catalog = Catalog(spark, tmp_path / "catalog")
    source = ReplaySource(
        make_df(spark, RESPONSES.ddl, make_responses(replay_responses))
    )
    assert refetch_and_merge(crawl_df, source, catalog, str(tmp_path)).requests == 4
    assert collect_sorted_rows(read_published(spark, f"{tmp_path}/unsettled")) == [
        ("awards", "m1", 1, 2)
    ]
    assert collect_sorted_rows(catalog.actors, "full_name") == [
        ("Answered",),
        ("On a later page",),
        ("Settled",),
    ]
    assert len(parsed_paths) == len(payloads.RESULT_SCHEMAS)


# Synthetic crawl with malformed bodies, duplicate rows, and roles and listings with null IDs.
INCOMPLETE_CRAWL = 2 * make_responses(
    [
        ("year", "2017", listing_body("m1", None, "m1")),
        ("movie", "m1", None),
        ("movie", "m1", "{"),
        ("person", "settled", person_body(None)),
        ("person", "broken", "{"),
    ]
)
LATE_RESPONSES = 2 * make_responses(
    [
        (
            "cast",
            "m1",
            cast_body(
                ("settled", "Hero"), ("broken", None), (None, "Extra"), ("new", "Cameo")
            ),
        ),
        ("movie", "m1", {"results": {}}),
        ("person", "new", person_body("New")),
        ("person", "settled", person_body("Never asked for")),
    ],
    first_seq=10,
)


@pytest.fixture
def repair_gaps(shuffling_spark, tmp_path, monkeypatch):
    """Return a function that runs a repair without merging and returns the request count and pending requests."""
    monkeypatch.setattr(repair, "merge_responses", lambda *_: None)

    def run_repair(crawl_rows: list[tuple]) -> tuple[int, list[tuple]]:
        crawl_df, replay_df = (
            make_df(shuffling_spark, RESPONSES.ddl, rows)
            for rows in (crawl_rows, LATE_RESPONSES)
        )
        catalog = Catalog(shuffling_spark, tmp_path / "catalog")
        result = refetch_and_merge(
            crawl_df, ReplaySource(replay_df), catalog, str(tmp_path)
        )
        return result.requests, collect_sorted_rows(
            read_published(shuffling_spark, f"{tmp_path}/unsettled")
        )

    return run_repair


def test_crawl_attempt_counts_are_computed_once_for_all_requests(
    repair_gaps, monkeypatch
):
    original_ledger_of, calls = repair.ledger_of, []
    monkeypatch.setattr(
        repair, "ledger_of", lambda *args: calls.append(1) or original_ledger_of(*args)
    )
    repair_gaps(INCOMPLETE_CRAWL)
    assert len(calls) == 1


def test_second_repair_retries_only_pending_requests(spark, repair_gaps):
    pending = [
        ("awards", "m1", 0, None),
        ("movie", "m1", 3, 11),
        ("person", "broken", 1, 4),
    ]
    assert (
        collect_sorted_rows(
            find_pending_requests(
                make_df(spark, RESPONSES.ddl, INCOMPLETE_CRAWL + LATE_RESPONSES)
            )
        )
        == pending
    )
    assert repair_gaps(INCOMPLETE_CRAWL) == (5, pending)
    assert repair_gaps(INCOMPLETE_CRAWL) == (3, pending)


def test_empty_crawl_needs_no_repair(repair_gaps):
    assert repair_gaps([]) == (0, [])
