import http.client
import io
import json
import os
import urllib.error
import urllib.request
import uuid
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext

from filmlake import Catalog, Landing
from filmlake.jobs import crawl, repair
from filmlake.queries.crawling import crawl_catalog
from filmlake.queries.merging import refetch_and_merge
from filmlake.queries.statements import load_statement
from filmlake.schema import CATALOG_TABLES, RESPONSES
from filmlake.sources.service import (
    REQUEST_PATHS,
    HttpTransport,
    LiveSource,
    ReplaySource,
    RequestFailed,
)
from filmlake.sources.versions import read_published
from tests import small_crawl
from tests.building import awards_body, make_df, make_responses, listing_body
from tests.comparing import connect, collect_sorted_rows


@dataclass
class FakeService:
    """Fake transport that serves canned pages. Calls are logged to files because it runs in Spark worker processes."""

    requests: list[tuple]
    log_folder: Path
    down: tuple[str, ...] = ()

    def __call__(self, path: str, page: int) -> str | None:
        os.makedirs(self.log_folder, exist_ok=True)
        (self.log_folder / uuid.uuid4().hex).write_text(
            json.dumps([path, page, TaskContext.get().partitionId()])
        )
        if path in self.down:
            raise http.client.IncompleteRead(b"")
        for kind, key, *pages in self.requests:
            if REQUEST_PATHS[kind] % key == path and page < len(pages):
                return json.dumps(pages[page])
        return None

    def calls(self) -> list[list]:
        return sorted(
            json.loads(log_file.read_text()) for log_file in self.log_folder.glob("*")
        )


def make_movie_ids_df(spark, *ids: str):
    return make_df(spark, "movie_id string", [(movie_id,) for movie_id in ids])


def test_live_crawl_builds_catalog_with_one_request_per_page(
    spark, small_catalog, tmp_path
):
    service = FakeService(small_crawl.REQUESTS, tmp_path / "calls")
    output_dir = str(tmp_path / "out")
    crawl.crawl_catalog(
        spark, LiveSource(service, max_concurrent_requests=2), output_dir, 2017, 2021
    )

    for table in CATALOG_TABLES:
        assert collect_sorted_rows(
            Catalog(spark, output_dir).read(table)
        ) == collect_sorted_rows(small_catalog.read(table))
    calls = service.calls()
    assert len(calls) == len({(path, page) for path, page, _ in calls})
    assert {partition_id for *_, partition_id in calls} == {0, 1}
    unanswered_df = read_published(spark, f"{output_dir}/unanswered")
    assert collect_sorted_rows(unanswered_df) == [
        ("year", year, "no answer") for year in ("2018", "2019", "2020")
    ]


def test_live_crawl_assigns_award_ids_in_listing_order_and_records_failure_causes(
    spark, tmp_path
):
    requests = [
        ("year", "2017", listing_body("m9", "down", "m1")),
        *(
            ("awards", movie_id, awards_body(("Fair", movie_id, "Winner")))
            for movie_id in ("m1", "m9")
        ),
    ]
    service = FakeService(
        requests, tmp_path / "calls", down=("/movie/id/down/awards/",)
    )
    movie_awards_df = crawl.crawl_awards(
        spark, LiveSource(service, 2), str(tmp_path / "out"), 2017, 2017
    )
    assert collect_sorted_rows(movie_awards_df, "award_id", "movie_id") == [
        (0, "m9"),
        (1, "m1"),
    ]
    assert collect_sorted_rows(read_published(spark, f"{tmp_path}/out/unanswered")) == [
        ("awards", "down", "IncompleteRead")
    ]


def test_replayed_crawl_loads_only_listed_movies(spark, sample_dir):
    with connect(sample_dir) as conn:
        conn.sql(f"CREATE TABLE listed AS {load_statement('scan_year_listing')}")
        conn.sql(
            """CREATE TABLE reachable AS SELECT * FROM api_responses WHERE kind = 'person'
            OR request_key IN (SELECT movie_id FROM listed WHERE listing_year BETWEEN 2010 AND 2021)"""
        )
        conn.sql("CREATE OR REPLACE VIEW api_responses AS SELECT * FROM reachable")
        expected = {
            table.name: len(conn.sql(load_statement(f"load_{table.name}")).fetchall())
            for table in CATALOG_TABLES
        }
    assert dict(crawl_catalog(spark, sample_dir).collect()) == expected


def test_restarted_fetch_requests_only_missing_responses(spark, tmp_path):
    landing = Landing(spark, tmp_path / "landed")
    movie_ids_df = make_movie_ids_df(spark, "m1", "m1", "m2")
    flaky_service = FakeService(
        small_crawl.REQUESTS, tmp_path / "first", down=("/movie/id/m2/cast/",)
    )
    fetched_df = crawl.fetch_movies(LiveSource(flaky_service, 1), landing, movie_ids_df)
    assert collect_sorted_rows(
        fetched_df.filter("NOT found"), "kind", "request_key", "body"
    ) == [("cast", "m2", None)]
    assert len(flaky_service.calls()) == 6
    assert collect_sorted_rows(
        landing.failures(), "kind", "request_key", "failure"
    ) == [("cast", "m2", "IncompleteRead")]

    healthy_service = FakeService(small_crawl.REQUESTS, tmp_path / "second")
    assert (
        crawl.fetch_movies(LiveSource(healthy_service, 1), landing, movie_ids_df)
        .filter("found")
        .count()
        == 6
    )
    assert healthy_service.calls() == [["/movie/id/m2/cast/", 0, 0]]


def test_batched_fetch_covers_all_keys(spark, small_landing, tmp_path):
    recorded_df = small_landing.read().filter("kind = 'awards'")
    landing = Landing(spark, tmp_path)
    crawl.fetch(
        ReplaySource(recorded_df),
        landing,
        "awards",
        recorded_df.select("request_key").distinct(),
        instalments=3,
    )
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(recorded_df)


def test_live_pagination_stops_at_cycles_and_missing_pages(spark, tmp_path):
    award = small_crawl.BAFTA_FILM
    requests = [
        (
            "awards",
            "whole",
            awards_body(award, next_page=1),
            awards_body(award, award),
            awards_body(award),
        ),
        (
            "awards",
            "circle",
            awards_body(award, next_page=1),
            awards_body(award, next_page=0),
        ),
        ("awards", "gap", awards_body(award, next_page=7)),
        (
            "awards",
            "none",
            awards_body(award, next_page=1, count=0),
            awards_body(award),
        ),
    ]
    landing = Landing(spark, tmp_path / "landed")
    source = LiveSource(FakeService(requests, tmp_path / "calls"), 2)
    pagination_df = crawl.fetch_award_pages(
        source, landing, make_movie_ids_df(spark, "whole", "circle", "gap", "none")
    )
    assert collect_sorted_rows(pagination_df.drop("seq")) == [
        ("circle", 2, 2, "loop"),
        ("gap", 1, 1, "missing"),
        ("none", 1, 0, "done"),
        ("whole", 2, 3, "done"),
    ]
    assert landing.read().count() == 6


def test_refetch_resolves_malformed_response(spark, tmp_path):
    # The error page is synthetic.
    landed_responses = [
        ("year", "2017", listing_body("m5")),
        ("movie", "m5", "<html>"),
        ("cast", "m5", {"results": []}),
    ]
    landing = Landing(spark, tmp_path / "landed")
    landing.add(make_df(spark, RESPONSES.ddl, make_responses(landed_responses)))
    work_list_df = crawl.plan_refetch(landing.read(), str(tmp_path / "work"))
    assert collect_sorted_rows(work_list_df) == [
        ("awards", "m5", 0, None),
        ("movie", "m5", 1, 1),
    ]

    crawl.refetch(
        LiveSource(FakeService(small_crawl.REQUESTS, tmp_path / "calls"), 1),
        landing,
        work_list_df,
    )
    assert crawl.plan_refetch(landing.read(), str(tmp_path / "work")).isEmpty()


def test_repair_fetches_people_in_recovered_cast_despite_failed_request(
    spark, tmp_path
):
    incomplete_df = make_df(
        spark,
        RESPONSES.ddl,
        make_responses([("year", "2017", listing_body("m5")), ("movie", "m5", None)]),
    )
    service = FakeService(
        small_crawl.REQUESTS, tmp_path / "calls", down=("/actor/id/d1/",)
    )
    catalog = Catalog(spark, tmp_path / "catalog")
    result = repair.refetch_and_merge(
        incomplete_df, LiveSource(service, 1), catalog, str(tmp_path / "repair")
    )
    assert (result.requests, len(service.calls()), result.unsettled) == (6, 6, 1)
    assert (
        collect_sorted_rows(catalog.actors, "full_name") == [("Ada",)]
        and catalog.credits.count() == 3
    )


def test_replayed_repair_matches_merge_of_original_and_refetched_responses(
    spark, sample_dir
):
    with connect(sample_dir) as conn:
        baseline_added = {
            name: added
            for name, _, added, *_ in conn.sql(
                load_statement("merge_catalog")
            ).fetchall()
        }
        conn.sql("CREATE TABLE landed AS SELECT * FROM api_responses")
        conn.sql("CREATE OR REPLACE VIEW api_responses AS SELECT * FROM landed")
        conn.sql("CREATE TABLE asked (kind TEXT, request_key TEXT)")
        for _ in range(2):
            conn.sql(
                f"INSERT INTO asked SELECT kind, request_key FROM ({load_statement('plan_refetch')})"
            )
            conn.sql(
                """INSERT INTO landed BY NAME SELECT * REPLACE (seq + 1_000_000_000 AS seq)
                FROM refetch_responses SEMI JOIN asked USING (kind, request_key)"""
            )
        queries = "SELECT DISTINCT * FROM asked", load_statement("plan_refetch")
        request_counts = [len(conn.sql(sql).fetchall()) for sql in queries]
        merge_stats = sorted(conn.sql(load_statement("merge_catalog")).fetchall())
    expected = [
        (*row[:4], row[2] - baseline_added[row[0]], *request_counts)
        for row in merge_stats
    ]
    assert collect_sorted_rows(refetch_and_merge(spark, sample_dir)) == expected


def test_quarantines_only_malformed_responses_without_duplicates(spark, tmp_path):
    # The error page is synthetic.
    landed_responses = [
        ("movie", "m1", "<html>"),
        ("cast", "m1", {"results": []}),
        ("year", "2017", listing_body("m1")),
    ]
    for _ in range(2):
        crawl.validate_crawl(
            make_df(spark, RESPONSES.ddl, make_responses(landed_responses) * 2),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "seq", "body", "status"
    ) == [(0, "<html>", "unreadable")]


@pytest.mark.parametrize(
    "statuses, outcome, calls",
    [
        ([200], "ok", 1),
        ([429, 503, 200], "ok", 3),
        ([404], "HTTP 404", 1),
        ([500] * 9, "HTTP 500", 4),
    ],
)
def test_http_transport_retries_only_transient_errors(
    monkeypatch, statuses, outcome, calls
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if statuses[len(sent_requests) - 1] != 200:
            raise urllib.error.HTTPError(
                request.full_url, statuses[len(sent_requests) - 1], "refused", {}, None
            )
        return io.BytesIO(b"ok")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    transport = HttpTransport(
        "https://films.example/", {"Api-key": "made-up-key"}, first_pause_seconds=0
    )
    try:
        result = transport("/movie/id/a?b/", 2)
    except RequestFailed as exc:
        result = str(exc)
    assert (result, len(sent_requests)) == (outcome, calls)
    assert (
        sent_requests[0].full_url
        == "https://films.example/movie/id/a%3Fb/?page_size=50&page=2"
    )
    assert sent_requests[0].unredirected_hdrs == {"Api-key": "made-up-key"}
    assert "made-up-key" not in repr(transport)
