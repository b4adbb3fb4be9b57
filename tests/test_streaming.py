"""Test streaming jobs with incremental input, restarts and micro-batch replay."""

import pyarrow.parquet as pq
import pytest

from filmlake import Landing
from filmlake.schema import KEYWORDS, RESPONSES, USER_REQUESTS, Table
from filmlake.streaming.loading import MovieLoad
from tests.building import make_df, movie_body, make_response
from tests.comparing import collect_sorted_rows
from tests.small_crawl import BAFTA_FILM, BAFTA_NOMINATION


def test_running_job_ingests_new_files_from_initially_empty_landing_dir(
    spark, tmp_path
):
    landing = Landing(spark, tmp_path / "landed")
    job = MovieLoad(spark, tmp_path / "job")
    landing.create()
    query = job.start(landing.stream(), interval="1 second")
    try:
        responses = [
            make_response(1, "movie", "m1", movie_body()),
            make_response(2, "cast", "m2", None),
        ]
        landing.add(make_df(spark, RESPONSES.ddl, responses))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "movie_id") == [("m1",)]
