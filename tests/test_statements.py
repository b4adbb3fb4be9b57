"""Every query with a plain SQL equivalent must match its results on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmlake.queries.lookup import discover_queries
from filmlake.queries.statements import load_statement, list_statement_names
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since Spark scheduling overhead dominates on small datasets."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            discover_queries()[name](spark, data_dirs[data]),
            load_statement(name),
            data_dirs[data],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_statement
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_statement(comparisons, name, data):
    comparisons[name, data].result()
