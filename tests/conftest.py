import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from filmlake import Catalog, Landing, build_session
from filmlake.jobs.load import load_catalog
from tests import odd_tables, small_crawl
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Python workers need to import the library and the test fakes for the web service.
    search_path = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Use an unusual time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing off, so small tables behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def small_landing(spark, tmp_path_factory) -> Landing:
    data_dir = write_tables(
        tmp_path_factory.mktemp("small"), api_responses=small_crawl.RESPONSES
    )
    return Landing(spark, f"{data_dir}/api_responses.parquet")


@pytest.fixture(scope="session")
def small_catalog(spark, small_landing, tmp_path_factory) -> Catalog:
    """Return a shared catalog loaded from the small crawl. Tests must not modify it."""
    catalog = Catalog(spark, tmp_path_factory.mktemp("catalog"))
    load_catalog(small_landing, catalog)
    return catalog
