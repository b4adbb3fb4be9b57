"""Helpers for reading query inputs and creating temporary output catalogs."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.schema import KEYWORDS, RESPONSES, USER_REQUESTS, Table
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing
from filmlake.sources.tables import read_table, table_path
from filmlake.workspace import new_temp_path


def get_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, table_path(data_dir, RESPONSES))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_landing(spark, data_dir).read()


def read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEYWORDS)


def read_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_REQUESTS)


def create_empty_catalog(spark: SparkSession) -> Catalog:
    return Catalog(spark, new_temp_path(spark, "catalog"))


def create_writable_copy(spark: SparkSession, data_dir: str, *tables: Table) -> Catalog:
    """Clone the given tables from ``data_dir`` into a new temporary catalog."""
    return Catalog(spark, data_dir).clone_to(new_temp_path(spark, "catalog"), tables)
