"""Data quality jobs that validate the catalogue and the request log and save the failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmlake.operators.frames import create_literal_df
from filmlake.plans.quality import REFERENTIAL_CHECKS, find_failing_ids
from filmlake.plans.user_requests import is_valid_request
from filmlake.schema import USER_REQUESTS
from filmlake.sources.catalog import Catalog
from filmlake.sources.tables import append_new
from filmlake.sources.versions import publish


def audit_catalog(catalog: Catalog, output_path: str) -> DataFrame:
    """Publish ids that fail referential integrity checks. Returns ``checked_rows`` and ``failed_rows`` per check."""
    failing_ids = publish(find_failing_ids(catalog), output_path)
    failure_counts = failing_ids.groupBy("check_name").agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    checks = [(check.name, check.table.name) for check in REFERENTIAL_CHECKS]
    return (
        create_literal_df(catalog.spark, checks, "check_name string, table_name string")
        .join(catalog.row_counts(), "table_name")
        .join(failure_counts, "check_name", "left")
        .select("check_name", col("row_count").alias("checked_rows"), "failed_rows")
        .fillna({"failed_rows": 0})
    )


def validate_requests(requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Return an ``is_valid`` flag per request, and append invalid requests unmodified to a quarantine table."""
    append_new(
        requests.filter(~is_valid_request()).distinct(),
        quarantine_path,
        USER_REQUESTS.key,
    )
    return requests.select(
        "request_id", "question", is_valid_request().alias("is_valid")
    ).distinct()
