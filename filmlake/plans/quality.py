"""Data quality checks on the stored catalogue: orphaned ids, unreferenced rows and inconsistent spellings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from filmlake import schema
from filmlake.functions.text import collate_alphabetically
from filmlake.operators.frames import union_all, union_labelled
from filmlake.schema import DIRECTOR, Table
from filmlake.sources.catalog import Catalog

# The column that holds each kind of id, per table.
_ID_COLUMNS = {
    "movie": dict.fromkeys(
        (schema.MOVIES, schema.DESCRIPTIONS, schema.CREDITS, schema.MOVIE_AWARDS),
        "movie_id",
    ),
    "award": dict.fromkeys((schema.AWARDS, schema.MOVIE_AWARDS), "award_id"),
    "person": {
        schema.PEOPLE: "person_id",
        schema.CREDITS: "person_id",
        schema.ACTORS: "actor_id",
        schema.DIRECTORS: "director_id",
    },
}


class ReferentialCheck(NamedTuple):
    """A check that every id in ``table`` has a matching row in ``target``, optionally restricted to ``role``."""

    table: Table
    target: Table
    id_kind: str
    role: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table.name}_to_{self.target.name}"


REFERENTIAL_CHECKS = (
    ReferentialCheck(schema.DESCRIPTIONS, schema.MOVIES, "movie"),
    ReferentialCheck(schema.CREDITS, schema.MOVIES, "movie"),
    ReferentialCheck(schema.MOVIE_AWARDS, schema.MOVIES, "movie"),
    ReferentialCheck(schema.MOVIES, schema.DESCRIPTIONS, "movie"),
    ReferentialCheck(schema.MOVIE_AWARDS, schema.AWARDS, "award"),
    ReferentialCheck(schema.CREDITS, schema.PEOPLE, "person"),
    ReferentialCheck(schema.ACTORS, schema.PEOPLE, "person"),
    ReferentialCheck(schema.DIRECTORS, schema.PEOPLE, "person"),
    ReferentialCheck(schema.PEOPLE, schema.CREDITS, "person"),
    ReferentialCheck(schema.DIRECTORS, schema.CREDITS, "person", role=DIRECTOR),
)


def find_failing_ids(catalog: Catalog) -> DataFrame:
    """Return ``check_name``, ``id`` and ``failed_rows`` for every id that fails a referential integrity check.

    All checks on one kind of id share a single aggregation, which counts each id's rows in every table.
    This replaces ten joins, and hot keys are partially aggregated before the shuffle.
    """
    return union_all(
        _find_failing_ids_of_kind(catalog, id_kind) for id_kind in _ID_COLUMNS
    )


def _find_failing_ids_of_kind(catalog: Catalog, id_kind: str) -> DataFrame:
    id_columns = _ID_COLUMNS[id_kind]
    dfs_by_table = {
        table.name: catalog.read(table).withColumnRenamed(column, "id")
        for table, column in id_columns.items()
    }
    checks = [check for check in REFERENTIAL_CHECKS if check.id_kind == id_kind]
    failure_counts = []
    for check in checks:
        is_match = col("source") == check.target.name
        if check.role:
            is_match &= col("role_name") == check.role
        row_count = count_if(col("source") == check.table.name)
        failure_counts.append(
            when(count_if(is_match) == 0, row_count).alias(check.name)
        )
    per_id = union_labelled(dfs_by_table, "source").groupBy("id").agg(*failure_counts)
    per_check = per_id.unpivot(
        "id", [check.name for check in checks], "check_name", "failed_rows"
    )
    return per_check.filter("failed_rows > 0").select(
        "check_name", col("id").cast("string"), "failed_rows"
    )


def label_spellings(catalog: Catalog) -> DataFrame:
    """Count each spelling of a genre, event, outcome or role, both exactly and ignoring case and accents.

    If ``alike_rows`` exceeds ``exact_rows``, an exact-match filter on the label misses rows.
    """
    spellings = {
        name: catalog.read(table).select(name).toDF("spelling")
        for name, table in schema.LABEL_COLUMNS.items()
    }
    counts = (
        union_labelled(spellings, "column_name")
        .filter(isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("exact_rows"))
    )
    # Pre-aggregating limits the expensive collated comparison to one row per distinct spelling.
    variant_window = Window.partitionBy(
        "column_name", collate_alphabetically("spelling")
    )
    most_frequent = F.min(struct(-col("exact_rows"), "spelling")).over(variant_window)[
        "spelling"
    ]
    return counts.withColumns(
        {
            "alike_rows": F.sum("exact_rows").over(variant_window),
            "usual_spelling": most_frequent,
        }
    )
