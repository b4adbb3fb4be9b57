"""Export the catalogue as MySQL scripts, for a database that stores every value as text. No connection is opened.

A dump is a directory of scripts to run in path order: ``0-schema.sql``, then one directory per table, parents
before children. The files within a directory are written by different tasks, and may be run in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from filmlake import schema
from filmlake.operators.constraints import check_table, split_by_reason
from filmlake.schema import (
    CATALOG_TABLES,
    MAX_TEXT_CHARACTERS,
    Table,
    split_by_dependency,
)
from filmlake.sources.catalog import Catalog
from filmlake.sources.text_form import to_text_form
from filmlake.sources.versions import VersionStore
from filmlake.workspace import Scratch, run_concurrently

# Table names in the target database, and the column names that differ there.
TABLE_NAMES = {
    schema.MOVIES: "movie_data",
    schema.DESCRIPTIONS: "movie_description",
    schema.AWARDS: "awards",
    schema.MOVIE_AWARDS: "movies_awards",
    schema.PEOPLE: "person_data",
    schema.ACTORS: "actor_data",
    schema.DIRECTORS: "director_data",
    schema.CREDITS: "cast",
}
COLUMN_NAMES = {
    "release_year": "year",
    "movie_length": "length",
    "outcome": "nomineeORwinner",
    "role_name": "role",
}

# MySQL escape sequences for string literals. The backslash must be replaced first.
_ESCAPES = {
    "\\": r"\\",
    "'": r"\'",
    "\0": r"\0",
    "\n": r"\n",
    "\r": r"\r",
    "\x1a": r"\Z",
}
_SCHEMA_SCRIPT = "0-schema.sql"
# Setting sql_mode also disables NO_BACKSLASH_ESCAPES.
_PREAMBLE = "SET NAMES utf8mb4; SET SESSION sql_mode = 'STRICT_ALL_TABLES';"


def write_dump(
    catalog: Catalog, path: str, quarantine: Catalog, statement_bytes: int = 1 << 18
) -> str:
    """Write the scripts to a new version under ``path``, and return its directory.

    The scripts are idempotent: they keep existing tables and insert only new keys, so they can be rerun after an
    interruption. Rows with oversized values or no exported parent go to the rejects of ``quarantine``; duplicate rows
    are written once. Each INSERT statement is roughly ``statement_bytes`` long.
    """
    spark, exported = catalog.spark, {}
    with Scratch(spark) as scratch, VersionStore(spark, path).adding() as dump_dir:

        def dump_table(level: int, table: Table) -> None:
            exported[table], rejected = split_by_reason(
                scratch.save(check_table(catalog.read(table), table, exported.get))
            )
            quarantine.quarantine(table, rejected)
            _build_inserts(exported[table], table, statement_bytes).write.text(
                f"{dump_dir.path}/{level}-{TABLE_NAMES[table]}"
            )

        dependency_levels = split_by_dependency(CATALOG_TABLES)
        (dump_dir / _SCHEMA_SCRIPT).write_bytes(
            "\n\n".join(
                [_PREAMBLE, *map(_build_create_table, sum(dependency_levels, []))]
            ).encode()
        )
        for level, tables in enumerate(dependency_levels, 1):
            run_concurrently(
                spark, (partial(dump_table, level, table) for table in tables)
            )
    return dump_dir.path


def describe_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse and summarize a dump's scripts, so they can be validated before delivery.

    Returns one row per ``table_name`` with its ``row_count``, ``literal_bytes`` (the size of its values as written),
    ``column_types``, ``fulltext_columns`` and ``ddl``.
    """
    table_name = regexp_extract("value", r"`(\w+)`", 1).alias("table_name")
    definitions = spark.read.text(
        f"{dump_dir}/{_SCHEMA_SCRIPT}", lineSep="\n\n"
    ).filter("value LIKE 'CREATE TABLE%'")
    columns = regexp_extract_all("value", lit(r"(?m)^ +`(\w+` [\w()]+)"))
    definitions = definitions.select(
        table_name,
        transform(columns, lambda column: replace(column, lit("`"))).alias(
            "column_types"
        ),
        regexp_extract_all("value", lit(r"FULLTEXT \(`(\w+)`\)")).alias(
            "fulltext_columns"
        ),
        col("value").alias("ddl"),
    )

    inserts = spark.read.text(f"{dump_dir}/[1-9]-*").filter("value LIKE 'INSERT%'")
    # With its literals removed, a statement has one opening parenthesis for the column list and one per row.
    without_literals = regexp_replace("value", r"'(?:[^'\\]++|\\.)*+'|NULL", "")
    sizes = inserts.groupBy(table_name).agg(
        F.sum(regexp_count(without_literals, lit(r"\(")) - 1).alias("row_count"),
        F.sum(octet_length("value") - octet_length(without_literals)).alias(
            "literal_bytes"
        ),
    )
    return sizes.join(definitions, "table_name", "right").fillna(0)


def _quote_columns(*columns: str) -> str:
    return ", ".join(f"`{COLUMN_NAMES.get(column, column)}`" for column in columns)


def _build_create_table(table: Table) -> str:
    fulltext_cols = [column for column in table.columns if column == "description"]
    types = {
        column: "TEXT" if column in fulltext_cols else f"VARCHAR({MAX_TEXT_CHARACTERS})"
        for column in table.columns
    }
    clauses = [
        f"{_quote_columns(column)} {sql_type}{' NOT NULL' * (column in table.key)}"
        for column, sql_type in types.items()
    ]
    clauses.append(f"PRIMARY KEY ({_quote_columns(*table.key)})")
    for column, parent in table.foreign_keys:
        clauses.append(
            f"FOREIGN KEY ({_quote_columns(column)}) REFERENCES `{TABLE_NAMES[parent]}` ({_quote_columns(*parent.key)})"
        )
    clauses += [f"INDEX ({_quote_columns(column)})" for column in table.layout]
    clauses += [f"FULLTEXT ({_quote_columns(column)})" for column in fulltext_cols]
    body = ",\n  ".join(clauses)
    return f"CREATE TABLE IF NOT EXISTS `{TABLE_NAMES[table]}` (\n  {body}\n) ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;"


def _to_sql_literal(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(concat(lit("'"), text, lit("'")), lit("NULL"))


def _build_inserts(df: DataFrame, table: Table, statement_bytes: int) -> DataFrame:
    """Build each partition's script lines. Adjacent rows are batched into one INSERT, so no shuffle is needed."""
    prefix = f"INSERT INTO `{TABLE_NAMES[table]}` ({_quote_columns(*table.columns)}) VALUES ("
    suffix = f") ON DUPLICATE KEY UPDATE {_quote_columns(table.key[0])} = {_quote_columns(table.key[0])};"

    def generate_script(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [_PREAMBLE]})
        for (values,) in (batch.columns for batch in batches):
            statement_ids = (
                np.cumsum(pc.binary_length(values).to_numpy()) // statement_bytes
            )
            offsets = np.append(
                np.flatnonzero(np.diff(statement_ids, prepend=-1)), len(values)
            ).astype(np.int32)
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, values.cast(pa.string())), "),("
            )
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(prefix, joined, suffix, "")}
            )

    literals = concat_ws(
        ",", *(_to_sql_literal(col(column)) for column in table.columns)
    )
    return (
        to_text_form(df, table)
        .select(literals.alias("values"))
        .mapInArrow(generate_script, "line string")
    )
