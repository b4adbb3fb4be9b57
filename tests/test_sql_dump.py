import re
from pathlib import Path

import pytest

from filmlake import Catalog, schema
from filmlake.queries.upkeep import dump_catalog_sql
from filmlake.sources.sql_dump import TABLE_NAMES, describe_dump, write_dump
from tests.building import make_df, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic movie title that would terminate the INSERT statement if left unescaped.
SQL_INJECTION_TEXT = "'); DROP TABLE `cast`; -- (NULL),\\' \\n \0\n\r\x1a\t\"🎬\\"
LITERAL_PATTERN = r"'(?:[^'\\]|\\.)*'|NULL"
UNESCAPE_MAP = {"0": "\0", "n": "\n", "r": "\r", "Z": "\x1a", "'": "'", "\\": "\\"}


def read_dump_rows(dump_dir: str, table_name: str) -> list[list[str]]:
    """Parse a table's INSERT scripts and return the SQL literals for each row."""
    rows = []
    for script in Path(dump_dir).glob(f"?-{table_name}/part-*"):
        preamble, *statements, trailing_text = script.read_bytes().decode().split("\n")
        assert preamble.startswith("SET NAMES utf8mb4;") and not trailing_text
        for statement in statements:
            insert_pattern = rf"INSERT INTO `{table_name}` \([`\w, ]+\) VALUES (.*) ON DUPLICATE KEY UPDATE (`\w+`) = \2;"
            tuples = re.findall(
                rf"\((?:(?:{LITERAL_PATTERN}),?)+\)",
                re.fullmatch(insert_pattern, statement)[1],
            )
            assert f"VALUES {','.join(tuples)} ON" in statement
            rows += [re.findall(LITERAL_PATTERN, values) for values in tuples]
    return rows


def value_of(literal: str) -> str | None:
    return (
        None
        if literal == "NULL"
        else re.sub(r"\\(.)", lambda match: UNESCAPE_MAP[match[1]], literal[1:-1])
    )


@pytest.fixture(scope="module")
def dump(spark, odd_dir, tmp_path_factory) -> tuple[Catalog, str]:
    catalog = Catalog(spark, odd_dir).clone_to(str(tmp_path_factory.mktemp("stored")))
    movie_rows = [
        ("hostile", SQL_INJECTION_TEXT, "NULL", -5, None, 7.0),
        ("wide", "x" * 256, None, None, None, None),
    ]
    catalog.append_new(schema.MOVIES, make_df(spark, schema.MOVIES.ddl, movie_rows * 2))
    description_rows = [("hostile", "'\\" * 32_767), ("wide", "Its movie is refused.")]
    catalog.append_new(
        schema.DESCRIPTIONS, make_df(spark, schema.DESCRIPTIONS.ddl, description_rows)
    )
    return catalog, write_dump(
        catalog, str(tmp_path_factory.mktemp("dump")), catalog, statement_bytes=300
    )


def test_dump_contains_each_valid_row_once_and_unchanged(spark, dump):
    catalog, dump_dir = dump
    reject_reasons = {
        (row.table_name, *row.record_key): row.reason
        for row in catalog.rejects.collect()
    }
    assert (
        reject_reasons["movies", "wide"],
        reject_reasons["descriptions", "wide"],
    ) == ("too_long", "no_movie")
    sizes = {
        row.table_name: [row.row_count, row.literal_bytes]
        for row in describe_dump(spark, dump_dir).collect()
    }
    for table, name in TABLE_NAMES.items():
        valid_rows = {
            row
            for row in collect_sorted_rows(catalog.read(table))
            if (table.name, *row[: len(table.key)]) not in reject_reasons
        }
        null_values = ["Null" if column == "age" else None for column in table.columns]
        expected = [
            tuple(
                null_value if x is None else str(x)
                for x, null_value in zip(row, null_values)
            )
            for row in valid_rows
        ]
        rows = read_dump_rows(dump_dir, name)
        assert_same_rows([tuple(map(value_of, row)) for row in rows], expected)
        assert sizes[name] == [
            len(rows),
            sum(len(literal.encode()) for row in rows for literal in row),
        ]


def test_dump_defines_all_keys_and_indexes_and_orders_parent_tables_first(spark, dump):
    _, dump_dir = dump
    schema_sql = (Path(dump_dir) / "0-schema.sql").read_text()
    table_dirs = sorted(Path(dump_dir).glob("[1-9]-*"))
    assert [
        schema_sql.count(clause)
        for clause in ("IF NOT EXISTS", "PRIMARY KEY", "FOREIGN KEY", "INDEX")
    ] == [8, 8, 5, 5]
    tables = {row.table_name: row for row in describe_dump(spark, dump_dir).collect()}
    for table_order in (
        re.findall(r"EXISTS `(\w+)`", schema_sql),
        [table_dir.name[2:] for table_dir in table_dirs],
    ):
        for position, name in enumerate(table_order):
            assert set(re.findall(r"REFERENCES `(\w+)`", tables[name].ddl)) <= set(
                table_order[:position]
            )
    assert tables["cast"].column_types == [
        f"{name} VARCHAR(255)" for name in ("person_id", "movie_id", "role")
    ]
    assert tables["movie_description"].column_types == [
        "movie_id VARCHAR(255)",
        "description TEXT",
    ]
    fulltext_columns = {
        name: table.fulltext_columns
        for name, table in tables.items()
        if table.fulltext_columns
    }
    assert fulltext_columns == {"movie_description": ["description"]}


def test_empty_catalog_dump_defines_all_tables(spark, tmp_path):
    table_stats = collect_sorted_rows(
        dump_catalog_sql(spark, write_tables(tmp_path)),
        "table_name",
        "row_count",
        "literal_bytes",
    )
    assert table_stats == [(name, 0, 0) for name in sorted(TABLE_NAMES.values())]
