"""Helpers for building small input tables and API response bodies."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filmlake import schema
from filmlake.schema import Table

INPUT_TABLES = (
    *schema.CATALOG_TABLES,
    schema.RESPONSES,
    schema.REFETCHED_RESPONSES,
    schema.KEYWORDS,
    schema.USER_REQUESTS,
)
START_TIME = datetime(2022, 11, 7, 22, 0, 0, 123456)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_file(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.ddl, rows), path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_file(
            data_dir / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def make_response(
    seq: int, kind: str, key: str, body: dict | str | None, page: int = 0
) -> tuple:
    """Build a row of the responses table. A dict body is serialized to JSON; other bodies are left unchanged."""
    payload = json.dumps(body) if isinstance(body, dict) else body
    return seq, page, key, START_TIME + timedelta(minutes=7 * seq), payload, kind


def make_responses(requests: Iterable[tuple], first_seq: int = 0) -> list[tuple]:
    """Build one response row per page from ``(kind, key, *page_bodies)`` requests, numbering requests in order."""
    return [
        make_response(seq, kind, key, body, page)
        for seq, (kind, key, *page_bodies) in enumerate(requests, first_seq)
        for page, body in enumerate(page_bodies)
    ]


def listing_body(*movie_ids: str | None) -> dict:
    return {"results": [{"imdb_id": movie_id} for movie_id in movie_ids]}


def movie_body(
    title="Title",
    genres=("Drama",),
    year=2018,
    length=100,
    rating=7.5,
    description="Plot.",
    **overrides,
) -> dict:
    fields = {
        "title": title,
        "year": year,
        "movie_length": length,
        "rating": rating,
        "description": description,
    }
    return {
        "results": {
            **fields,
            "gen": [{"genre": genre} for genre in genres],
            **overrides,
        }
    }


def cast_body(*roles: tuple[str | None, str | None]) -> dict:
    return {
        "results": {
            "roles": [
                {"role": role, "actor": {"imdb_id": person_id}}
                for person_id, role in roles
            ]
        }
    }


def awards_body(
    *records: tuple, next_page: int | str | None = None, **overrides
) -> dict:
    next_url = (
        None if next_page is None else f"https://films.example/awards/?page={next_page}"
    )
    results = [
        {"event_name": event, "award": award, "type": outcome}
        for event, award, outcome in records
    ]
    return {"count": len(records), "next": next_url, "results": results, **overrides}


def person_body(name: str | None, birth_date: str | None = "1980-01-01") -> dict:
    return {"results": {"name": name, "birth_date": birth_date}}
