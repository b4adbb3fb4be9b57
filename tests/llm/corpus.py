"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score family lang_pred fingerprint component_id member key row count label draw seed ids name sections leaks "
    "overlap start position chapter word place content"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ra ti vo be da fu gi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "The quick brown fox.\nIt's over the lazy dog!\n\n  Indented end  ",
    "The quick brown fox.\nIt's over the lazy dog!\n\n  Indented end  ",
    "ÉCOLE Straße ΟΔΟΣ İstanbul é ́J̌ ﬁ x\x1cy\x85z",
    "日本語のテキスト🙂🙂 \U0010ffff\x00 ▁under▁scores▁",
    "<|endoftext|> <s></s> <unk> <0x41> a<|startoftext|>b",
    "1234 5,6 !!! ???",
    "a" * 5_000,
    generate_text(0, 110_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, EDGE_CASE_TEXTS[5]),
    (-3, "a negative id"),
    (None, "no id at all"),
]


def make_df_with_conflicts(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a DataFrame, adding a dummy column for each name in ``CONFLICTING_COLUMNS`` that the schema lacks."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    dummy_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(dummy_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df_with_conflicts(spark, rows, "doc_id long, text string, lang string")


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
