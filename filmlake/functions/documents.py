"""Strict JSON parsing and typed access to parsed values."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from filmlake.functions.numbers import digits_to_int
from filmlake.operators.frames import with_column_once

PARSED = "_document"

# Randomly generated per process to avoid collisions with input text.
_SENTINEL_KEY = f"mark{secrets.token_hex(12)}"

# Spark's parser rejects strings over 20 million UTF-16 code units. A chunk of this many characters always fits.
_CHUNK_LENGTH = 9_000_000
_CHARACTER = (
    r'(?:[^"\\]|\\u[dD][89abAB]\p{XDigit}{2}\\u\p{XDigit}{4}|\\u\p{XDigit}{4}|\\.)'
)
_SHORT_TEXT = f"{_CHARACTER}{{0,{_CHUNK_LENGTH}}}+"
_NEXT_LONG_STRING = rf'\G((?:[^"]++|"{_SHORT_TEXT}")*+)("{_CHARACTER}*+")'
_NEXT_FULL_CHUNK = rf'\G((?:\A[^"]*+")?+(?:{_SHORT_TEXT}"[^"]*+")*+{_CHARACTER}{{{_CHUNK_LENGTH}}}+)(?!")'


def parse_documents(rows: DataFrame, column: str) -> tuple[DataFrame, "Document"]:
    """Parse the JSON in ``column`` once, and return the resulting DataFrame with a :class:`Document` accessor.

    Duplicate keys resolve to their last value. Spark only supports this through a session-level config, which
    this function enables as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_once(rows, PARSED, parse_document(col(column))), Document(
        col(PARSED)
    )


def parse_document(text: Column) -> Column:
    """Parse JSON text for use with :class:`Document`.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in an array
    and followed by a sentinel. The sentinel is parsed as the second element only if the text was exactly one
    value.
    """
    parsable_text = when(
        octet_length(text) > _CHUNK_LENGTH, _chunk_long_strings(text)
    ).otherwise(text)
    return try_parse_json(concat(lit("["), parsable_text, lit(f',"{_SENTINEL_KEY}"]')))


def reassemble_string(value: Column | str) -> Column:
    """Reassemble a :class:`Document` string that was chunked for parsing. Other strings are returned unchanged."""
    value = col(value) if isinstance(value, str) else value
    reassembled = array_join(
        from_json(value, f"{_SENTINEL_KEY} array<string>")[_SENTINEL_KEY], ""
    )
    return when(value.startswith(f'{{"{_SENTINEL_KEY}"'), reassembled).otherwise(value)


def _chunk_long_strings(text: Column) -> Column:
    """Replace each oversized JSON string with an object that maps the sentinel key to an array of its chunks."""
    wrapped = regexp_replace(text, _NEXT_LONG_STRING, f'$1{{"{_SENTINEL_KEY}":[$2]}}')
    return regexp_replace(wrapped, _NEXT_FULL_CHUNK, '$1","')


class Document:
    """Reads values from the result of :func:`parse_documents` by dotted path.

    A type mismatch returns null for that field without affecting other fields.
    """

    def __init__(self, parsed: Column):
        self._parsed = parsed

    def is_valid(self) -> Column:
        """Return whether the text was exactly one JSON value. Never null."""
        return try_variant_get(self._parsed, "$[1]", "string").eqNullSafe(_SENTINEL_KEY)

    def is_object(self) -> Column:
        """Return whether the text was exactly one JSON object. Never null."""
        return (
            self.is_valid()
            & try_variant_get(self._parsed, "$[0]", "struct<>").isNotNull()
        )

    def get(self, path: str, data_type: str = "string") -> Column:
        """Return the value at ``path`` cast to ``data_type``."""
        return try_variant_get(self._parsed, f"$[0].{path}", data_type)

    def list_size(self, path: str) -> Column:
        """Return the number of elements, or null if the value is not an array."""
        return array_size(self.get(path, "array<struct<>>"))

    def object_size(self, path: str) -> Column:
        """Return the number of fields, or null if the value is not an object."""
        is_chunked_string = self.list_size(f"{path}.{_SENTINEL_KEY}").isNotNull()
        return when(
            ~is_chunked_string,
            array_size(map_keys(self.get(path, "map<string,struct<>>"))),
        )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Numeric strings return null."""
    return to_json(value).try_cast("double")


def json_integer(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer or a digit-only string. Returns null on overflow."""
    json_type = schema_of_variant(value)
    text = value.try_cast("string")
    return when(json_type == "BIGINT", text.try_cast("int")).when(
        json_type == "STRING", digits_to_int(text)
    )
