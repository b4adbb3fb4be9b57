"""Token counts per section or field, attributed using character offsets.

Tokenizing sections separately gives totals that differ from what a model sees, because tokens can span section
boundaries. Instead, each document is encoded once as a whole, the tokens' character spans are interval-joined to
the section spans, and an explicit rule allocates the tokens that cross a boundary. No shuffle is required.
"""

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    struct,
    substring_index,
)

from filmlake.llm.arrays import sizes_to_offsets, element_row_indices, concat_ranges
from filmlake.llm.features import decode_strings
from filmlake.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    resolve_vocabulary_path,
)

ATTRIBUTION_RULES = ("first", "majority", "proportional")

# Pre-tokenization pattern for byte-level BPE. Whitespace runs are matched in blocks to limit regex stack usage.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{999})*\s{1,999}(?!\S)|\s+"""

_SECTIONS_DDL = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = "doc_id long, section long, name string, n_chars long, n_tokens double, crossing_tokens long, doc_tokens long"


def count_tokens(
    docs: DataFrame,
    sections: Column | str,
    rule: str = "majority",
    vocabulary: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Count the tokens in each document's ``text``, returning one row per section.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point offsets. Depending on
    ``rule``, a token that overlaps several sections is assigned to the ``first`` one, to the one with the ``majority``
    of its characters (the earlier on a tie), or to all of them in ``proportional`` shares.

    The result has ``doc_id``, ``section`` (the array index), ``name``, ``n_chars``, ``n_tokens``, ``crossing_tokens``
    (tokens shared with other sections) and ``doc_tokens``. A document's ``n_tokens`` always sum to ``doc_tokens``.

    Text outside all sections is reported as section -1, which is also the only row for a document without sections.
    Spans are clipped to the text, a null bound makes a section empty, and overlapping text belongs to the section
    that starts first. Null text is treated as empty. Rows are counted independently, even with duplicate ids. Empty
    input returns no rows, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    path = resolve_vocabulary_path(vocabulary)
    spans = (col(sections) if isinstance(sections, str) else sections).cast(
        _SECTIONS_DDL
    )

    def count_partition(batches: Batches) -> Batches:
        return (
            _attribute_tokens(batch, path, rule) for batch in slice_batches(batches)
        )

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text", spans.alias("sections")),
        count_partition,
        _RESULT_SCHEMA,
    )


def count_field_tokens(
    records: DataFrame, fields: list[str], separator: str = "\n", **options
) -> DataFrame:
    """Run :func:`count_tokens` on the concatenated ``fields``, one section per field. Nulls are treated as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        spans.append(struct(lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*spans).alias("spans"),
    )
    return count_tokens(docs, "spans", **options)


def infer_sections(text: Column) -> Column:
    """Return section spans for plain text: ``heading`` (the first line), ``body`` and ``footer`` (the last line).

    The line breaks between them belong to the body. Single-line text is assigned entirely to the heading.
    """
    text = coalesce(text, lit(""))
    length = F.length(text)
    body_start = F.length(substring_index(text, "\n", 1))
    footer_start = greatest(
        body_start, length - F.length(substring_index(text, "\n", -1))
    )
    spans = {
        "heading": (lit(0), body_start),
        "body": (body_start, footer_start),
        "footer": (footer_start, length),
    }
    return array(
        *(struct(lit(name), start, end) for name, (start, end) in spans.items())
    )


def _attribute_tokens(batch: pa.RecordBatch, path: str, rule: str) -> pa.RecordBatch:
    """Compute per-section token counts for a batch.

    Offsets refer to the batch's concatenated texts. Section rows come first, followed by the rows for each
    document's text outside all sections.
    """
    texts = decode_strings(batch["text"])
    sections = batch["sections"].flatten()
    text_offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    section_counts = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
    starts, ends, doc_tokens = _token_spans(texts, path)
    edges, interval_rows = _disjoint_intervals(
        sections, element_row_indices(section_counts), text_offsets
    )
    n_rows = len(sections) + len(texts)

    first = np.searchsorted(edges, starts, "right") - 1
    last = np.searchsorted(edges, ends, "left") - 1
    crossing_idx = np.flatnonzero(first != last)
    interval_counts = last[crossing_idx] - first[crossing_idx] + 1
    token_idx = np.repeat(crossing_idx, interval_counts)
    interval_idx = concat_ranges(first[crossing_idx], interval_counts)
    overlap = np.minimum(ends[token_idx], edges[interval_idx + 1]) - np.maximum(
        starts[token_idx], edges[interval_idx]
    )
    n_tokens = np.bincount(
        interval_rows[first[first == last]], minlength=n_rows
    ).astype(np.float64)
    n_tokens += np.bincount(
        interval_rows[interval_idx],
        _compute_token_shares(overlap, interval_counts, rule),
        n_rows,
    )
    n_chars = np.bincount(interval_rows, np.diff(edges), n_rows).astype(np.int64)

    doc_idx = np.concatenate(
        [element_row_indices(section_counts), np.arange(len(texts))]
    )
    counts = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section": np.concatenate(
            [concat_ranges(0, section_counts), np.full(len(texts), -1)]
        ),
        "name": pa.concat_arrays(
            [sections.field("name"), pa.nulls(len(texts), pa.string())]
        ),
        "n_chars": n_chars,
        "n_tokens": n_tokens,
        "crossing_tokens": np.bincount(
            np.unique(token_idx * n_rows + interval_rows[interval_idx]) % n_rows,
            minlength=n_rows,
        ),
        "doc_tokens": doc_tokens[doc_idx],
    }
    return pa.record_batch(counts).filter(
        (counts["section"] >= 0) | (n_chars > 0) | (section_counts[doc_idx] == 0)
    )


def _token_spans(
    texts: list[str], path: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end character offsets of every token, and the token count of each text.

    A token that contains only some bytes of a character spans that whole character.
    """
    encoding, token_lengths = _load_encoding(path)
    encoded = [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
    byte_offsets = sizes_to_offsets(token_lengths[np.concatenate(encoded)])
    char_cumsum = np.cumsum(
        (np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0) != 0x80
    )
    return (
        char_cumsum[byte_offsets[:-1]] - 1,
        char_cumsum[byte_offsets[1:] - 1],
        np.array([len(ids) for ids in encoded]),
    )


def _disjoint_intervals(
    sections: pa.Array, doc_idx: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts at section boundaries, returning the interval edges and each interval's output row index."""
    start, end = (pc.struct_field(sections, bound) for bound in ("start", "end"))
    lengths = np.diff(text_offsets)[doc_idx]
    has_bounds = np.asarray(pc.and_(start.is_valid(), end.is_valid()))
    start, end = (
        text_offsets[doc_idx]
        + np.clip(x.fill_null(0).to_numpy() * has_bounds, 0, lengths)
        for x in (start, end)
    )
    order = np.flatnonzero(start < end)
    order = order[np.argsort(start[order], kind="stable")]
    running_max_end = np.maximum.accumulate(np.concatenate([[0], end[order]]))
    start, end = np.maximum(start[order], running_max_end[:-1]), running_max_end[1:]

    edges = np.unique(np.concatenate([text_offsets, start, end]))
    interval_rows = (
        len(sections) + np.searchsorted(text_offsets, edges[:-1], "right") - 1
    )
    interval_rows[np.searchsorted(edges, start[start < end])] = order[start < end]
    return edges, interval_rows


def _compute_token_shares(
    overlap: np.ndarray, interval_counts: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of each boundary-crossing token attributed to each interval it overlaps."""
    token_idx = element_row_indices(interval_counts)
    group_starts = sizes_to_offsets(interval_counts)[:-1]
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    shares = np.zeros(len(overlap))
    shares[
        (
            group_starts
            if rule == "first"
            else np.lexsort((-overlap, token_idx))[group_starts]
        )
    ] = 1
    return shares


@lru_cache(maxsize=1)
def _load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Load a BPE rank file, returning its encoding and the byte length of each token."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_lengths[list(ranks.values())] = [len(token) for token in ranks]
    return (
        tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ),
        token_lengths,
    )
