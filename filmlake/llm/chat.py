"""Split conversations into training windows that fit a token budget.

Spans are aligned to turn boundaries using prefix sums of the token counts. Every window starts with the
conversation's system turn and a short history, and its loss mask covers only the assistant turns that are new in it.
Each assistant response is therefore a training target exactly once, and always has its user prompt in context.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmlake.llm.arrays import concat_ranges
from filmlake.llm.chat_spans import (
    ASSISTANT,
    Turn,
    WindowBudget,
    choose_chapters,
    choose_spans,
)
from filmlake.llm.chat_template import (
    BEGIN,
    END,
    escape,
    get_role_markers,
    parse,
    unescape,
)
from filmlake.llm.features import decode_strings
from filmlake.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    resolve_vocabulary_path,
    rebatch_by_group,
)
from filmlake.operators.frames import union_all
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import number_rows
from filmlake.workspace import materialize

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_turns": pa.int32(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "max_tokens": pa.int64(),
    }
)
_TURN_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "chapter", "first", "last"], pa.int64())
)
_ROWS_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    model: str = "piece_bpe_32k.model",
    learn_end_mark: bool = False,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into one row per training window.

    A window has ``conv_id``, ``first_turn`` (the zero-based position of its first new turn), ``n_turns`` new turns
    after ``n_repeated`` context turns, its ``text`` with ``loss_spans`` in code points, and its ``token_ids`` with
    their ``loss_mask``. With ``learn_end_mark``, the mask also covers the end token of each new assistant turn. A
    conversation's first turn is its system turn if it has the role ``system``. Turns are never truncated, and an
    assistant turn is never separated from the preceding user turn. Turns that cannot fit under these constraints get
    their own window, flagged ``over_budget``.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are kept as separate turns. A null
    text or role is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. Empty input produces no windows.
    """
    path = resolve_vocabulary_path(model)

    def format_chapters(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(
            slice_batches(batches), "conv_id", "chapter"
        ):
            conv_ids, chapters = (
                batch[name].to_pylist() for name in ("conv_id", "chapter")
            )
            positions = batch["position"].fill_null(
                pa.array(concat_ranges(0, np.diff(offsets)))
            )
            encoded = _encode_turns(batch, positions.to_pylist(), path)
            windows = []
            for start, end in pairwise(offsets.tolist()):
                for context_turns, new_turns in choose_spans(
                    encoded[start:end], chapters[start], budget
                ):
                    window = _render_window(
                        context_turns,
                        new_turns,
                        _encode_marker(path, BEGIN),
                        learn_end_mark,
                    )
                    over_budget = len(window["token_ids"]) > budget.max_tokens
                    windows.append(
                        {
                            "conv_id": conv_ids[start],
                            **window,
                            "over_budget": over_budget,
                        }
                    )
            yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)

    order = [asc_nulls_last("turn"), "role", "text"]
    chapters = _assign_chapters(turns, order, budget, path).repartition(
        "conv_id", "chapter"
    )
    ordered = chapters.sortWithinPartitions("conv_id", "chapter", "position", *order)
    return map_batches(
        ordered, format_chapters, from_arrow_schema(_WINDOW_SCHEMA).toDDL()
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums of formatted windows, to audit that they contain every turn and every target exactly once.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, ``formatted_chars``, ``n_windows``
    and ``max_tokens`` (the length of the longest window). SHA-256 is sequential, so a conversation's windows are
    streamed through a single task, which keeps only the running digests in memory.
    """

    def compute_digests(batches: Batches) -> Batches:
        conversations = groupby(
            (row for batch in slice_batches(batches) for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        return _to_record_batches(
            (
                {"conv_id": conv_id, **_compute_digest(group)}
                for conv_id, group in conversations
            ),
            _DIGEST_SCHEMA,
        )

    texts = windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "text",
        "loss_spans",
        size("token_ids").alias("n"),
    )
    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
    return map_batches(
        ordered, compute_digests, from_arrow_schema(_DIGEST_SCHEMA).toDDL()
    )


def _assign_chapters(
    turns: DataFrame, order: list, budget: WindowBudget, path: str
) -> DataFrame:
    """Assign each turn to a ``chapter``, a chunk of its conversation identified by its start position.

    Turns that a later chapter may need as context are also copied into that chapter. Only multi-chapter conversations
    need a ``position`` for this, which is computed in parallel over range partitions.
    """
    text_columns = (
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    )
    rows = turns.select(col("conv_id").cast("long"), "turn", *text_columns).withColumn(
        "key", struct("conv_id")
    )
    chapter_defaults = {
        "position": lit(None).cast("long"),
        "chapter": lit(0).cast("long"),
    }
    long_convs = materialize(
        rows.groupBy("conv_id").count().where(col("count") > budget.chapter_turns)
    )
    if long_convs.isEmpty():
        return rows.withColumns(chapter_defaults).drop("key")

    with_counts = join_skewed(
        rows,
        long_convs.select(struct("conv_id").alias("key"), "count"),
        "key",
        ["turn", "text"],
        "left",
    )
    numbered = number_rows(
        with_counts.dropna(subset="count"),
        order,
        within=["conv_id"],
        name="position",
        start=0,
    )

    def block_index(column: str) -> Column:
        return floor(col(column) / budget.chapter_turns)

    blocks = explode(sequence(block_index("first"), block_index("last"))).alias("block")
    ranges = materialize(
        _compute_chapter_turn_ranges(numbered, budget, path).select(
            "*", blocks, struct("conv_id").alias("key")
        )
    )
    # Every chapter needs the system turn, so context turns are joined on position rather than on block.
    context = ranges.where("first < chapter").select(
        "chapter", struct("key", "first").alias("place")
    )
    keyed_turns = numbered.withColumn(
        "place", struct("key", col("position").alias("first"))
    )
    chapter_rows = ranges.where("first = chapter").drop("conv_id")
    chapter_rows = numbered.withColumn("block", block_index("position")).join(
        chapter_rows, ["key", "block"]
    )
    parts = [
        with_counts.where(isnull("count")).withColumns(chapter_defaults),
        chapter_rows.where("position BETWEEN first AND last"),
        join_skewed(context, keyed_turns, "place", ["chapter"]),
    ]
    return union_all(
        part.select("conv_id", "turn", "role", "text", *chapter_defaults)
        for part in parts
    )


def _compute_chapter_turn_ranges(
    numbered: DataFrame, budget: WindowBudget, path: str
) -> DataFrame:
    """Return the position ranges (``first`` to ``last``) for each ``chapter``: its own, plus one per context turn.

    Tokens are counted in parallel. Each window starts where the previous one ends, so the counts, without the text,
    are then streamed through a single task per conversation.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sizes = [
                turn.size for turn in _encode_turns(batch, range(len(batch)), path)
            ]
            yield batch.drop_columns("text").append_column("size", pa.array(sizes))

    def iter_ranges(batches: Batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, group in groupby(rows, itemgetter(0)):
            for start, end, context in choose_chapters(
                (Turn(*row[1:]) for row in group), budget
            ):
                yield conv_id, start, start, end - 1
                yield from (
                    (conv_id, start, position, position) for position in context
                )

    def plan_chapters(batches: Batches) -> Batches:
        return _to_record_batches(
            (dict(zip(_TURN_RANGE_SCHEMA.names, row)) for row in iter_ranges(batches)),
            _TURN_RANGE_SCHEMA,
        )

    turns = numbered.select("conv_id", "position", "role", "text")
    sizes = map_batches(
        turns, count_tokens, "conv_id long, position long, role string, size long"
    ).repartition("conv_id")
    return map_batches(
        sizes.sortWithinPartitions("conv_id", "position"),
        plan_chapters,
        from_arrow_schema(_TURN_RANGE_SCHEMA).toDDL(),
    )


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _render_window(
    context_turns: list[Turn],
    new_turns: list[Turn],
    bos_ids: list[int],
    learn_end_mark: bool,
) -> dict:
    parts = [BEGIN]
    length = len(BEGIN)
    spans = []
    ids = [*bos_ids]
    mask = [False] * len(bos_ids)
    for index, turn in enumerate(context_turns + new_turns):
        is_target = turn.role == ASSISTANT and index >= len(context_turns)
        if is_target:
            start = length + len(turn.parts[0])
            spans.append({"start": start, "end": start + len(turn.parts[1])})
        for part, part_ids, in_loss in zip(
            turn.parts, turn.ids, (False, is_target, is_target and learn_end_mark)
        ):
            parts.append(part)
            length += len(part)
            ids += part_ids
            mask += [in_loss] * len(part_ids)
    metadata = {
        "first_turn": new_turns[0].position,
        "n_turns": len(new_turns),
        "n_repeated": len(context_turns),
    }
    return {
        **metadata,
        "text": "".join(parts),
        "loss_spans": spans,
        "token_ids": ids,
        "loss_mask": mask,
    }


def _compute_digest(windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_windows", "max_tokens"), 0
    )
    for window in windows:
        for role, text in parse(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
        totals["max_tokens"] = max(totals["max_tokens"], window["n"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _encode_turns(
    batch: pa.RecordBatch, positions: Iterable[int], path: str
) -> list[Turn]:
    roles = decode_strings(batch["role"])
    texts = [escape(text) for text in decode_strings(batch["text"])]
    turns = []
    for position, role, text, text_ids in zip(
        positions, roles, texts, _tokenizer(path).encode(texts, num_threads=1)
    ):
        prefix, suffix = get_role_markers(role)
        ids = _encode_marker(path, prefix), text_ids, _encode_marker(path, suffix)
        turns.append(
            Turn(position, role, sum(map(len, ids)), (prefix, text, suffix), ids)
        )
    return turns


@lru_cache(maxsize=256)
def _encode_marker(path: str, mark: str) -> list[int]:
    """Encode ``<s>`` and ``</s>`` as control tokens, which plain text never produces, and other markers as text."""
    tokenizer = _tokenizer(path)
    return {BEGIN: [tokenizer.bos_id()], END: [tokenizer.eos_id()]}.get(
        mark
    ) or tokenizer.encode(mark)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)
