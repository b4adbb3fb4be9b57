"""Binary shard storage for a tokenized corpus, with support for reading, counting and searching tokens.

Each shard is one compressed file with a wavelet matrix (see :mod:`filmlake.llm.wavelet`), so the same bytes serve as
training data and as an index. Documents are range-partitioned and sorted by id, and each task splits its partition
into shards of bounded size. A small manifest records each shard's start offset in the global token stream.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    exists,
    lit,
    substring,
    substring_index,
)

from filmlake.llm.arrays import sizes_to_offsets
from filmlake.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    resolve_vocabulary_path,
)
from filmlake.llm.token_encoder import load_encoder
from filmlake.llm.wavelet import HEADER_FIELDS, MAGIC, Shard, WaveletMatrix
from filmlake.workspace import Scratch

_NULL_ID = -(2**63)
_SLICE_BYTES = 6 << 20
_MANIFEST_SCHEMA = "file string, part long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str = "word_bpe_49k.json",
    eos_id: int = 1,
    shard_tokens: int = 1 << 21,
) -> "TokenShards":
    """Tokenize each ``text`` in full, append ``eos_id``, and write the ids by ascending ``doc_id`` to a new directory.

    A shard holds up to ``shard_tokens`` tokens, or a single longer document. Null text is treated as empty and yields
    only ``eos_id``. Null ids sort first, rows with duplicate ids are all written in text order, and other columns are
    ignored. Empty input produces a directory with no shards.
    """
    vocabulary_path = resolve_vocabulary_path(tokenizer)

    def encode_documents(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = load_encoder(vocabulary_path).encode(batch["text"])
            sequences = np.split(
                np.insert(ids, offsets[1:], eos_id),
                offsets[1:-1] + np.arange(1, len(batch)),
            )
            yield from zip(batch["doc_id"].fill_null(_NULL_ID).to_pylist(), sequences)

    def serialize_shards(batches: Batches) -> Batches:
        offset = 0
        for shard in _split_into_shards(encode_documents(batches), shard_tokens):
            yield pa.record_batch(
                {"content": [shard.to_bytes(TaskContext.get().partitionId(), offset)]}
            )
            offset += shard.matrix.size

    partitioned_docs = docs.select(
        col("doc_id").cast("long"), "text"
    ).repartitionByRange("doc_id")
    contents = map_batches(
        partitioned_docs.sortWithinPartitions("doc_id", "text"),
        serialize_shards,
        "content binary",
    )
    # The text writer copies bytes unchanged, supports any file system and uses Spark's commit protocol, so failed or
    # retried tasks leave no orphaned files.
    contents.select(col("content").cast("string")).write.options(
        maxRecordsPerFile=1, compression="none"
    ).text(f"{path}/shards")
    shards = TokenShards(docs.sparkSession, path)
    with Scratch(docs.sparkSession) as scratch:
        headers = scratch.save(
            shards.files.select("file", *map(_header_field, HEADER_FIELDS))
        )
        _with_start_offsets(headers).write.parquet(f"{path}/manifest")
    return shards


class TokenShards:
    """Reader for a directory written by :func:`write_shards`. Token positions are zero-based and span all shards."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @property
    def files(self) -> DataFrame:
        """The ``file`` name and ``content`` of every shard."""
        files = (
            self._spark.read.format("binaryFile")
            .load(f"{self._path}/shards")
            .filter("length > 0")
        )
        return files.select(substring_index("path", "/", -1).alias("file"), "content")

    @property
    def manifest(self) -> DataFrame:
        """One row per shard, with its document id range and global ``start`` position."""
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = sizes_to_offsets(shard.doc_sizes)
            ids = [
                sequence.tobytes()
                for sequence in np.split(shard.matrix.tokens(), offsets[1:-1])
            ]
            doc_ids = _restore_null_ids(shard.doc_ids)
            yield {
                "doc_id": doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": shard.doc_sizes,
                "ids": ids,
            }

        return self._ask(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading only the shards that contain one."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            in_shard = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [shard_start, shard_start + shard.matrix.size]
                    )
                )
            ]
            yield {
                "position": in_shard,
                "token_id": shard.matrix.access(in_shard - shard_start).astype(
                    np.int64
                ),
            }

        last_pos = col("start") + col("n_tokens") - 1
        matching_shards = self.manifest.filter(
            exists(
                lit(unique_positions), lambda pos: pos.between(col("start"), last_pos)
            )
        )
        return self._ask(
            lookup_tokens,
            "position long, token_id long",
            [row.file for row in matching_shards.select("file").collect()],
        )

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**62
    ) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` in positions ``[start, end)`` using rank queries."""
        tokens = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            counts = [
                shard.matrix.count(token, start - shard_start, end - shard_start)
                for token in tokens
            ]
            yield {"token_id": tokens, "occurrences": np.array(counts, np.int64)}

        shard_counts = self._ask(count_in_shard, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Find every ``position`` of each ``token_id`` using select queries.

        Each row also has the ``doc_id`` and the token's ``offset`` within that document.
        """
        tokens = np.unique(np.array(token_ids, np.int64))

        def find_in_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = sizes_to_offsets(shard.doc_sizes)
            for token in tokens:
                positions = shard.matrix.occurrences(token)
                doc_idx = np.searchsorted(offsets, positions, "right") - 1
                location = {
                    "doc_id": _restore_null_ids(shard.doc_ids[doc_idx]),
                    "offset": positions - offsets[doc_idx],
                }
                yield {
                    "token_id": np.full(len(positions), token),
                    "position": shard_start + positions,
                    **location,
                }

        return self._ask(
            find_in_shard, "token_id long, position long, doc_id long, offset long"
        )

    def _ask(
        self,
        query: Callable[[Shard, int], Iterable[dict]],
        schema: str,
        file_names: list[str] | None = None,
    ) -> DataFrame:
        """Run ``query`` on the executors for every shard, or those in ``file_names``, and return what it yields."""

        def run_query(batches: Batches) -> Batches:
            for batch in batches:
                for content, shard_start in zip(
                    batch["content"], batch["start"].to_pylist()
                ):
                    yield from map(
                        pa.record_batch,
                        query(Shard.from_bytes(content.as_py()), shard_start),
                    )

        files = (
            self.files
            if file_names is None
            else self.files.filter(col("_metadata.file_name").isin(file_names))
        )
        # Broadcast one row per partition to avoid shuffling the shards, however many there are.
        partition_offsets = broadcast(
            self.manifest.groupBy("part").agg(F.min("start").alias("before"))
        )
        joined = files.select(
            "content", _header_field("part"), _header_field("offset")
        ).join(partition_offsets, "part")
        return map_batches(
            joined.selectExpr("content", "before + offset AS start"), run_query, schema
        )


def _split_into_shards(
    documents: Iterable[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    pending, n_tokens = [], 0
    for doc_id, ids in documents:
        if pending and n_tokens + len(ids) > shard_tokens:
            yield _build_shard(pending)
            pending, n_tokens = [], 0
        pending.append((doc_id, ids))
        n_tokens += len(ids)
    if pending:
        yield _build_shard(pending)


def _build_shard(documents: list[tuple[int, np.ndarray]]) -> Shard:
    doc_ids, sequences = zip(*documents)
    return Shard(
        np.array(doc_ids),
        np.array([len(ids) for ids in sequences]),
        WaveletMatrix.build(np.concatenate(sequences)),
    )


def _header_field(name: str) -> Column:
    field = substring("content", len(MAGIC) + 8 * HEADER_FIELDS.index(name) + 1, 8)
    return conv(F.hex(field), 16, -10).cast("long").alias(name)


def _with_start_offsets(headers: DataFrame) -> DataFrame:
    """Add each shard's global ``start``. The window and broadcast only handle one row per partition with shards."""
    partition_sizes = headers.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = (F.sum("size").over(Window.orderBy("part")) - col("size")).alias(
        "before"
    )
    joined = headers.join(
        broadcast(partition_sizes.select("part", partition_offset)), "part"
    )
    return joined.withColumn("start", col("before") + col("offset")).drop("before")


def _restore_null_ids(doc_ids: np.ndarray) -> pa.Array:
    return pa.array(doc_ids, mask=doc_ids == _NULL_ID)
