"""SentencePiece encoding with sampled segmentations (subword regularisation), and lossless decoding.

Training on different segmentations of the same text in each epoch makes a model more robust. Segmentations are drawn
by forward filtering and backward sampling over the piece lattice. Neither encoding nor decoding requires a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from filmlake.llm.arrays import sizes_to_offsets
from filmlake.llm.features import flatten_bytes, list_array
from filmlake.llm.piece_lattice import Lattice, PieceVocabulary, load_pieces
from filmlake.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_batches,
    resolve_vocabulary_path,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 1 << 20


def sample_pieces(
    docs: DataFrame, model: str = DEFAULT_MODEL, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each ``text`` and return ``doc_id``, ``ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

    A segmentation is sampled in proportion to the product of its piece probabilities, raised to ``alpha``: 0 samples
    uniformly, and a large value picks the most likely one. Sampling depends only on ``seed``, ``doc_id`` and the text,
    so the ids are deterministic across partitionings, task retries and duplicate rows. A null id is a valid key.

    Texts are neither normalised nor truncated. An empty text has no pieces, and a null text has null ``ids`` and 0
    pieces; both count as lossless. Empty input returns no rows, and other columns are ignored.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    path = resolve_vocabulary_path(model)

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            vocab, texts = load_pieces(path), batch["text"]
            ids = _sample_segmentations(vocab, texts, batch["seed"].to_numpy(), alpha)
            n_pieces = pc.list_value_length(ids).fill_null(0)
            lossless = pc.equal(_decode(vocab, ids), texts)
            columns = {
                "ids": ids,
                "n_pieces": n_pieces.cast(pa.int64()),
                "lossless": lossless.fill_null(True),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    doc_id = col("doc_id").cast("long")
    seeded = docs.select(doc_id, "text", xxhash64(lit(seed), doc_id).alias("seed"))
    return map_batches(
        seeded,
        encode_partition,
        "doc_id long, ids array<int>, n_pieces long, lossless boolean",
    )


def decode_pieces(encoded: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Decode ``ids`` from any segmentation into a ``text`` column, replacing it if it already exists.

    Null ``ids`` give a null text. Control pieces are dropped; null or unknown elements and invalid UTF-8 become U+FFFD.
    """
    path = resolve_vocabulary_path(model)
    decode_udf = make_arrow_udf(
        encoded.sparkSession, lambda ids: _decode(load_pieces(path), ids), "string"
    )
    return encoded.withColumn("text", decode_udf("ids"))


def _sample_segmentations(
    vocab: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    """Segment each text, building and filtering the lattice once per distinct word and sampling once per occurrence."""
    filled = texts.cast(pa.string()).fill_null("")
    # Prepend a space (SentencePiece's dummy prefix) so the first word is tokenised like any other.
    data, offsets = flatten_bytes(
        pc.if_else(
            pc.equal(filled, ""), filled, pc.binary_join_element_wise("", filled, " ")
        )
    )
    if not len(data):
        return list_array(np.zeros(0, np.int32), offsets, texts.is_null())
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & vocab.stay_within_words
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    word_seeds = (
        np.repeat(seeds - offsets[:-1], np.diff(np.searchsorted(word_offsets, offsets)))
        + word_offsets[:-1]
    )
    lattice = Lattice(vocab, *flatten_bytes(words.dictionary), alpha)
    starts, ids = lattice.sample(words.indices.to_numpy(), word_offsets, word_seeds)
    return list_array(ids, np.searchsorted(starts, offsets), texts.is_null())


def _decode(vocab: PieceVocabulary, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocab.spellings)), flat_ids, vocab.unknown_id
    )
    data, piece_offsets = flatten_bytes(vocab.spellings.take(valid_ids))
    offsets = piece_offsets[
        sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    texts = [
        part.tobytes().decode(errors="replace").removeprefix(" ")
        for part in np.split(data, offsets[1:-1])
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))
