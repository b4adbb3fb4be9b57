"""Near-duplicate detection with SimHash fingerprints, using the codewords of a covering code as join keys.

The *anchors* are the codewords of a Hamming code, which has covering radius 1: every bit string has a *home* anchor
within Hamming distance 1. A string within distance ``t`` of it is then within ``1 + t`` of that anchor. So each
fingerprint is replicated to every anchor within the covering radius plus the threshold, and compared with the
fingerprints whose home is that anchor.

Over all 64 bits with a threshold of 3, this would take about 10,000 replicas of each fingerprint. By the pigeonhole
principle, however, one of the two halves differs in at most one bit. The code is therefore applied to each half with
``t = 1``, which finds the same matches with 32 replicas, spread over 2 * 2 ** 26 anchors.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from filmlake.llm.arrays import (
    chunk_by_size,
    element_row_indices,
    concat_ranges,
    union_components,
)
from filmlake.llm.components import assign_component_ids
from filmlake.llm.features import to_byte_strings
from filmlake.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch_by_group
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch, materialize

_HASH_SEED = 42
_COMPARISONS_PER_STEP = 1 << 20
_SHINGLES_PER_STEP = (1 << 16) - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, a 64-bit SimHash (the bitwise majority of the shingle hashes) stored as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle's words are space-joined and hashed with XXH64,
    including repeated shingles. A text with too few words is a single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_byte_strings(texts)],
            pa.int64(),
        )

    return docs.withColumn(
        "fingerprint",
        make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")("text"),
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see :func:`cluster_fingerprints`.

    Each text is read once and never shuffled. Empty input produces no rows, and other columns are ignored.
    """
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    return cluster_fingerprints(fingerprinted, max_distance)


def cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int = 3, tile_rows: int = 2048
) -> DataFrame:
    """Return each ``doc_id`` and ``fingerprint`` with ``component_id``, the lowest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. Fingerprints are
    deduplicated first, and anchors with more than about ``tile_rows`` of them are split into tiles for parallelism.

    Each input row produces one output row. ``component_id`` ignores null ids unless the component has no other id,
    and null fingerprints belong to no component.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    with Scratch(fingerprinted.sparkSession) as scratch:
        rows = scratch.save(
            fingerprinted.select("doc_id", col("fingerprint").alias("member"))
        )
        members = scratch.save(
            rows.dropna(subset="member")
            .groupBy("member")
            .agg(F.min("doc_id").alias("first_id"))
        )
        tiles = (
            _assign_tiles(members, max_distance, tile_rows, scratch)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        groups = map_batches(
            tiles,
            lambda batches: _link_within_tiles(batches, max_distance),
            "member long, group long",
        )
        components = scratch.save(
            assign_component_ids(members, scratch.save(groups.distinct()), scratch)
        )
        clustered = join_skewed(rows, components, "member", ["doc_id"], "left")
        return materialize(
            clustered.select(
                "doc_id", col("member").alias("fingerprint"), "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id cannot be distinguished, so all are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_canonical = F.max(col("doc_id") == col("component_id")).alias("leads")
    duplicates = materialize(
        clusters.groupBy("doc_id")
        .agg(is_canonical, count("*").alias("n"))
        .filter("NOT leads OR n > 1")
    )
    deduplicated = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_tiles(
    members: DataFrame, max_distance: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Replicate fingerprints as ``tile, member, at_home``. Each matching pair shares a tile where one is ``at_home``.

    A hot anchor is salted into a square grid of tiles: all its replicas are hashed to columns, and home ones to rows.
    """
    n_blocks = max_distance // 2 + 1
    width = 1 << (64 // n_blocks).bit_length() - 1
    # Bit 0 of a block is not part of the code, so flipping it represents a no-op.
    mask = -2 if width == 64 else (1 << width) - 2
    values = array(
        *(
            shiftrightunsigned("member", width * block).bitwiseAND(mask)
            for block in range(n_blocks)
        )
    )
    blocks = members.select("member", posexplode(values).alias("block", "value"))

    # Only a few hundred distinct values map to each anchor, so only frequent values can cause skew.
    frequent_values = (
        blocks.groupBy("block", "value").count().filter(col("count") > tile_rows // 64)
    )
    grid_size = ceil(F.sum("count") / tile_rows).cast("int").alias("side")
    hot_anchors = scratch.save(
        _replicate_to_anchors(frequent_values, width)
        .groupBy("anchor")
        .agg(grid_size)
        .filter("side > 1")
    )
    replicas = _replicate_to_anchors(blocks, width)
    if hot_anchors.isEmpty():
        return replicas.select(col("anchor").alias("tile"), "member", "at_home")

    replicas = join_skewed(replicas, hot_anchors, "anchor", ["member"], "left").fillna(
        {"side": 1}
    )
    grid_size = col("side")
    copy_index = col("turn")
    n_copies = when(col("at_home") & (grid_size > 1), 2 * grid_size).otherwise(
        grid_size
    )
    salt = pmod(F.hash("member"), grid_size)
    copy_salt = copy_index % grid_size
    is_home_copy = copy_index >= grid_size
    tile = when(is_home_copy, xxhash64("anchor", salt, copy_salt)).otherwise(
        xxhash64("anchor", copy_salt, salt)
    )
    at_home = col("at_home") & (is_home_copy | (grid_size == 1))
    exploded = replicas.withColumn("turn", explode(sequence(lit(0), n_copies - 1)))
    return exploded.select(tile.alias("tile"), "member", at_home.alias("at_home"))


def _replicate_to_anchors(blocks: DataFrame, width: int) -> DataFrame:
    """Replicate each row to every ``anchor`` within Hamming distance 2 of ``value``, flagging the nearest ``at_home``.

    The syndrome is the XOR of the positions of all set bits, and is 0 for codewords. Flipping
    bits ``i`` and ``j`` produces a codeword if ``i ^ j`` equals the syndrome.
    """

    def parity(bit: int) -> Column:
        mask = np.uint64(
            sum(1 << position for position in range(width) if position >> bit & 1)
        )
        return bit_count(col("value").bitwiseAND(int(mask.astype(np.int64)))) % 2

    syndrome = sum(parity(bit) * (1 << bit) for bit in range(width.bit_length() - 1))
    flips = blocks.withColumn("syndrome", syndrome).withColumn(
        "i", explode(lit(list(range(width))))
    )
    flips = flips.withColumn("j", expr("i ^ syndrome")).filter("i < j OR i = 0")
    codeword = expr(
        "shiftrightunsigned(value ^ shiftleft(1L, i) ^ shiftleft(1L, j), 1)"
    )
    return flips.withColumns(
        {"anchor": xxhash64("block", codeword), "at_home": col("i") == 0}
    )


def _link_within_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare fingerprints within each tile. Emit each matched ``member`` once with its local ``group``, not pairs."""
    for batch, offsets in rebatch_by_group(batches, "tile"):
        members = batch["member"].to_numpy()
        sizes = np.diff(offsets)
        tile_ids = element_row_indices(sizes)
        roots = np.arange(len(members))
        home_rows = np.flatnonzero(np.asarray(batch["at_home"]) & (sizes[tile_ids] > 1))
        for chunk in chunk_by_size(sizes[tile_ids[home_rows]], _COMPARISONS_PER_STEP):
            tiles = tile_ids[home_rows[chunk]]
            left = np.repeat(home_rows[chunk], sizes[tiles])
            right = concat_ranges(offsets[tiles], sizes[tiles])
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            union_components(roots, left[is_match], right[is_match])
        group_min = members.copy()
        group_max = members.copy()
        np.minimum.at(group_min, roots, members)
        np.maximum.at(group_max, roots, members)
        is_linked = group_min[roots] < group_max[roots]
        yield pa.record_batch(
            {"member": members[is_linked], "group": group_min[roots[is_linked]]}
        )
