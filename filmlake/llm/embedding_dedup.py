"""Find near-duplicate embeddings with an exact cosine similarity self-join, using dual cover tree traversal.

Identical vectors are deduplicated into one point. Points are partitioned into cells by nearest pivot, oversized cells
are split into parts, and each part is indexed by a cover tree of bounded size. Covering radii prune the cells that
cannot contain a match for a tree; each remaining pair of trees (a tile) is traversed independently.

Pruning effectiveness depends on the data's intrinsic dimension. For uniformly distributed high-dimensional vectors,
the bounds prune nothing and the cost approaches that of a blocked all-pairs comparison.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmlake.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    concat_ranges,
    union_components,
)
from filmlake.llm.components import assign_component_ids
from filmlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
    unit_vectors,
)
from filmlake.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    rebatch_by_group,
)
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch, materialize

_MAX_PIVOTS = 2048
_PAIRS_PER_BATCH = 1 << 20


def cluster_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.9, tree_size: int = 8192
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``.
    ``component_id`` is the minimum id in the connected component, and that row is kept. Links are counted per tree
    node, so a large cluster is never expanded into pairs. A task holds two trees of about ``tree_size`` points.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other and are all returned. ``component_id`` is null
    only if every id in the component is null. An empty table produces no rows, and other columns are ignored.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        rows, points, tiles = _prepare_similarity_join(
            embeddings, min_cosine, tree_size, scratch
        )
        tile_links = scratch.save(
            _traverse_tiles(
                tiles, _count_links, min_cosine, "member long, links long, group long"
            )
        )
        members = points.select("member", "key", "first_id", "copies")
        components = assign_component_ids(
            members,
            scratch.save(tile_links.select("member", "group").distinct()),
            scratch,
        )
        member_stats = components.join(
            tile_links.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("component_id", "vec_id")
        is_representative = component_id.eqNullSafe(col("vec_id"))
        columns = (
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_representative.alias("kept"),
        )
        clustered = join_skewed(
            rows, scratch.save(member_stats), "key", ["vec_id"], "left"
        )
        return materialize(clustered.select("vec_id", *columns))


def find_similar_pairs(
    embeddings: DataFrame, min_cosine: float = 0.9, tree_size: int = 8192
) -> DataFrame:
    """Return each pair of distinct vectors linked by :func:`cluster_embeddings` once, with ``left_id <= right_id``.

    A vector that appears in multiple rows is identified by their minimum id.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        _, points, tiles = _prepare_similarity_join(
            embeddings, min_cosine, tree_size, scratch
        )
        pairs = scratch.save(
            _traverse_tiles(tiles, _list_pairs, min_cosine, "a long, b long")
        )
        for join_key, other_key in ("ab", "ba"):
            pairs = join_skewed(
                pairs,
                points.select("member", "first_id").toDF(join_key, f"{join_key}_id"),
                join_key,
                [other_key],
            )
        ids = sort_array(array("a_id", "b_id"))
        return materialize(
            pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"))
        )


class _Pivots:
    """Cell centres used to partition vectors. Vectors whose dimension matches no pivot share a fallback cell."""

    def __init__(self, vectors: pa.Array):
        self.n_cells = len(vectors) + 1
        self._by_length = {
            matrix.shape[1]: (cells, unit_vectors(matrix))
            for cells, matrix in _stack_by_dimension(vectors)
        }

    def place(self, vectors: pa.Array) -> pa.Array:
        """Assign each vector to its nearest pivot and return the ``cell`` and the ``distance`` to that pivot."""
        cell = np.full(len(vectors), self.n_cells - 1)
        distance = np.zeros(len(vectors))
        for rows, matrix in _stack_by_dimension(vectors):
            if matrix.shape[1] in self._by_length:
                cells, pivots = self._by_length[matrix.shape[1]]
                cosines = unit_vectors(matrix) @ pivots.T
                cell[rows], distance[rows] = cells[
                    cosines.argmax(axis=1)
                ], chord_distance(cosines.max(axis=1))
        return pa.StructArray.from_arrays([cell, distance], ["cell", "distance"])

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray, max_distance: float
    ) -> list[int]:
        """Return the candidate cells that may contain a vector within ``max_distance`` of any of the points.

        Such a vector lies within its cell's covering radius and is at least as close to its own pivot as to the
        query point's pivot.
        """
        if points.shape[1] not in self._by_length:
            return [self.n_cells - 1]
        cells, pivots = self._by_length[points.shape[1]]
        is_candidate = np.zeros(len(cells), bool)
        for block in np.array_split(
            points, 1 + len(points) * len(cells) // _PAIRS_PER_BATCH
        ):
            distances = chord_distance(block @ pivots.T)
            bounds = np.minimum(
                radii[cells], distances.min(axis=1, keepdims=True) + max_distance
            )
            is_candidate |= (
                distances <= bounds + max_distance + DISTANCE_TOLERANCE
            ).any(axis=0)
        return cells[is_candidate].tolist()


def _stack_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and stacked matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(-1, dim)


def _prepare_similarity_join(
    embeddings: DataFrame, min_cosine: float, tree_size: int, scratch: Scratch
) -> tuple[DataFrame, ...]:
    """Return the rows with their vector's hash ``key``, the deduplicated points, and the tree pairs to traverse."""
    if not -1 < min_cosine < 1 or tree_size < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and tree_size must be positive"
        )
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (F.size(array_compact(vector)) == F.size(vector))
    )
    key = when(
        is_valid,
        struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")),
    )
    keyed_rows = embeddings.select("vec_id", key.alias("key"), vector)
    valid_rows = keyed_rows.dropna(subset="key")

    n_points = valid_rows.agg(approx_count_distinct("key.high")).first()[0]
    n_pivots = min(_MAX_PIVOTS, math.ceil(1.5 * n_points / tree_size))
    candidates = valid_rows.filter(
        pmod("key.high", lit(1 + n_points // (4 * n_pivots + 64))) == 0
    )
    pivot_vectors = (
        candidates.dropDuplicates(["key"]).orderBy("key").limit(n_pivots).select(vector)
    )
    pivots = embeddings.sparkSession.sparkContext.broadcast(
        _Pivots(pivot_vectors.toArrow()[0].combine_chunks())
    )

    aggregations = (
        first(vector).alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    assign_cell_udf = make_arrow_udf(
        embeddings.sparkSession,
        lambda x: pivots.value.place(x),
        "cell long, distance double",
    )
    assigned_points = (
        valid_rows.groupBy("key")
        .agg(*aggregations)
        .withColumn("place", assign_cell_udf(vector))
        .select("*", "place.*")
        .drop("place")
    )
    points = scratch.save(
        assigned_points.withColumn("member", monotonically_increasing_id())
    )
    trees = scratch.save(
        _build_cover_trees(points, pivots, float(chord_distance(min_cosine)), tree_size)
    )
    return keyed_rows.drop("embedding"), points, _build_tiles(trees)


def _build_cover_trees(
    points: DataFrame, pivots, max_distance: float, tree_size: int
) -> DataFrame:
    """Build one row per cover tree, with its candidate cells in ``reaches`` and one of its member ids as ``number``."""
    n_parts = np.ones(pivots.value.n_cells, np.int64)
    radii = np.zeros(pivots.value.n_cells)
    for cell, size, radius in (
        points.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        n_parts[cell], radii[cell] = math.ceil(size / tree_size), radius

    def build_tree(table: pa.Table) -> pa.Table:
        _, vectors = next(_stack_by_dimension(table["embedding"].combine_chunks()))
        tree = CoverTree.build(
            vectors,
            np.stack([table["member"].to_numpy(), table["copies"].to_numpy()], axis=1),
        )
        candidate_cells = pa.array(
            [pivots.value.within_reach(tree.points, radii, max_distance)],
            pa.list_(pa.int64()),
        )
        key_columns = {
            "cell": table["cell"][:1],
            "width": table["width"][:1],
            "number": table["member"][:1],
        }
        return pa.table(
            {**key_columns, "reaches": candidate_cells, "tree": [tree.to_bytes()]}
        )

    salt = pmod("key.low", get(lit(n_parts), col("cell").cast("int"))).alias("part")
    salted_points = points.select(
        "cell",
        salt,
        F.size("embedding").alias("width"),
        "member",
        "copies",
        "embedding",
    )
    schema = "cell long, width int, number long, reaches array<long>, tree binary"
    return map_groups(salted_points, ["cell", "part", "width"], build_tree, schema)


def _build_tiles(trees: DataFrame) -> DataFrame:
    """Co-locate the trees of each candidate pair ``one, other`` in adjacent rows. A self-pair has a single row."""
    candidate_cells = trees.select(
        col("number").alias("one"), "width", explode("reaches").alias("cell")
    )
    pairs = candidate_cells.join(
        trees.select(col("number").alias("other"), "width", "cell"), ["width", "cell"]
    )
    tree_id = explode(array_distinct(array("one", "other"))).alias("number")
    tiles = (
        pairs.filter("one <= other")
        .select("one", "other", tree_id)
        .join(trees.select("number", "tree"), "number")
    )
    return tiles.repartition(
        get_shuffle_partitions(trees), "one", "other"
    ).sortWithinPartitions("one", "other")


def _traverse_tiles(
    tiles: DataFrame,
    visit: Callable[..., Iterator[dict]],
    min_cosine: float,
    schema: str,
) -> DataFrame:
    def traverse(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, "one", "other"):
            for start, end in zip(offsets, offsets[1:]):
                trees = [
                    CoverTree.from_bytes(content)
                    for content in batch["tree"][start:end].to_pylist()
                ]
                yield from map(pa.record_batch, visit(trees[0], trees[-1], min_cosine))

    return map_batches(tiles, traverse, schema)


def _count_links(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[dict]:
    """Yield the linked points of two trees, with their matching row counts in the other tree and local components.

    ``group`` identifies the connected component. Range updates for whole nodes are recorded in difference arrays and
    applied with a final prefix sum.
    """
    right_offset = 0 if left is right else len(left.points)
    members, copies = (
        left.payload if left is right else np.concatenate([left.payload, right.payload])
    ).T
    row_offsets = sizes_to_offsets(copies)
    roots = np.arange(len(members))
    link_counts, merge_deltas = np.zeros((2, len(members) + 1), np.int64)
    for a, b in find_close_node_pairs(left, right, min_cosine):
        sides = [
            (left.first[a], left.size[a]),
            (right.first[b] + right_offset, right.size[b]),
        ]
        union_components(roots, sides[0][0], sides[1][0])
        # A self-join already yields each pair in both orders.
        for (start, size), (other_start, other_size) in (
            [sides] if left is right else [sides, sides[::-1]]
        ):
            match_counts = (
                row_offsets[other_start + other_size] - row_offsets[other_start]
            )
            np.add.at(
                link_counts,
                np.concatenate([start, start + size]),
                np.concatenate([match_counts, -match_counts]),
            )
            np.add.at(
                merge_deltas,
                np.concatenate([start, start + size - 1]),
                np.repeat([1, -1], len(start)),
            )
    merge_with_next = np.flatnonzero(np.cumsum(merge_deltas) > 0)
    union_components(roots, merge_with_next, merge_with_next + 1)
    link_counts = np.cumsum(link_counts)[:-1] - (copies if left is right else 0)
    has_links = link_counts > 0
    yield {
        "member": members[has_links],
        "links": link_counts[has_links],
        "group": members[roots[has_links]],
    }


def _list_pairs(left: CoverTree, right: CoverTree, min_cosine: float) -> Iterator[dict]:
    for a, b in find_close_node_pairs(left, right, min_cosine):
        left_indices = concat_ranges(left.first[a], left.size[a])
        right_nodes = np.repeat(b, left.size[a])
        for chunk in chunk_by_size(right.size[right_nodes], _PAIRS_PER_BATCH):
            sizes = right.size[right_nodes[chunk]]
            i = np.repeat(left_indices[chunk], sizes)
            j = concat_ranges(right.first[right_nodes[chunk]], sizes)
            dedup_mask = (i < j) | (left is not right)
            yield {
                "a": left.payload[i[dedup_mask], 0],
                "b": right.payload[j[dedup_mask], 0],
            }
