"""Exact top-k set similarity join: for each group, find the other groups that share the most members with it.

A self-join on member is infeasible, since one member may belong to half of all groups. Instead, members are ordered
by frequency, and two groups are matched on their rarest shared members. From there, only more frequent members
(``busier``) can add to the overlap. Groups with the same such members therefore form an equivalence class
(``kind``), regardless of their rarer members, and only the ``k + 1`` lowest ids of a class can reach the top k.

* A group's ``core`` is a bounded list of its most frequent members. Groups are assigned to blocks (``team``), and a
  block's classes are compared in tiles that keep only each class's top candidates. The most frequent members form
  blocking keys in pairs, since one alone would match too many groups. Each remaining member is its own blocking key.
* Large blocks (``crowded``) are searched starting with a group's highest possible overlap. The matches found so far
  set a rising threshold, and blocks and candidates with too few remaining members to reach it are pruned.
* Only very large groups have *overflow* members outside their core. On each such member they are paired with the
  representatives of every class, and the overlaps of those pairs are counted in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_repeat,
    array_size,
    arrays_zip,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from filmlake.operators.frames import union_all
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import top_k_per_group
from filmlake.operators.set_tiles import best_in_tiles
from filmlake.workspace import Scratch, materialize

# One half-open range per search round. A round processes the large blocks in which the number of rarer members
# that a group has skipped falls within the range.
_WAVES = ((0, 2), (2, 4), (4, 1 << 30))
_KINDS_PER_TILE = 512


def find_top_overlaps(
    memberships: DataFrame,
    k: int,
    core_size: int = 128,
    paired: int = 12,
    small_team: int = 64,
) -> DataFrame:
    """Return ``group``, ``place``, ``other`` and ``shared`` for each group's top ``k`` overlaps of two or more members.

    Ties go to the lower id. ``core_size``, ``paired`` (the number of core members blocked in pairs) and ``small_team``
    (the number of candidates compared in one step) only tune performance and do not affect the result.
    """
    edges = memberships.toDF("member", "group")
    degrees = (
        edges.groupBy("member").agg(count("*").alias("degree")).filter("degree > 1")
    )
    shared_members = join_skewed(edges, degrees, "member", ["group"])
    with Scratch(edges.sparkSession) as scratch:
        top_members = top_k_per_group(
            shared_members, ["group"], [desc("degree"), "member"], core_size + 1
        )
        core = F.slice(
            sort_array(collect_list(struct("place", "member")))["member"], 1, core_size
        ).alias("core")
        cores = scratch.save(
            top_members.groupBy("group").agg(
                core, (count("*") > core_size).alias("overflows")
            )
        )
        candidates = [
            _find_core_overlaps(_build_blocks(cores, paired), k, small_team, scratch)
        ]
        if not cores.filter("overflows").isEmpty():
            candidates.append(
                _find_overflow_overlaps(
                    scratch.save(shared_members), cores, k, small_team, scratch
                )
            )

        return materialize(_select_top_candidates(union_all(candidates), k))


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.filter("group != other AND shared >= 2").groupBy(
        "group", "other"
    )
    pairs = pairs.agg(F.max("shared").cast("bigint").alias("shared"))
    return top_k_per_group(pairs, ["group"], [desc("shared"), "other"], k).select(
        "group", "place", "other", "shared"
    )


def _build_blocks(cores: DataFrame, paired: int) -> DataFrame:
    """Return a row per ``group`` and blocking key, with the key ``size``, ``busier`` members and core ``length``."""
    members = cores.select("group", "core", posexplode("core").alias("i", "rarest"))
    pairs = members.filter(col("i") < paired).select(
        "*", posexplode(_most_frequent_members("i")).alias("j", "second")
    )
    blocks = [
        pairs.select(
            "group",
            _signature("rarest", "second"),
            lit(2),
            _most_frequent_members("j"),
            array_size("core"),
        )
    ]
    unpaired = members.filter(col("i") >= paired).select("rarest")
    if not unpaired.isEmpty():
        singletons = join_skewed(
            members, unpaired.distinct(), "rarest", ["group"], "left_semi"
        )
        blocks.append(
            singletons.select(
                "group",
                _signature("rarest"),
                lit(1),
                _most_frequent_members("i"),
                array_size("core"),
            )
        )
    return union_all(
        df.toDF("group", "team", "size", "busier", "length") for df in blocks
    )


def _most_frequent_members(count_col: str) -> Column:
    return F.slice("core", 1, col(count_col))


def _find_core_overlaps(
    entries: DataFrame, k: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Find each group's top candidates per block. ``shared`` is exact in the block of their rarest shared members."""
    is_large = count_if(array_size("busier") > 1) > tile_size
    sizes = (
        entries.groupBy("team")
        .agg(count("*").alias("count"), is_large.alias("crowded"))
        .filter("count > 1")
    )
    entries = join_skewed(entries, sizes, "team", ["group"]).withColumn(
        "kind", _signature("team", "busier")
    )
    entries = scratch.save(entries).withColumn(
        "reach", col("size") + array_size("busier")
    )

    overlaps = _find_small_block_overlaps(entries.filter("NOT crowded"), k, tile_size)
    large_blocks = entries.filter("crowded")
    return (
        overlaps
        if large_blocks.isEmpty()
        else _find_large_block_overlaps(large_blocks, overlaps, k, scratch)
    )


def _find_small_block_overlaps(entries: DataFrame, k: int, tile_size: int) -> DataFrame:
    representatives = top_k_per_group(entries, ["kind"], ["group"], k + 1).groupBy(
        "kind", "team", "count", "size", "busier"
    )
    classes = representatives.agg(collect_list("group").alias("leaders"))
    tile_id = pmod(F.hash("kind"), ceil(col("count") / tile_size))
    tiles = classes.groupBy("team", tile_id).agg(
        collect_list(struct("busier", "leaders")).alias("rivals")
    )

    def score_candidate(candidate: Column) -> Column:
        negated_overlap = -col("size") - array_size(
            array_intersect("busier", candidate.busier)
        )
        return arrays_zip(
            array_repeat(negated_overlap, array_size(candidate.leaders)),
            candidate.leaders,
        )

    top_in_tile = inline(
        F.slice(sort_array(flatten(transform("rivals", score_candidate))), 1, k + 1)
    )
    joined = join_skewed(
        classes, tiles.select("team", "rivals"), "team", ["kind"], probe=entries
    )
    candidates = joined.select("kind", top_in_tile.alias("negated", "other"))
    top_candidates = top_k_per_group(candidates, ["kind"], ["negated", "other"], k + 1)
    return join_skewed(entries, top_candidates, "kind", ["group"]).selectExpr(
        "group", "other", "-negated AS shared"
    )


def _find_large_block_overlaps(
    entries: DataFrame, overlaps: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Refine ``overlaps`` by searching the large blocks. ``reach`` is the upper bound on a group's overlap in a block."""
    for skip_start, skip_end in _WAVES:
        top_matches = collect_list(struct("other", "shared")).alias("best")
        threshold = F.max(when(col("place") == k, col("shared"))).alias("threshold")
        current_top_k = scratch.save(
            _select_top_candidates(overlaps, k)
            .groupBy("group")
            .agg(top_matches, threshold)
        )
        overlaps = current_top_k.select("group", inline("best"))
        num_skipped = col("length") - col("reach")
        pending = entries.filter(num_skipped >= skip_start).join(
            current_top_k.drop("best"), "group", "left"
        )
        pending = pending.fillna({"threshold": 2}).filter("reach >= threshold")
        min_threshold = pending.agg(F.min("threshold")).first()[0]
        if min_threshold is None:
            break

        active = pending.filter(num_skipped < skip_end)
        representatives = top_k_per_group(
            entries.filter(col("reach") >= min_threshold), ["kind"], ["group"], k + 1
        )
        candidates = _split_into_tiles(
            representatives, ["team", "reach"], "group"
        ).withColumnRenamed("sets", "rivals")
        classes = active.groupBy("kind", "team", "size", "busier").agg(
            F.min("threshold").alias("threshold")
        )
        tiles = _split_into_tiles(classes, ["team", "size", "threshold"], "kind")
        tile_pairs = join_skewed(
            tiles, candidates, "team", ["sets"], probe=entries
        ).filter("reach >= threshold")
        scored = best_in_tiles(tile_pairs, k + 1).toDF("kind", "other", "shared")
        top_candidates = top_k_per_group(
            scored, ["kind"], [desc("shared"), "other"], k + 1
        )
        new_overlaps = join_skewed(
            active, top_candidates, "kind", ["group"], probe=entries
        )
        overlaps = overlaps.unionByName(new_overlaps.select(*overlaps.columns))
    return overlaps


def _split_into_tiles(
    df: DataFrame, partition_cols: list[str], id_col: str
) -> DataFrame:
    """Collect the ``busier`` arrays into tiles of bounded size, each a sorted list in the ``sets`` column."""
    df = df.withColumn("shelf", struct(*partition_cols))
    with_counts = join_skewed(
        df, df.groupBy("shelf").agg(count("*").alias("sets")), "shelf", [id_col]
    )
    tile_id = pmod(F.hash(id_col), ceil(col("sets") / _KINDS_PER_TILE)).alias("tile")
    sets = sort_array(
        collect_list(struct(col(id_col).alias("name"), col("busier").alias("members")))
    )
    return (
        with_counts.groupBy(*partition_cols, tile_id)
        .agg(sets.alias("sets"))
        .drop("tile")
    )


def _find_overflow_overlaps(
    shared_members: DataFrame,
    cores: DataFrame,
    k: int,
    max_rare_degree: int,
    scratch: Scratch,
) -> DataFrame:
    """Count the overlaps of top-k candidate pairs whose rarest shared member is outside either group's core."""
    is_frequent = col("degree") > max_rare_degree
    # Fingerprint the set of frequent members with two independent 64-bit hashes, as it may be too large to collect.
    fingerprint = array(
        *(bit_xor(when(is_frequent, xxhash64(lit(seed), "member"))) for seed in (1, 2))
    ).alias("kind")
    groups = scratch.save(
        shared_members.groupBy("group").agg(fingerprint, count("*").alias("size"))
    )
    representatives = top_k_per_group(groups, ["kind"], ["group"], k + 1).select(
        "group", lit(True).alias("leads")
    )
    group_info = (
        groups.drop("kind").join(cores, "group").join(representatives, "group", "left")
    )
    flags = (~array_contains("core", col("member"))).alias("outside"), (
        ~is_frequent | col("leads")
    ).alias("competes")
    flagged = scratch.save(
        join_skewed(shared_members, group_info, "group", ["member"]).select(
            "member", "group", "size", *flags
        )
    )

    candidates = flagged.filter("competes").selectExpr(
        "member", "group AS other", "size AS other_size", "outside AS beyond"
    )
    join_sides = (flagged.filter("outside"), candidates), (
        flagged.filter("NOT outside"),
        candidates.filter("beyond"),
    )
    matches = union_all(
        join_skewed(left, right, "member", ["group"]) for left, right in join_sides
    ).filter("group != other")
    pairs = scratch.save(
        matches.selectExpr(
            "group", "other", "if(size <= other_size, group, other) AS smaller"
        ).distinct()
    )

    # Look up the smaller group's members in the larger one, so a very large group is never scanned once per pair.
    pair_members = join_skewed(
        pairs,
        flagged.selectExpr("group AS smaller", "member"),
        "smaller",
        ["group", "other"],
    )
    pair_members = pair_members.withColumn(
        "larger", expr("if(smaller = group, other, group)")
    )
    intersection = pair_members.join(
        flagged.selectExpr("group AS larger", "member"),
        ["larger", "member"],
        "left_semi",
    )
    return intersection.groupBy("group", "other").agg(count("*").alias("shared"))


def _signature(*columns: str) -> Column:
    """Return a 128-bit hash of the columns as a string, which sorts and joins much faster than an array."""
    return concat_ws("/", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)))
