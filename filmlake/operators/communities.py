"""Community detection on memberships by seeding many small communities and merging them hierarchically."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sqrt, when

from filmlake.operators.graph import apply_merges, symmetrize_edges, relabel_edges
from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import first_per_key
from filmlake.workspace import Scratch, materialize

log = logging.getLogger(__name__)


def detect_communities(
    memberships: DataFrame, min_edge_ratio: float = 0.1, min_internal_ratio: float = 0.7
) -> DataFrame:
    """Return each ``member``, its community ``label``, and the fraction of its groups there (``inside_share``).

    Each group is seeded with the label of its lowest-degree member, preferring members of more than one group. Each
    member adds edges from its groups' communities to its primary community, the one with most of its groups. Edge
    weights are divided by the square root of the member's degree, so a hub can hold one community together but cannot
    merge communities that are cohesive on their own.

    A community merges into its closest neighbour if at least ``min_edge_ratio`` of its edge weight goes to that
    neighbour, or if less than ``min_internal_ratio`` of it is internal. Merging repeats until convergence. These rules
    depend only on a community and its neighbours, so disconnected components of any size never affect the result.
    """
    df = memberships.toDF("member", "group")
    degree = col("degree")
    with Scratch(df.sparkSession) as scratch:
        degrees = df.groupBy("member").agg(count("*").alias("degree"))
        with_degree_df = scratch.save(join_skewed(df, degrees, "member", ["group"]))
        seeds = first_per_key(
            with_degree_df, ["group"], [degree == 1, degree, "member"]
        )
        seeds = scratch.save(seeds.select("group", col("member").alias("label")))

        votes = join_skewed(with_degree_df, seeds, "group", ["member"]).groupBy(
            "member", "degree", "label"
        )
        votes = scratch.save(votes.agg(count("*").alias("weight")))
        multi_group_votes = votes.filter(degree > 1)
        primary_labels = _select_top_label(multi_group_votes).select(
            "member", col("label").alias("other")
        )
        # A community that is primary only for its seed member has no internal edges.
        label_pairs = multi_group_votes.join(primary_labels, "member").filter(
            "member != label OR label != other"
        )
        edges = symmetrize_edges(
            label_pairs.selectExpr(
                "label AS node", "other", "weight * ceil(1e6 / sqrt(degree)) AS weight"
            )
        )

        merged_df = apply_merges(
            votes,
            _compute_merge_levels(edges, min_edge_ratio, min_internal_ratio, scratch),
            "label",
            "member",
        )
        labels = _select_top_label(
            merged_df.groupBy("member", "degree", "label").agg(
                F.sum("weight").alias("weight")
            )
        )
        return materialize(
            labels.selectExpr("member", "label", "weight / degree AS inside_share")
        )


def _select_top_label(votes: DataFrame) -> DataFrame:
    return first_per_key(votes, ["member"], [-col("weight"), "label"])


def _compute_merge_levels(
    edges: DataFrame, min_edge_ratio: float, min_internal_ratio: float, scratch: Scratch
) -> list[DataFrame]:
    """Merge communities until convergence and return one mapping per level.

    ``edges`` contains both directions of each edge, as well as self-loops.
    """
    merges = []
    while True:
        edges = scratch.save(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        )
        mapping_df = scratch.save(
            _find_best_merges(edges, min_edge_ratio, min_internal_ratio)
        )
        n_merged = mapping_df.filter("node != merged_into").count()
        log.info(
            "Level %d: %d circles merged into a neighbour", len(merges) + 1, n_merged
        )
        if not n_merged:
            return merges
        merges.append(mapping_df)
        edges = relabel_edges(edges, mapping_df)


def _find_best_merges(
    edges: DataFrame, min_edge_ratio: float, min_internal_ratio: float
) -> DataFrame:
    """Return ``(node, merged_into)`` for every community.

    A community merges only if its closest neighbour is larger and does not propose a merge itself.
    """
    weight, volume = col("weight"), col("volume")
    internal_weight = F.sum(
        when(col("node") == col("other"), weight).otherwise(0)
    ).alias("inside")
    volumes = edges.groupBy("node").agg(F.sum(weight).alias("volume"), internal_weight)
    external_edges = join_skewed(
        edges.filter("node != other"), volumes, "node", ["other"]
    )
    candidates = external_edges.filter(
        (weight >= min_edge_ratio * volume)
        | (col("inside") < min_internal_ratio * volume)
    )
    neighbours = volumes.selectExpr("node AS other", "volume AS other_volume")
    candidates = join_skewed(candidates, neighbours, "other", ["node"], probe=edges)
    best_candidates = first_per_key(
        candidates, ["node"], [-weight / sqrt("other_volume"), "other"]
    )
    proposals = best_candidates.filter(
        "(volume, xxhash64(node), node) < (other_volume, xxhash64(other), other)"
    )
    accepted_df = proposals.select("node", "other").join(
        proposals.select(col("node").alias("other")), "other", "left_anti"
    )
    return volumes.join(accepted_df, "node", "left").select(
        "node", coalesce("other", "node").alias("merged_into")
    )
