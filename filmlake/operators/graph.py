"""Graph algorithms implemented as iterative joins.

The input is a bipartite graph of distinct ``(member, group)`` memberships, such as people and their movies. Members
of a group are connected, but those pairwise edges are never materialized: values propagate along the memberships, so
an iteration's cost does not depend on group size. Every iteration is checkpointed to a table, which truncates the
lineage and survives executor loss.
"""

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from filmlake.operators.frames import union_all
from filmlake.operators.joins import Salting, join_skewed
from filmlake.operators.sizing import fits_broadcast
from filmlake.workspace import Scratch, materialize

_LAYERS_PER_TABLE = 32


class _Network:
    """Memberships prepared for repeated joins on either column.

    A large table is salted, partitioned and cached once per join key, so each iteration shuffles only the
    propagated values. Use it as a context manager to unpersist the cache on exit.
    """

    def __init__(self, memberships: DataFrame):
        self.rows = memberships.toDF("member", "group")
        self._is_small = fits_broadcast(self.rows)
        self._prepared: dict[str, tuple[Salting, DataFrame]] = {}

    def __enter__(self) -> "_Network":
        return self

    def __exit__(self, *_exc_info) -> None:
        for _, cached in self._prepared.values():
            cached.unpersist()

    def join(self, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join the memberships to ``values``, which has one row per ``member`` or per ``group``."""
        if self._is_small or fits_broadcast(values):
            return self.rows.join(values, key, how)
        if key not in self._prepared:
            salting = Salting.measure(self.rows, key)
            salted = salting.split(self.rows, self.rows.columns).repartition(
                salting.parts, *salting.join_columns
            )
            cached = salted.sortWithinPartitions(*salting.join_columns).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            self._prepared[key] = salting, cached
        salting, cached = self._prepared[key]
        return salting.join(cached, values, how)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign every ``member`` a ``label`` that identifies its connected component.

    The nodes are the groups, and each member adds edges from its groups to its lowest group. Each iteration
    contracts every node into its highest-weight neighbour and relabels the edges, until no edges remain. The
    weight is the degree times a random factor: hubs absorb their neighbours immediately, and long chains shrink
    by a constant fraction, so the number of iterations is logarithmic in the graph size.
    """
    member_nodes = memberships.toDF("member", "node")
    with Scratch(member_nodes.sparkSession) as scratch:
        initial_labels = scratch.save(
            member_nodes.groupBy("member").agg(F.min("node").alias("label"))
        )
        edges = join_skewed(
            member_nodes, initial_labels, "member", ["node"]
        ).selectExpr("node", "label AS other")
        edges, mappings = scratch.save(_simplify_edges(edges)), []
        while not edges.isEmpty():
            mappings.append(
                scratch.save(_find_heaviest_neighbours(edges, seed=len(mappings)))
            )
            edges = scratch.replace(
                edges, _simplify_edges(relabel_edges(edges, mappings[-1]))
            )
        return materialize(apply_merges(initial_labels, mappings, "label", "member"))


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a merge mapping to both endpoints of ``(node, other)`` edges."""
    return _relabel(
        _relabel(edges, mapping, "node", "other"), mapping, "other", "node", probe=edges
    )


def _relabel(
    df: DataFrame,
    mapping: DataFrame,
    column: str,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` using a ``(node, merged_into)`` mapping. Unmapped nodes are unchanged."""
    joined = join_skewed(
        df, mapping.toDF(column, "_merged_into"), column, [spread_by], "left", probe
    )
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )


def apply_merges(
    df: DataFrame, mappings: list[DataFrame], column: str, spread_by: str
) -> DataFrame:
    """Apply successive merge mappings to ``column``, composing them in reverse from the last (smallest) one."""
    if not mappings:
        return df
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = _relabel(mapping, composed, "merged_into", "node")
    return _relabel(df, composed, column, spread_by)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every ``(node, other)`` edge in both directions."""
    pairs = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    return edges.select(
        inline(pairs),
        *(column for column in edges.columns if column not in ("node", "other"))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.filter("node != other").distinct()


def _find_heaviest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    links = symmetrize_edges(edges)
    random_factor = pmod(xxhash64("other", lit(seed)), lit(2**20)) + 1
    weights = links.groupBy("other").agg((F.count("*") * random_factor).alias("weight"))
    candidates = union_all(
        [
            join_skewed(links, weights, "other", ["node"]),
            weights.withColumn("node", col("other")),
        ]
    )
    return candidates.groupBy("node").agg(
        F.max(struct("weight", "other"))["other"].alias("merged_into")
    )


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` and its ``distance`` from the nearest source, in groups traversed.

    Runs a breadth-first search with one iteration per layer. The graph is undirected, so a neighbour of the
    frontier is unvisited unless it is in the last two layers, and older layers need not be read again.
    """
    with Scratch(memberships.sparkSession) as scratch, _Network(memberships) as graph:
        layers = [
            scratch.save(
                sources.toDF("member").distinct().withColumn("distance", lit(0))
            )
        ]
        for distance in count(1):
            groups = (
                graph.join(layers[-1].select("member"), "member", "left_semi")
                .select("group")
                .distinct()
            )
            neighbours = (
                graph.join(groups, "group", "left_semi").select("member").distinct()
            )
            new_members = neighbours.join(union_all(layers[-2:]), "member", "left_anti")
            layer = scratch.save(new_members.withColumn("distance", lit(distance)))
            if layer.isEmpty():
                break
            layers.append(layer)
            if len(layers) > _LAYERS_PER_TABLE:
                layers[:-2] = [scratch.save(union_all(layers[:-2]))]
        return materialize(union_all(layers))


def influence(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over shared groups, returning ``member``, ``degree`` and ``influence`` (mean 1).

    Each member's influence is split among its groups, and each group distributes an equal ``share`` of its
    total to every member. Every value is guaranteed to be within the relative ``tolerance`` of the fixed point.

    The iteration runs on the group shares. Members of degree 1, usually the majority, only contribute back to
    their own group, so they are counted once and excluded from the joins.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    edges = memberships.toDF("member", "group")
    degree = col("degree")
    with Scratch(edges.sparkSession) as scratch:
        degrees = edges.groupBy("member").agg(F.count("*").alias("degree"))
        edges_with_degree = scratch.save(
            join_skewed(edges, degrees, "member", ["group"])
        )
        groups = edges_with_degree.groupBy("group").agg(
            F.count("*").alias("size"),
            count_if(degree == 1).alias("loners"),
            avg(1 / degree).alias("share"),
        )
        with _Network(edges_with_degree.filter(degree > 1).drop("degree")) as links:
            shares = _iterate_until_converged(
                links, scratch.save(groups), damping, tolerance, scratch
            )
        return materialize(
            _aggregate_influence(
                join_skewed(edges, shares, "group", ["member"]), damping
            )
        )


def _iterate_until_converged(
    links: _Network,
    groups: DataFrame,
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Repeat :func:`_propagate_shares` until every share's relative error is within ``tolerance``.

    That step is a reversible random walk, so its eigenvalues lie between 0 and ``damping``. Chebyshev
    acceleration uses these bounds to choose each guess, and converges much faster than plain power iteration.
    """
    relaxation = 2 / (2 - damping)
    spectral_radius = damping / (2 - damping)
    momentum = 1.0
    share, guess = col("share"), col("guess")
    initial_guess = (share + 2 * lit(groups.agg(avg(share)).first()[0])) / 3
    state = groups.withColumns({"guess": initial_guess, "earlier_guess": initial_guess})
    for iteration in count(1):
        groups = scratch.replace(groups, _propagate_shares(links, state, damping))
        residual, min_share = groups.agg(
            F.max(F.abs(share - guess)), F.min(share)
        ).first()
        # Each step averages and damps the errors, so all remaining steps combined would change a share by
        # at most residual * damping / (1 - damping).
        if residual is None or residual * damping / (
            1 - damping
        ) <= min_share * tolerance / (1 + tolerance):
            return groups.select("group", "share")
        next_guess = momentum * (guess + relaxation * (share - guess)) + (
            1 - momentum
        ) * col("earlier_guess")
        state = groups.withColumns({"guess": next_guess, "earlier_guess": guess})
        momentum = 1 / (
            1 - spectral_radius**2 * (2 if iteration == 1 else momentum) / 4
        )


def _propagate_shares(links: _Network, state: DataFrame, damping: float) -> DataFrame:
    """Compute each group's next ``share`` by propagating every ``guess`` from groups to members and back."""
    members = _aggregate_influence(
        links.join(state.selectExpr("group", "guess AS share"), "group"), damping
    )
    contribs = links.join(
        members.selectExpr("member", "influence / degree AS given"), "member"
    )
    totals = state.join(
        contribs.groupBy("group").agg(F.sum("given").alias("given")), "group", "left"
    )
    leaf_contrib = col("loners") * (1 - damping + damping * col("guess"))
    return totals.withColumn(
        "share", (coalesce("given", lit(0)) + leaf_contrib) / col("size")
    ).drop("given")


def _aggregate_influence(member_shares: DataFrame, damping: float) -> DataFrame:
    score = 1 - damping + damping * F.sum("share")
    return member_shares.groupBy("member").agg(
        F.count("*").alias("degree"), score.alias("influence")
    )
