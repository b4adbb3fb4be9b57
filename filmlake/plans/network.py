"""Analytics on the collaboration graph of people credited on the same movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, least, lit

from filmlake.operators import graph
from filmlake.operators.communities import detect_communities
from filmlake.operators.frames import create_literal_df, union_all
from filmlake.operators.joins import join_skewed
from filmlake.operators.overlap import find_top_overlaps
from filmlake.operators.ranking import last_per_key
from filmlake.plans.awards import get_movies_with_wins
from filmlake.schema import DIRECTOR
from filmlake.sources.catalog import Catalog
from filmlake.workspace import materialize

_PAIR = ["director_id", "actor_id"]


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Return each credited person's connected component, identified by its lowest person id."""
    return _label_by_min_member(
        graph.connected_components(_select_memberships(credits)), "component"
    )


def collaboration_communities(credits: DataFrame) -> DataFrame:
    """Return each credited person's community of frequent collaborators, identified by its lowest person id.

    ``inside_share`` is the fraction of the person's movies that belong to that community.
    """
    return _label_by_min_member(
        detect_communities(_select_memberships(credits)), "community"
    )


def find_most_prolific_director(credits: DataFrame) -> str | None:
    """Return the id of the director with the most movies (lowest id on ties), or None if there are no directors."""
    movie_counts = (
        credits.filter(col("role_name") == DIRECTOR).groupBy("person_id").count()
    )
    top_director = movie_counts.orderBy(desc("count"), "person_id").first()
    return top_director.person_id if top_director else None


def collaboration_distance(credits: DataFrame, source_id: str | None) -> DataFrame:
    """Return each credited person's ``degrees`` of separation from ``source_id``, or null if unreachable."""
    source = create_literal_df(credits.sparkSession, [(source_id,)], "person_id string")
    distances = graph.compute_shortest_distances(_select_memberships(credits), source)
    people = (
        credits.select("person_id")
        .distinct()
        .withColumn("source_id", lit(source_id).cast("string"))
    )
    return people.join(distances.toDF("person_id", "degrees"), "person_id", "left")


def person_influence(credits: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute each credited person's centrality. Scores average 1 and are accurate to within ``tolerance``."""
    return graph.influence(_select_memberships(credits), tolerance=tolerance).toDF(
        "person_id", "credit_count", "influence"
    )


def related_movies(credits: DataFrame, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` related movies by number of shared people, requiring at least two."""
    return find_top_overlaps(_select_memberships(credits), k).toDF(
        "movie_id", "place", "related_movie_id", "shared_people"
    )


def director_actor_pairs(catalog: Catalog, skew_threshold: int = 8) -> DataFrame:
    """Return director-actor pairs that share at least two stored movies, with mean rating and total wins.

    Movies whose director and actor counts both exceed ``skew_threshold`` use a separate join strategy, which
    affects performance but not the result.
    """
    is_director = col("role_name").eqNullSafe(DIRECTOR).alias("directs")
    credits = catalog.credits.select("person_id", "movie_id", is_director)
    shared_movies = _find_shared_movies(credits, skew_threshold)
    with_ratings = join_skewed(
        shared_movies,
        get_movies_with_wins(catalog, "rating"),
        "movie_id",
        _PAIR,
        probe=credits,
    )
    pairs = with_ratings.groupBy(*_PAIR).agg(
        count("*").alias("shared_movies"),
        avg("rating").alias("mean_rating"),
        F.sum("wins").alias("wins"),
    )
    return pairs.filter("shared_movies >= 2")


def _find_shared_movies(credits: DataFrame, skew_threshold: int) -> DataFrame:
    """Return (``director_id``, ``actor_id``, ``movie_id``) rows, complete for pairs sharing two or more movies.

    Joining all directors to all actors of a skewed movie is quadratic, and almost none of those pairs share
    another movie. Each person's largest skewed movie is therefore deferred. A pair with two shared movies still
    matches on the smaller one, and the deferred movies are then looked up only for these candidate pairs.
    """
    credit_counts = credits.groupBy("movie_id").agg(
        count_if("directs").alias("directors"), count("*").alias("size")
    )
    skewed_movies = materialize(
        credit_counts.filter(
            least("directors", col("size") - col("directors")) > skew_threshold
        )
    )
    if skewed_movies.isEmpty():
        return _join_actors_to_directors(credits)

    skewed_credits = join_skewed(
        credits, skewed_movies, "movie_id", spread_by=["person_id"]
    )
    deferred = last_per_key(
        skewed_credits, ["person_id", "directs"], ["size", "movie_id"]
    ).select(*credits.columns)
    deferred = materialize(deferred)
    matches = materialize(
        _join_actors_to_directors(
            credits.join(deferred, ["person_id", "movie_id"], "left_anti")
        )
    )
    pairs = matches.select(*_PAIR).distinct()
    deferred_matches = []
    for id_column, other_id_column in (_PAIR, _PAIR[::-1]):
        candidates = join_skewed(
            pairs,
            _select_credits_by_role(deferred, id_column),
            id_column,
            [other_id_column],
            probe=matches,
        )
        deferred_matches.append(
            candidates.join(
                _select_credits_by_role(credits, other_id_column),
                [other_id_column, "movie_id"],
                "left_semi",
            )
        )
    return union_all([matches, union_all(deferred_matches).distinct()])


def _join_actors_to_directors(credits: DataFrame) -> DataFrame:
    return join_skewed(
        _select_credits_by_role(credits, "actor_id"),
        _select_credits_by_role(credits, "director_id"),
        "movie_id",
        ["actor_id"],
    )


def _select_credits_by_role(credits: DataFrame, id_column: str) -> DataFrame:
    role_credits = credits.filter(col("directs") == (id_column == "director_id"))
    return role_credits.select(col("person_id").alias(id_column), "movie_id")


def _select_memberships(credits: DataFrame) -> DataFrame:
    return credits.select("person_id", "movie_id")


def _label_by_min_member(labelled: DataFrame, prefix: str) -> DataFrame:
    groups = labelled.groupBy("label").agg(
        F.min("member").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    joined = join_skewed(labelled, groups, "label", spread_by=["member"])
    extra_columns = [
        column for column in labelled.columns if column not in ("member", "label")
    ]
    return joined.select(
        col("member").alias("person_id"),
        f"{prefix}_id",
        f"{prefix}_size",
        *extra_columns,
    )
