"""Merge task-local groups into global connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from filmlake.operators.graph import connected_components
from filmlake.operators.joins import join_skewed
from filmlake.workspace import Scratch


def assign_component_ids(
    members: DataFrame, memberships: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``component_id`` to ``members``: the minimum ``first_id`` among members transitively sharing a group.

    ``members`` has one row per ``member``. ``memberships`` is a materialized table of distinct ``(member, group)``
    rows for linked members only, so the connected components iteration skips isolated members.
    """
    labels = connected_components(memberships)
    labelled_members = scratch.save(
        labels.join(members.select("member", "first_id"), "member")
    )
    min_ids = labelled_members.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_skewed(labelled_members, min_ids, "label", ["member"]).select(
        "member", "component_id"
    )
    return members.join(components, "member", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
