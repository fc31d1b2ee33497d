"""Graphs represented as distinct `(group, node)` memberships, where members of the same group are neighbours.

Groups are never expanded into pairwise edges, so the cost of a group is linear in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators.components import connected_components
from threatlake.operators.skew import salted_join


def shared(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of multi-member groups, adding the group's `size` and its smallest node as `leader`."""
    group_stats = memberships.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    return salted_join(memberships, group_stats.where("size > 1"), "group", size="size")


def find_components(shared_memberships: DataFrame) -> DataFrame:
    """Return `(node, component)` for the output of `shared`, using one edge from each member to its group's leader."""
    edges = (
        shared_memberships.where("node != leader")
        .selectExpr("node AS a", "leader AS b")
        .distinct()
    )
    return connected_components(edges)
