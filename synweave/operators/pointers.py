"""Pointer jumping: resolving chains of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.joins import hub_join
from synweave.scratch import materialize, release


def propagate_root_values(forest: DataFrame) -> DataFrame:
    """Return ``(key, value)`` for each ``(key, parent, value)`` row, using its root's value.

    A root is a row whose parent is null or missing from the input. The input must be acyclic. Each
    join points every row at its grandparent, halving the length of all chains.
    """
    nodes = materialize(forest.select("key", "parent", "value"))
    has_parent = F.col("parent").isNotNull()
    while not nodes.filter(has_parent).isEmpty():
        parents = nodes.select(
            F.col("key").alias("parent"), F.struct("parent", "value").alias("up")
        )
        updated = hub_join(
            nodes.filter(has_parent), parents, ["parent"], "left"
        ).selectExpr("key", "up.parent", "IF(up IS NULL, value, up.value) AS value")
        previous = nodes
        nodes = materialize(nodes.filter(~has_parent).union(updated).hint("rebalance"))
        release(previous)
    return nodes.drop("parent")
