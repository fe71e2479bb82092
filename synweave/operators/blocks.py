"""Partition a graph of any size into overlapping blocks that each fit in one task.

A node's *anchor* is the earliest position in the update order among itself and its targets, and
blocks are range-partitioned by anchor. As a result, tightly connected nodes share a block, and a
chain of dependent nodes passes through each block only once. A block holds all outgoing edges of
its nodes. If the edges specify a ``centre`` for their source, its position is used as the anchor,
which co-locates larger groups.

Each block also holds replicas of the nodes it depends on most, added one hop at a time. Otherwise,
two nodes that adopt each other's label across a block boundary would swap labels on every exchange.
Replication has a fixed budget: the blocks can be at most five times as large as the graph.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synweave.functions.scores import sum_or_zero
from synweave.operators.joins import hub_join, union_by_name
from synweave.operators.numbering import row_index_in_partition
from synweave.scratch import materialize

# Within these block size limits, a graph gets one block per shuffle partition.
MIN_BLOCK_EDGES = 15_000
MAX_BLOCK_EDGES = 200_000

# Number of replication hops. Each hop may add up to twice as many edges as the block owns.
RINGS = 2

# A replica adds its targets to the block's frontier, where any update forces the block to rerun.
# Its out-degree is therefore capped at twice the block's edge count towards it, plus this allowance.
STRAY_EDGES = 100

# Block id for nodes with more edges than a block can hold. They are never sent to a single task.
HUB_BLOCK = -1


@dataclass(frozen=True)
class Blocks:
    """A graph partitioned into overlapping blocks.

    Attributes:
        members: ``(block, node, home, targets, weights)`` for each block's owned and replicated
            nodes, partitioned by ``block`` modulo ``partitions``.
        nodes: ``(node, home, readers)``. ``home`` is the owning block, or null if the node has no
            targets. ``readers`` are the blocks that have it on their frontier, only as a target.
        hub_edges: The outgoing edges of the nodes in ``HUB_BLOCK``, if there are any.
    """

    members: DataFrame
    nodes: DataFrame
    hub_edges: DataFrame | None
    partitions: int


@contextmanager
def cut_into_blocks(
    nodes: DataFrame, edges: DataFrame, order: Callable[[str], Column]
) -> Iterator[Blocks]:
    """Partition a materialized graph by ``order``. ``nodes`` may include duplicate or isolated nodes."""
    degrees = edges.groupBy("u").count()
    edge_count, max_degree = degrees.agg(sum_or_zero("count"), F.max("count")).first()
    partitions, block_size = _plan_partitions(edge_count, edges.sparkSession)

    hub_edges, node_roles = None, [nodes]
    if edge_count and max_degree > block_size:
        hubs = materialize(degrees.filter(F.col("count") > block_size).select("u"))
        hub_edges = materialize(hub_join(edges, hubs, ["u"], "left_semi"))
        edges = hub_join(edges, hubs, ["u"], "left_anti")
        node_roles.append(hubs.selectExpr("u AS node", f"{HUB_BLOCK} AS home"))
        node_roles.append(hub_edges.selectExpr("v AS node", f"{HUB_BLOCK} AS reader"))

    adjacency = materialize(_build_ordered_adjacency(edges, order, partitions))
    members = adjacency.withColumn("block", F.col("home")).repartitionById(
        partitions, "block"
    )
    for _ in range(RINGS if edge_count > block_size else 0):
        members = _expand_block_frontier(members, adjacency, budget=2 * block_size)
    members = (
        members.repartitionById(partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )

    mentions = _count_node_mentions(members).filter("home IS NULL OR home = block")
    node_roles.append(
        mentions.selectExpr("node", "home", "IF(home IS NULL, block, NULL) AS reader")
    )
    role_aggs = F.max("home").alias("home"), F.collect_set("reader").alias("readers")
    try:
        # The planner only uses a cache's partitioning once the cache is populated.
        members.write.format("noop").mode("append").save()
        # Materialize the nodes because each exchange reads them twice, or five times with hubs.
        nodes = materialize(union_by_name(node_roles).groupBy("node").agg(*role_aggs))
        yield Blocks(members, nodes, hub_edges, partitions)
    finally:
        members.unpersist()


def _plan_partitions(edge_count: int, spark: SparkSession) -> tuple[int, int]:
    """Return the partition count and the approximate number of edges each block owns."""
    if edge_count <= min(MAX_BLOCK_EDGES, (1 + 2 * RINGS) * MIN_BLOCK_EDGES):
        # The graph fits in the smallest block plus its replicas, so splitting would only duplicate it.
        return 1, edge_count
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(shuffle_partitions, math.ceil(edge_count / MIN_BLOCK_EDGES))
    return partitions, min(
        MAX_BLOCK_EDGES, max(MIN_BLOCK_EDGES, edge_count // partitions)
    )


def _build_ordered_adjacency(
    edges: DataFrame, order: Callable[[str], Column], partitions: int
) -> DataFrame:
    """Return ``(node, home, degree, targets, weights)`` for each source node."""
    anchor = F.least(order("u"), F.min(order("v")).over(Window.partitionBy("u")))
    if "centre" in edges.columns:
        anchor = F.when(F.col("centre").isNull(), anchor).otherwise(order("centre"))
    partitioned = edges.withColumn("anchor", anchor).repartitionByRange(
        partitions, "anchor", "u"
    )
    chunk_index = F.floor(row_index_in_partition() / MAX_BLOCK_EDGES)
    return (
        partitioned.sortWithinPartitions("anchor", "u")
        .withColumn(
            "block", (chunk_index * partitions + F.spark_partition_id()).cast("int")
        )
        .groupBy("anchor", F.col("u").alias("node"))
        .agg(
            F.min("block").alias("home"),
            F.count("*").alias("degree"),
            F.collect_list("v").alias("targets"),
            F.collect_list("weight").alias("weights"),
        )
        .drop("anchor")
    )


def _count_node_mentions(members: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each node per block. ``home`` is null for frontier nodes."""
    endpoints = members.selectExpr("*", "explode(array_append(targets, node)) AS end")
    return endpoints.groupBy("block", F.col("end").alias("node")).agg(
        F.expr("max(IF(end = node, home, NULL)) AS home"),
        F.expr("count(*) AS mentions"),
    )


def _expand_block_frontier(
    members: DataFrame, adjacency: DataFrame, budget: int
) -> DataFrame:
    """Replicate each block's frontier nodes with the most mentions per edge, up to ``budget`` edges."""
    priority_window = Window.partitionBy("block").orderBy(
        F.expr("-mentions / degree"), "node"
    )
    cost = F.when(F.col("home").isNull(), F.col("degree"))
    running_cost = F.sum(cost).over(
        priority_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = hub_join(
        _count_node_mentions(members), adjacency.select("node", "degree"), ["node"]
    )
    candidates = candidates.filter(
        f"home IS NOT NULL OR degree <= 2 * mentions + {STRAY_EDGES}"
    )
    selected = candidates.withColumn("spent", running_cost).filter(
        f"home IS NOT NULL OR spent <= {budget}"
    )
    return hub_join(
        selected.select("block", "node"), adjacency.drop("degree"), ["node"]
    )
