"""Group near duplicates from hash buckets without enumerating the pairs in each bucket.

Exact duplicates are first collapsed into one *node*. Nodes are grouped by *leader*, the smallest
node in their largest bucket, so that near duplicates of an item land in the same group. Large
groups are split into blocks. Two blocks form a *tile* if any of their nodes share a bucket, and
only those nodes are sent to it. Each candidate pair therefore belongs to exactly one tile, however
many buckets it shares, and a task verifies each tile as a matrix of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synweave.operators.components import find_component_roots
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.scratch import materialize

# Larger groups are split into blocks of about this many nodes.
BLOCK_NODES = 1024


def canonical_node_id(id_column: str) -> Column:
    """Aggregate a ``digest`` group to its node id: the minimum id, or a hash if all are null."""
    return F.coalesce(F.min(id_column), F.col("digest.high")).alias("node")


def filter_shared_buckets(bucketed: DataFrame) -> DataFrame:
    """Keep the ``(bucket, node, ...)`` rows of multi-node buckets and add each node's leader."""
    sizes = bucketed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    shared = hub_join(
        bucketed, materialize(sizes.filter(F.col("size") > 1)), ["bucket"]
    )
    leader = F.min_by("first", F.struct(-F.col("size"), "first")).over(
        Window.partitionBy("node")
    )
    return materialize(shared.withColumn("leader", leader).drop("size", "first"))


def assign_candidate_tiles(members: DataFrame) -> DataFrame:
    """Return ``(node, tile, side)`` assignments that co-locate nodes sharing a bucket.

    ``members`` has the columns from ``filter_shared_buckets``, plus ``weight`` (the node's
    contribution to block size) and ``settled``. Nodes flagged ``settled`` that have the same leader
    are not compared with each other.
    """
    members = members.withColumn("group", F.struct("leader", "settled"))
    bucket_groups = members.select("bucket", F.col("group").alias("other")).distinct()
    candidates = (
        hub_join(members, bucket_groups, ["bucket"])
        .filter(~F.col("settled") | (F.col("group") != F.col("other")))
        .select("node", "group", "other")
        .distinct()
    )
    nodes = members.select("node", "group", "weight").distinct()
    sizes = nodes.groupBy("group").agg(
        F.ceil(F.sum("weight") / BLOCK_NODES).alias("blocks")
    )
    large_groups = materialize(sizes.filter(F.col("blocks") > 1))
    for key in ("group", "other"):
        candidates = hub_join(
            candidates, large_groups.toDF(key, f"{key}_blocks"), [key], "left"
        )

    paired = candidates.fillna(1, ["group_blocks", "other_blocks"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("part")
    )
    block = F.struct(
        "group", F.pmod(F.xxhash64("node"), F.col("group_blocks")).alias("part")
    )
    other = F.struct(F.col("other").alias("group"), "part")
    return paired.select(
        "node",
        F.array(F.least(block, other), F.greatest(block, other))
        .cast("string")
        .alias("tile"),
        F.when(block < other, -1).when(block > other, 1).otherwise(0).alias("side"),
    )


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. A self-paired block appears on both sides."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def find_spanning_partners(tile: pa.Table, linked: np.ndarray) -> pa.ListArray:
    """Return partner nodes for each tile row that preserve the connectivity of ``linked``.

    ``linked`` is the left-by-right adjacency matrix. There are fewer partners in total than rows.
    """
    left, right = split_tile_sides(tile)
    roots = tile["node"].to_numpy()[right]
    partners = [roots[:0]] * len(tile)
    for row in np.flatnonzero(linked.any(axis=1)):
        partners[left[row]] = linked_roots = np.unique(roots[linked[row]])
        if len(linked_roots) > 1:
            roots[np.isin(roots, linked_roots)] = linked_roots[0]
    return pa.array(partners, pa.list_(pa.int64()))


def explode_partner_links(verified: DataFrame) -> DataFrame:
    return verified.select(F.col("node").alias("a"), F.explode("partners").alias("b"))


def with_component_aggregates(
    df: DataFrame, links: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each ``node``'s connected component, given ``(a, b)`` links."""
    with_roots = hub_join(df, find_component_roots(links), ["node"], "left")
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    return with_group_aggregates(with_roots, ["root"], **aggregates).drop("root")
