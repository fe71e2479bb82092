"""Compute shortest distances in sparse, high-diameter graphs with a logarithmic number of joins.

Each round contracts an independent set of nodes by joining each node's incoming paths with its
outgoing paths. This preserves all other distances and shortens a chain by a third. Once each graph
fits in one task, it is searched locally and the contracted nodes are restored in reverse order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators import small_graphs
from synweave.operators.in_task import compute_partition_distances
from synweave.operators.joins import hub_join
from synweave.scratch import materialize, release

# Nodes with a higher total degree are not contracted, which bounds the number of shortcuts added.
MAX_BYPASSED_ENDS = 128

# A graph is too dense if contraction grows its path count by more than a factor of MAX_GROWTH, or
# if a round affects a smaller fraction of its paths than MIN_PROGRESS.
MAX_GROWTH = 1.5
MIN_PROGRESS = 0.02


def compute_sparse_graph_distances(paths: DataFrame) -> DataFrame | None:
    """Return ``(node, distance)`` for nodes that reach a null ``v`` via ``(graph, u, v, length)``.

    Lengths must be positive integers. Returns None if the graphs are too dense to contract. Such
    graphs are wide relative to their depth, so breadth-first search suits them.
    """
    paths = materialize(_keep_shortest_paths(paths))
    initial_count, max_graph_size = _count_paths(paths)
    path_count, contraction_levels = initial_count, []
    while max_graph_size > small_graphs.SMALL_GRAPH_ROWS:
        independent_set = materialize(
            _select_independent_set(paths, seed=len(contraction_levels))
        )
        outgoing = materialize(
            hub_join(paths, independent_set.toDF("u"), ["u"], "left_semi")
        )
        if (
            path_count > MAX_GROWTH * initial_count
            or outgoing.count() < MIN_PROGRESS * path_count
        ):
            return None
        contraction_levels.append(outgoing)
        previous_paths = paths
        paths = materialize(_contract_nodes(paths, independent_set, outgoing))
        release(previous_paths)
        path_count, max_graph_size = _count_paths(paths)

    schema = "node BIGINT, distance BIGINT"
    distances = materialize(
        small_graphs.solve_small_graphs(paths, compute_partition_distances, schema)[0]
    )
    for outgoing in reversed(contraction_levels):
        candidates = hub_join(outgoing, distances.toDF("v", "rest"), ["v"], "left")
        min_distance = F.expr("min(length + IF(v IS NULL, 0, rest)) AS distance")
        restored = (
            candidates.groupBy(F.col("u").alias("node")).agg(min_distance).dropna()
        )
        distances = materialize(distances.union(restored))
    return distances


def _count_paths(paths: DataFrame) -> tuple[int, int]:
    """Return the total path count and the path count of the largest graph."""
    total, max_graph_size = (
        paths.groupBy("graph").count().agg(F.sum("count"), F.max("count")).first()
    )
    return total or 0, max_graph_size or 0


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    pairs = paths.filter("NOT u <=> v").groupBy("graph", "u", "v")
    return pairs.agg(F.min("length").cast("bigint").alias("length"))


def _select_independent_set(paths: DataFrame, seed: int) -> DataFrame:
    """Select the low-degree nodes whose hash is lower than that of every neighbour."""
    endpoints = paths.selectExpr("stack(2, u, v, v, u) AS (node, other)").dropna(
        subset=["node"]
    )
    has_lower_hash = (
        f"other IS NULL OR xxhash64(node, {seed}) < xxhash64(other, {seed})"
    )
    is_eligible = F.expr(
        f"bool_and({has_lower_hash}) AND count(*) <= {MAX_BYPASSED_ENDS} AS is_free"
    )
    return endpoints.groupBy("node").agg(is_eligible).filter("is_free").select("node")


def _contract_nodes(
    paths: DataFrame, nodes: DataFrame, outgoing: DataFrame
) -> DataFrame:
    two_hop_paths = hub_join(
        paths, outgoing.selectExpr("u AS v", "v AS far", "length AS more"), ["v"]
    )
    for endpoint in "uv":
        paths = hub_join(paths, nodes.toDF(endpoint), [endpoint], "left_anti")
    shortcuts = two_hop_paths.selectExpr(
        "graph", "u", "far AS v", "length + more AS length"
    )
    return _keep_shortest_paths(paths.unionByName(shortcuts))
