"""Connected components of one large graph, or of many graphs at once.

The graph is contracted until no edges remain: each node merges into the neighbour with the lowest
hash rank. This roughly halves even a chain, so the number of contractions is logarithmic in the
graph size rather than proportional to its diameter. Before each shuffle, every batch of edges is
reduced to star graphs, similar to a map-side combine.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.edges import to_bidirectional_edges, with_sorted_endpoints
from synweave.operators.in_task import contract_to_stars
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.scratch import materialize

# Target edges per partition. The graph shrinks quickly, and smaller partitions cost more to
# schedule than to compute.
PARTITION_LINKS = 5000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another by an edge ``(a, b)``.

    The root is an arbitrary node of the component. If ``edges`` has a ``graph`` column, each of its
    values identifies a separate graph, and the result includes that column.
    """
    graph_cols = _graph_column(edges)
    stars = _contract_local_components(edges.select(*graph_cols, "a", "b"), level=0)
    levels = []
    while partitions := math.ceil(stars.count() / PARTITION_LINKS):
        levels.append(
            materialize(_find_parents(stars, len(levels)).coalesce(partitions))
        )
        stars = _contract_local_components(
            _contract(stars, levels[-1]).coalesce(partitions), len(levels)
        )

    roots = (levels.pop() if levels else stars).toDF(*graph_cols, "node", "root")
    for parents in reversed(levels):
        parent_roots = roots.withColumnRenamed("node", "parent")
        joined = hub_join(parents, parent_roots, [*graph_cols, "parent"], "left")
        roots = joined.select(
            *graph_cols, "node", F.coalesce("root", "parent").alias("root")
        )
    return roots


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node connected to ``node``, and the component's ``size``.

    An isolated node forms its own component. A ``graph`` column must be in both inputs or neither.
    """
    graph_cols = _graph_column(edges)
    with_roots = nodes.join(find_component_roots(edges), [*graph_cols, "node"], "left")
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    labelled = with_group_aggregates(
        with_roots, [*graph_cols, "root"], component=F.min("node"), size=F.count("*")
    )
    return labelled.drop("root")


def _graph_column(edges: DataFrame) -> list[str]:
    return [name for name in ("graph",) if name in edges.columns]


def _rank(node_col: str, level: int) -> Column:
    return F.xxhash64(node_col, F.lit(level))


def _contract_local_components(edges: DataFrame, level: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(contract_to_stars, batches)

    if graph_cols := _graph_column(edges):
        # Co-locate each small graph in one batch; adaptive query execution splits large ones.
        edges = edges.hint("rebalance", *graph_cols).sortWithinPartitions(*graph_cols)
    ranked = edges.withColumns(
        {f"{endpoint}_rank": _rank(endpoint, level) for endpoint in "ab"}
    )
    return materialize(ranked.mapInArrow(contract_batches, edges.schema.toNullable()))


def _find_parents(edges: DataFrame, level: int) -> DataFrame:
    """Return each node's parent: the lowest-ranked node among itself and its neighbours."""
    graph_cols = _graph_column(edges)
    neighbours = to_bidirectional_edges(edges, ("node", "other")).groupBy(
        "node", *graph_cols
    )
    min_neighbours = neighbours.agg(
        F.min_by("other", _rank("other", level)).alias("other")
    )
    has_lower_rank = _rank("other", level) < _rank("node", level)
    parent = F.when(has_lower_rank, F.col("other")).otherwise(F.col("node"))
    return min_neighbours.select(*graph_cols, "node", parent.alias("parent"))


def _contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    graph_cols = _graph_column(edges)
    for endpoint, parent_col in (("a", "src"), ("b", "dst")):
        endpoint_parents = parents.withColumnsRenamed(
            {"node": endpoint, "parent": parent_col}
        )
        edges = hub_join(edges, endpoint_parents, [*graph_cols, endpoint])
    remaining = with_sorted_endpoints(edges.filter(F.col("src") != F.col("dst")))
    return remaining.select(*graph_cols, "a", "b").distinct()
