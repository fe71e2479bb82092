"""Voting on the small connected components (*islands*) of a large graph, which need no blocks.

Nodes are hash-partitioned, with the partition ID in the ``pack`` column. A partition stores its
nodes' outgoing edges, plus a *stub* for each incoming edge: the reversed edge with zero copies. For
a fixed number of supersteps, partitions exchange the minimum ID known to each node, in one list per
reader partition. The edges and stubs of all nodes with the same minimum ID, their *centre*, are
then shuffled to one task.

This search only colocates nodes. Each task determines which of its connected components are
complete and runs all passes on those. It returns the edges of the remaining components, whose
centres are later used to keep neighbours in the same block.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.edges import link_degrees
from synweave.operators.in_task import (
    route_edges_by_source,
    route_edges_by_centre,
    build_link_layout,
    send_min_node_ids,
    vote_on_complete_components,
)
from synweave.operators.joins import union_by_name
from synweave.scratch import materialize

# Below this edge count, the search's task startup overhead exceeds the cost of voting in blocks.
MIN_SEARCHED_EDGES = 500_000

# A component is found if all its nodes are within this many hops of its minimum node.
SEARCH_STEPS = 12

# Approximate maximum edges per partition, not counting those of its highest-degree nodes.
PACK_EDGES = 500_000

# Maximum edges routed to one centre. Nodes with a higher degree are excluded from routing.
MAX_ISLAND_EDGES = 200_000

_EDGES_SCHEMA = "pack INT, u ARRAY<BIGINT>, v ARRAY<BIGINT>, weight ARRAY<DOUBLE>, copies ARRAY<BIGINT>"
_LINK_FIELDS = (
    "hears ARRAY<INT>, tells ARRAY<INT>, readers ARRAY<INT>, starts ARRAY<INT>"
)
_LAYOUT_SCHEMA = f"{_EDGES_SCHEMA}, nodes ARRAY<BIGINT>, {_LINK_FIELDS}"
_MIN_NODE_MESSAGE_SCHEMA = "pack INT, sender INT, lowest ARRAY<BIGINT>"
_ROUTED_EDGES_SCHEMA = f"{_EDGES_SCHEMA}, centre ARRAY<BIGINT>"
_REMAINING_EDGE_FIELDS = (
    "u BIGINT, v BIGINT, weight DOUBLE, copies BIGINT, centre BIGINT"
)
_VOTE_RESULT_SCHEMA = (
    f"node BIGINT, cls BIGINT, last_change INT, {_REMAINING_EDGE_FIELDS}"
)


def vote_on_small_components(
    edges: DataFrame, passes: int, order: Callable[[Column], Column], weighting: str
) -> tuple[DataFrame | None, DataFrame]:
    """Label the small components of materialized ``edges``, as in ``turn_voting.vote_sequentially``.

    Returns the labels and the remaining edges, which have no nodes in common. The remaining edges
    include the ``centre`` of their source, if one was found. If the graph is too small for the
    search, returns None and the edges unchanged.
    """
    num_edges = edges.count()
    if num_edges < MIN_SEARCHED_EDGES:
        return None, edges
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(num_edges / (parallelism * PACK_EDGES))

    copies_expr = "bigint(copies)" if "copies" in edges.columns else "1L"
    edges = edges.selectExpr(
        "bigint(u) AS u",
        "bigint(v) AS v",
        "double(weight) AS weight",
        f"{copies_expr} AS copies",
    )
    degrees = link_degrees(edges.selectExpr("u AS a", "v AS b"))
    hubs = [
        hub.node for hub in degrees.filter(F.col("degree") > MAX_ISLAND_EDGES).collect()
    ]

    layout = _build_layout(edges, hubs, num_partitions).persist()
    try:
        # Populate the cache first; the planner only uses its partitioning once it is materialized.
        layout.write.format("noop").mode("append").save()
        turn_columns = {
            f"{endpoint}_turn": F.transform(endpoint, lambda node: order(node))
            for endpoint in "uv"
        }
        colocated = (
            _colocate_components(layout, num_partitions)
            .withColumns(turn_columns)
            .groupBy("pack")
        )
        vote_results = materialize(
            colocated.applyInArrow(
                lambda messages: vote_on_complete_components(
                    messages, passes, weighting
                ),
                _VOTE_RESULT_SCHEMA,
            )
        )
    finally:
        layout.unpersist()
    labels = vote_results.filter("node IS NOT NULL").select(
        "node", "cls", "last_change"
    )
    remaining_edges = vote_results.filter("node IS NULL").select(
        *edges.columns, "centre"
    )
    return labels, union_by_name([remaining_edges, edges.filter(F.col("u").isin(hubs))])


def _build_layout(edges: DataFrame, hubs: list[int], num_partitions: int) -> DataFrame:
    """Run ``build_link_layout`` per ``pack`` and place each result in the partition with that ID."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route_edges_by_source(batch, hubs, num_partitions).to_batches()

    grouped_messages = (
        edges.mapInArrow(route_batches, _EDGES_SCHEMA)
        .repartitionById(num_partitions, "pack")
        .groupBy("pack")
    )
    layout = grouped_messages.applyInArrow(
        lambda messages: build_link_layout(messages, hubs, num_partitions),
        _LAYOUT_SCHEMA,
    )
    return layout.repartitionById(num_partitions, "pack").sortWithinPartitions("pack")


def _colocate_components(layout: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle all edges and stubs as messages, so most small components each land in one partition."""
    max_edges = math.ceil(MAX_ISLAND_EDGES / num_partitions)

    def run_superstep(
        layout_df: DataFrame, messages: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Re-alias the columns to disambiguate this use of the layout from earlier supersteps.
        cogrouped = (
            layout_df.toDF(*layout_df.columns)
            .groupBy("pack")
            .cogroup(messages.groupBy("pack"))
        )
        return cogrouped.applyInArrow(func, schema).repartitionById(
            num_partitions, "pack"
        )

    links = layout.drop("u", "v", "weight", "copies")
    messages = links.groupBy("pack").applyInArrow(
        lambda partition: send_min_node_ids(partition, None), _MIN_NODE_MESSAGE_SCHEMA
    )
    messages = messages.repartitionById(num_partitions, "pack")
    for _ in range(SEARCH_STEPS - 1):
        messages = run_superstep(
            links, messages, send_min_node_ids, _MIN_NODE_MESSAGE_SCHEMA
        )
    return run_superstep(
        layout,
        messages,
        lambda partition, heard: route_edges_by_centre(
            partition, heard, num_partitions, max_edges
        ),
        _ROUTED_EDGES_SCHEMA,
    )
