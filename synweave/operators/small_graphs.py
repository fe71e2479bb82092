"""Run a sequential algorithm on many independent graphs of bounded size.

Graphs are identified by the ``graph`` column. Those that fit in one task are batched and passed to
a function from ``in_task``; larger graphs are returned to the caller for distributed processing.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from synweave.functions.scores import sum_or_zero
from synweave.operators.joins import hub_join
from synweave.scratch import materialize

# Small graphs are batched to about this many rows per UDF call, to amortize the call overhead.
ROWS_PER_PARTITION = 20_000
SMALL_GRAPH_ROWS = ROWS_PER_PARTITION // 2


def solve_small_graphs(
    edges: DataFrame, solver: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``solver`` to batches of whole graphs with at most ``SMALL_GRAPH_ROWS`` rows per graph.

    Returns the output of ``solver`` and the materialized rows of all larger graphs (None if there
    are none). ``edges`` is read several times and should be materialized.
    """
    small_edges, large_edges, num_small_rows = split_by_size(edges)
    num_partitions = max(1, math.ceil(num_small_rows / ROWS_PER_PARTITION))
    partitioned = small_edges.withColumn(
        "pack", F.pmod(F.xxhash64("graph"), F.lit(num_partitions))
    )
    return partitioned.groupBy("pack").applyInArrow(solver, schema), large_edges


def split_by_size(edges: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Split ``edges`` by graph size.

    Returns the rows of small graphs, the materialized rows of larger graphs (None if there are
    none), and the number of small-graph rows.
    """
    graph_sizes = edges.groupBy("graph").count()
    is_small = F.col("count") <= SMALL_GRAPH_ROWS
    num_small_rows, num_large_graphs = graph_sizes.agg(
        sum_or_zero(F.when(is_small, F.col("count"))), F.count_if(~is_small)
    ).first()

    small_edges, large_edges = edges, None
    if num_large_graphs and not num_small_rows:
        small_edges, large_edges = edges.limit(0), edges
    elif num_large_graphs:
        large_graph_ids = materialize(graph_sizes.filter(~is_small).select("graph"))
        small_edges = hub_join(edges, large_graph_ids, ["graph"], "left_anti")
        large_edges = materialize(
            hub_join(edges, large_graph_ids, ["graph"], "left_semi")
        )
    return small_edges, large_edges, num_small_rows
