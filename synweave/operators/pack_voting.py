"""Synchronous label propagation on a large integer graph, without shuffling one row per vote.

Nodes are hash-partitioned, with the partition id in the ``pack`` column. Each partition stores its
nodes' outgoing edges and tracks which of its nodes every other partition reads. In each superstep,
it updates its nodes' labels and sends each reader one message: a row listing those nodes and their
labels.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.in_task import build_partition_layout, run_partition_superstep
from synweave.scratch import materialize

# Below this edge count, a superstep's task startup overhead outweighs the per-row savings.
MIN_PACKED_EDGES = 200_000

# Approximate maximum edges per partition, excluding those of its highest-degree nodes.
PACK_EDGES = 500_000

# Above this degree, a node's votes don't fit in one task, so the graph falls back to joins.
MAX_PACKED_DEGREE = 2_000_000

# Number of supersteps chained into a single query plan.
_STEPS_PER_JOB = 10

# Sums of larger weights could overflow, and NumPy orders NaN differently from Spark.
_IS_SUPPORTED_EDGE_SQL = (
    "u IS NOT NULL AND v IS NOT NULL AND (abs(weight) < 1e280) IS TRUE"
)

_LAYOUT_SCHEMA = (
    "pack INT, reader INT, u ARRAY<BIGINT>, v ARRAY<BIGINT>, weight ARRAY<DOUBLE>"
)
_MESSAGE_SCHEMA = "pack INT, node ARRAY<BIGINT>, cls ARRAY<BIGINT>"


def choose_partition_count(edges: DataFrame, labels: DataFrame) -> int | None:
    """Return the partition count for a graph, or None if it should use join-based voting."""
    dtypes = (
        edges.select("u", "v", "weight").dtypes + labels.select("node", "cls").dtypes
    )
    if [dtype for _, dtype in dtypes] != [
        "bigint",
        "bigint",
        "double",
        "bigint",
        "bigint",
    ]:
        return None
    source_stats = edges.groupBy("u").agg(
        F.expr("count(*) AS n"), F.expr(f"every({_IS_SUPPORTED_EDGE_SQL}) AS ok")
    )
    num_edges, max_degree, is_supported = source_stats.selectExpr(
        "sum(n)", "max(n)", "every(ok)"
    ).first()
    if (
        not is_supported
        or num_edges < MIN_PACKED_EDGES
        or max_degree > MAX_PACKED_DEGREE
    ):
        return None
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(num_edges / (parallelism * PACK_EDGES))


def vote_in_partitions(
    edges: DataFrame, labels: DataFrame, steps: int, num_partitions: int
) -> DataFrame:
    """Run the partitioned equivalent of ``voting.vote_simultaneously`` for one or more steps.

    ``num_partitions`` should come from ``choose_partition_count``.
    """

    def partition_id_sql(node_col: str) -> str:
        return f"int(pmod(xxhash64({node_col}), {num_partitions}))"

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_partitions, "pack")

    def run_superstep(messages: DataFrame, step: int) -> DataFrame:
        # Re-alias the columns to disambiguate this use of the layout from earlier supersteps.
        cogrouped = (
            layout.toDF(*layout.columns)
            .groupBy("pack")
            .cogroup(repartition(messages).groupBy("pack"))
        )
        step_flags = step > 0, step < steps
        return cogrouped.applyInArrow(
            lambda local, incoming: run_partition_superstep(
                local, incoming, *step_flags
            ),
            _MESSAGE_SCHEMA,
        )

    edges = edges.selectExpr(
        f"{partition_id_sql('u')} AS pack",
        f"{partition_id_sql('v')} AS home",
        "u",
        "v",
        "weight",
    )
    layout = (
        repartition(edges)
        .groupBy("pack")
        .applyInArrow(build_partition_layout, _LAYOUT_SCHEMA)
    )
    layout = repartition(layout).sortWithinPartitions("pack").persist()
    try:
        # The planner only uses a cache's partitioning once the cache is populated.
        layout.write.format("noop").mode("append").save()
        # Only the labels of edge targets are read, and their number is bounded by the edge count.
        labels = labels.join(
            edges.selectExpr("v AS node").distinct(), "node", "left_semi"
        )
        message_exprs = (
            f"{partition_id_sql('node')} AS pack",
            "array(node) AS node",
            "array(cls) AS cls",
        )
        messages = labels.selectExpr(*message_exprs)
        for step in range(steps + 1):
            messages = run_superstep(messages, step)
            if 0 < step < steps and step % _STEPS_PER_JOB == 0:
                messages = materialize(messages)
        return materialize(messages.selectExpr("inline(arrays_zip(node, cls))"))
    finally:
        layout.unpersist()
