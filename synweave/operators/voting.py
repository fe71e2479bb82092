"""Synchronous label propagation: in each step every node adopts its targets' top-weighted class.

An edge ``u -> v`` casts its weight as a vote for the class of ``v``. The class with the highest
total wins; ties go to the smallest class, nulls first. If no total is above -1 the node gets the
null class, which propagates like any other. A node without a labelled target loses its label.

Functions with a ``by`` argument process one independent graph per value of those columns.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import WINNING_TOTAL, round_score
from synweave.operators.joins import hub_join, union_by_name
from synweave.operators.pack_voting import choose_partition_count, vote_in_partitions
from synweave.operators.weighting import reweight
from synweave.scratch import materialize, release, materialize_result
from synweave.settings import check_steps

log = logging.getLogger(__name__)

# A partition with fewer edges than this costs more to schedule than to compute.
MIN_PARTITION_EDGES = 10_000

# With more edges than this, a partition's vote aggregation exceeds task memory and spills.
MAX_PARTITION_EDGES = 500_000

# Finding a workset takes three extra jobs per step. That is worthwhile on graphs with at least this
# many edges, once at most this fraction of the labels changes. The result is the same either way.
MIN_WORKSET_EDGES = 5_000_000
WORKSET_SHARE = 0.1

# That fraction is estimated from a sample of nodes covering roughly this many edges.
EDGE_SAMPLE_SIZE = 200_000

# On smaller graphs, this many steps are chained into a single query plan.
STEPS_PER_JOB = 5


def init_singleton_labels(nodes: DataFrame, node: str = "node") -> DataFrame:
    """Assign each distinct value of the ``node`` column to its own class."""
    return (
        nodes.select(F.col(node).alias("node"))
        .distinct()
        .withColumn("cls", F.col("node"))
    )


def cast_votes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, cls, weight)`` for each edge from ``node`` to a labelled target."""
    votes = hub_join(edges, labels.withColumnRenamed("node", "v"), ["v"])
    return votes.select(F.col("u").alias("node"), "cls", "weight")


def tally(votes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the number of ``votes`` and their ``total`` weight per node and class."""
    aggs = F.expr("count(*) AS votes"), F.expr("sum(weight) AS total")
    return votes.groupBy("node", *by, "cls").agg(*aggs)


def elect(votes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, cls)`` with the winning class for each node.

    Classes with equal totals are first reduced to the smallest, leaving no ties for ``max_by``.
    Unlike a min over structs, both aggregations have fixed-width buffers and so need no sort.
    """
    total, min_class, winner = _election_columns()
    totals = votes.groupBy("node", *by, "cls").agg(total)
    return (
        totals.groupBy("node", *by, "total")
        .agg(min_class)
        .groupBy("node", *by)
        .agg(winner)
    )


@cache
def _election_columns() -> tuple[Column, Column, Column]:
    return (
        round_score(F.sum("weight")).alias("total"),
        F.expr("IF(bool_or(cls IS NULL), NULL, min(cls)) AS cls"),
        F.expr(f"IF(max(total) > {WINNING_TOTAL}D, max_by(cls, total), NULL) AS cls"),
    )


def voting_history(
    edges: DataFrame,
    labels: DataFrame,
    steps: int,
    by: Sequence[str] = (),
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Return the labels after 0, 1, ... ``steps`` steps.

    ``edges`` is read twice, regardless of ``steps``. ``materialize_fn`` stores each step's labels.
    """
    check_steps(steps)
    if not steps:
        return [labels]
    with _PlacedGraph(edges, by) as graph:
        return graph.history(labels, steps, materialize_fn)


@materialize_result
def vote_simultaneously(
    edges: DataFrame, labels: DataFrame, steps: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the labels after ``steps`` steps. Large integer graphs shuffle them as arrays."""
    check_steps(steps)
    if not steps:
        return labels
    if not by and (num_partitions := choose_partition_count(edges, labels)):
        return vote_in_partitions(edges, labels, steps, num_partitions)
    with _PlacedGraph(edges, by) as graph:
        if graph.is_large:
            return graph.history(labels, steps, materialize)[-1]
        for steps_left in reversed(range(steps)):
            labels = graph.step(labels)
            if steps_left % STEPS_PER_JOB == 0:
                labels = materialize(labels)
        return labels


def vote_in_halves(edges: DataFrame, passes: int, weighting: str = "TOP") -> DataFrame:
    """Return ``(node, cls, last_change)`` for each edge endpoint after at most ``passes`` passes.

    In each pass, half of the nodes vote first, and the other half then sees their updates. The
    split changes on every pass, so two nodes cannot keep swapping labels. This approximates
    ``turn_voting.vote_sequentially`` and otherwise follows the same rules, but takes two steps
    per pass regardless of graph size.
    """
    check_steps(passes)
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node"))
    labels = materialize(
        init_singleton_labels(nodes).withColumn("last_change", F.lit(0))
    )
    with _PlacedGraph(reweight(edges, weighting), by=()) as graph:
        for pass_no in range(1, passes + 1):
            for is_active in (in_first_half(pass_no), ~in_first_half(pass_no)):
                new_labels = graph.step(labels.select("node", "cls")).filter(is_active)
                joined = labels.filter(is_active).join(
                    new_labels.toDF("node", "new"), "node", "left"
                )
                last_change = f"IF(new <=> cls, last_change, {pass_no})"
                updated = joined.selectExpr("node", "new", last_change)
                previous, labels = labels, materialize(
                    labels.filter(~is_active).union(updated)
                )
                release(previous)
            if labels.filter(F.col("last_change") == pass_no).isEmpty():
                break
    return labels


def in_first_half(pass_no: int) -> Column:
    """Return whether ``node`` votes in the first half of the given ``vote_in_halves`` pass."""
    return F.xxhash64("node", F.lit(pass_no)) < 0


class _PlacedGraph:
    """Edges partitioned and sorted by target once, so that a step shuffles only labels and votes.

    A hub is a node with more edges in one direction than an average partition holds, so there
    are at most two hubs per partition. To avoid skew, a hub's edges are salted (``lane``), its
    label is replicated for each salt value, and its votes are summed before the shuffle.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str]):
        self._by, self._key = list(by), ["node", *by]
        self._size, self._partitions, self._hubs = _plan_partitions(edges)
        self.is_large = self._size >= MIN_WORKSET_EDGES
        if not self._hubs:
            edges = edges.repartition(self._partitions, *by, "v")
        pairs = edges.groupBy(*by, F.col("u").alias("node"), "v")
        self._by_target = self._place(
            pairs.agg(F.sum("weight").alias("weight")), "v", "node"
        )
        self._by_source = None

    def __enter__(self) -> "_PlacedGraph":
        return self

    def __exit__(self, *_) -> None:
        if self._by_source is not None:
            self._by_source.unpersist()
        self._by_target.unpersist()

    def history(
        self,
        labels: DataFrame,
        steps: int,
        materialize_fn: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        """Return the labels after each step, recomputing only a workset once few labels change.

        A node whose targets have the same labels as two steps ago gets the same result as then.
        Comparing two steps back also skips nodes that oscillate between two labels.
        """
        history, changed = [labels], None
        for step in range(1, steps + 1):
            if self.is_large and step > 3 and self._few_move(history[-1], history[-3]):
                if changed is None:
                    changed = self._differing(history[-1], history[-3])
                new_labels, changed = self._workset_step(
                    history[-1], history[-2], changed
                )
            else:
                new_labels, changed = self.step(history[-1]), None
            history.append(materialize_fn(new_labels))
        return history

    def step(self, labels: DataFrame) -> DataFrame:
        votes = self._meet(
            self._by_target, labels.withColumnRenamed("node", "v"), "v", "inner"
        )
        if not self._hubs:
            # The only shuffle: it leaves the new labels co-partitioned with their incoming edges.
            votes = votes.repartition(self._partitions, *self._by, "node")
        return elect(votes, self._by)

    def _few_move(self, labels: DataFrame, old_labels: DataFrame) -> bool:
        """Estimate whether a workset is worthwhile. The labels are the same either way."""
        in_sample = (
            F.pmod(F.xxhash64("node"), F.lit(1 + self._size // EDGE_SAMPLE_SIZE)) == 0
        )
        comparison = self._compared(
            labels.filter(in_sample), old_labels.filter(in_sample)
        )
        num_changed, num_labelled = comparison.selectExpr(
            "count_if(NOT new <=> old)", "count(new)"
        ).first()
        return num_changed <= WORKSET_SHARE * num_labelled

    def _workset_step(
        self, labels: DataFrame, old_labels: DataFrame, changed: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the next labels and the nodes for which they differ from ``old_labels``."""
        if self._by_source is None:
            self._by_source = self._place(self._by_target, "node", "v")
        affected_edges = self._meet(
            self._by_target, changed.withColumnRenamed("node", "v"), "v", "semi"
        )
        workset = materialize(affected_edges.select(*self._key).distinct())
        workset_edges = materialize(
            self._meet(self._by_source, workset, "node", "semi")
        )
        log.info("%d edges vote again", workset_edges.count())
        votes = hub_join(
            workset_edges, labels.withColumnRenamed("node", "v"), [*self._by, "v"]
        )
        if not self._hubs:
            votes = votes.repartition(self._partitions, *self._key)
        comparison = self._compared(elect(votes, self._by), old_labels, workset)
        merged = materialize(
            comparison.selectExpr(
                *self._key, "IF(voted, new, old) AS now", "NOT now <=> old AS moved"
            )
        )
        new_labels = merged.filter("now IS NOT NULL").select(*self._key, "now.cls")
        return new_labels, merged.filter("moved").select(*self._key)

    def _differing(self, labels: DataFrame, old_labels: DataFrame) -> DataFrame:
        """Return the nodes whose class differs or that are labelled in only one input."""
        return (
            self._compared(labels, old_labels)
            .filter("NOT new <=> old")
            .select(*self._key)
        )

    def _compared(
        self, new: DataFrame, old: DataFrame, *worksets: DataFrame
    ) -> DataFrame:
        """Return each node's ``new`` and ``old`` label (or null), and whether it ``voted``."""
        sides = enumerate([new, old, *worksets])
        combined = union_by_name(
            df.withColumn("side", F.lit(side)) for side, df in sides
        )
        label_sql = "IF(bool_or(side = {0}), struct(max(IF(side = {0}, cls, NULL)) AS cls), NULL)"
        return (
            combined.repartition(self._partitions, *self._key)
            .groupBy(*self._key)
            .agg(
                F.expr(label_sql.format(0)).alias("new"),
                F.expr(label_sql.format(1)).alias("old"),
                F.expr("bool_or(side = 2) AS voted"),
            )
        )

    def _place(self, edges: DataFrame, endpoint: str, other_endpoint: str) -> DataFrame:
        if self._hubs:
            edges = edges.withColumn(
                "lane", F.pmod(F.hash(other_endpoint), self._lanes(endpoint))
            )
        if self._hubs or endpoint != "v":
            edges = edges.repartition(self._partitions, *self._route(endpoint))
        cached_edges = edges.sortWithinPartitions(*self._route(endpoint)).persist()
        # The planner only uses a cache's partitioning once the cache is populated.
        cached_edges.write.format("noop").mode("append").save()
        return cached_edges

    def _meet(
        self, cached_edges: DataFrame, nodes: DataFrame, endpoint: str, how: str
    ) -> DataFrame:
        if self._hubs:
            nodes = nodes.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), self._lanes(endpoint) - 1))
            )
        return cached_edges.join(nodes.hint("merge"), self._route(endpoint), how)

    def _route(self, endpoint: str) -> list[str]:
        return [*self._by, endpoint, "lane"] if self._hubs else [*self._by, endpoint]

    def _lanes(self, node: str) -> Column:
        return F.when(F.col(node).isin(self._hubs), 4 * self._partitions).otherwise(1)


def _plan_partitions(edges: DataFrame) -> tuple[int, int, list]:
    """Return the edge count, a suitable partition count and the hub nodes, from a single scan."""
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The "all" group counts the edges; it and every possible hub are among the largest groups.
    endpoints = edges.selectExpr(
        "stack(3, 'out', u, 'in', v, 'all', NULL) AS (end, node)"
    )
    degrees = endpoints.groupBy("end", "node").agg(F.count("*").alias("degree"))
    top_degrees = degrees.orderBy(F.desc("degree")).take(2 * shuffle_partitions + 1)

    num_edges = max((row.degree for row in top_degrees), default=0)
    num_partitions = max(
        2, min(shuffle_partitions, math.ceil(num_edges / MIN_PARTITION_EDGES))
    )
    hub_threshold = max(num_edges / num_partitions, MIN_PARTITION_EDGES)
    hubs = {
        row.node
        for row in top_degrees
        if row.end != "all" and row.degree > hub_threshold
    }
    return (
        num_edges,
        max(num_partitions, math.ceil(num_edges / MAX_PARTITION_EDGES)),
        sorted(hubs),
    )
