"""Sequential label propagation: nodes vote one at a time, each seeing all earlier updates.

Nodes are integers and start in singleton classes. A single vote follows the rule in
``synweave.operators.voting``, except that a node without targets gets the null class. Voting
stops after a pass that changes nothing.

The graph is partitioned into overlapping blocks, and one table holds each node's latest *history*:
its initial class and its class after each pass, up to its last change. In an *exchange*, each block
runs all passes independently, using the histories of its boundary nodes. A history that changes is
marked with its first *dirty* pass, and the connected components of the blocks that read it are
recomputed. A vote depends only on earlier votes, so once nothing is dirty, every history exactly
matches the sequential result, regardless of the partitioning.

A class propagating along a chain would advance by only one block per exchange. So when progress
stalls on one pass, each block traces its votes back to the boundary votes they copied, and pointer
jumping propagates the classes to the ends of all chains at once. The next exchange verifies them.

Small connected components of a large graph skip this process. They are split off before
partitioning, and each runs all its passes in a single task (``synweave.operators.islands``).
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cached_property
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.blocks import HUB_BLOCK, Blocks, cut_into_blocks
from synweave.operators.in_task import (
    find_block_components,
    trace_block_votes,
    vote_in_block,
    vote_sequentially_in_partition,
)
from synweave.operators.islands import vote_on_small_components
from synweave.operators.joins import hub_join
from synweave.operators.pointers import propagate_root_values
from synweave.operators.small_graphs import solve_small_graphs, split_by_size
from synweave.operators.voting import elect
from synweave.operators.weighting import reweight
from synweave.scratch import (
    materialize,
    materialize_and_measure,
    release,
    materialize_result,
)
from synweave.settings import WEIGHTINGS, check_choice, check_steps

log = logging.getLogger(__name__)

# Apply pointer jumping once this many exchanges have neither halved the pending updates nor
# completed a pass. The limit doubles after each jump.
MAX_STALLED_EXCHANGES = 3

# Send only the block components with pending updates to their tasks, once they make up at most this
# fraction of the total. Finding them takes a few extra jobs, which is only worthwhile if the first
# exchange left at least MIN_SPARSE_NEWS updates.
SPARSE_SHARE = 0.2
MIN_SPARSE_NEWS = 100_000

# The blocks due to run are tracked in a bitmask, indexed by block number modulo 64.
_ALL_BLOCKS_MASK = -1
_DIRTY_STATS_SQL = (
    "sum(IF(dirty_from IS NULL, 0, size(readers)))",
    "bit_or(IF(dirty_from IS NULL, 0, reduce(readers, 0L, (due, n) -> due | shiftleft(1L, n))))",
    "min(dirty_from)",
)

_LABELS_SCHEMA = "node BIGINT, cls BIGINT, last_change INT"
_HISTORY_SCHEMA = (
    "node BIGINT, home INT, readers ARRAY<INT>, history ARRAY<BIGINT>, dirty_from INT"
)
_COMPONENTS_SCHEMA = "block INT, node BIGINT, home INT, piece BIGINT"
_TRACES_SCHEMA = "node BIGINT, pass_no INT, cls BIGINT, from_node BIGINT, from_pass INT"

TurnOrder = Callable[[Column | str], Column]


def ascending(node: Column | str) -> Column:
    """Return a sort key that makes nodes with smaller ids vote first."""
    return F.col(node) if isinstance(node, str) else node


def hash_order(node: Column | str) -> Column:
    """Return a deterministic pseudo-random sort key, which keeps dependency chains short."""
    return F.xxhash64(ascending(node).cast("bigint"))


def seeded_order(seed: int) -> TurnOrder:
    """Return a pseudo-random order. Different seeds give independent orders."""
    return lambda node: F.xxhash64(F.lit(seed), ascending(node).cast("bigint"))


def vote_sequentially(
    edges: DataFrame,
    passes: int,
    order: TurnOrder = ascending,
    weighting: str = "TOP",
    blocks: Blocks | None = None,
) -> DataFrame:
    """Return ``(node, cls, last_change)`` for each edge endpoint after at most ``passes`` passes.

    ``last_change`` is the last pass that changed the node's class, or 0. If the edges are known to
    form disconnected graphs, identify them in a ``graph`` column so that the small ones can skip
    partitioning. No node may belong to two graphs. ``edges`` should be materialized. To reuse one
    partitioning of the same edges across orders, pass the result of ``shared_blocks``.
    """
    check_steps(passes)
    check_choice("weighting", weighting, WEIGHTINGS)
    if "graph" not in edges.columns:
        return _vote_in_blocks(edges, passes, order, weighting, blocks)

    copies = F.col("copies") if "copies" in edges.columns else F.lit(1).alias("copies")
    order_cols = order("u").alias("u_turn"), order("v").alias("v_turn")
    labels, large_graphs = solve_small_graphs(
        edges.select("graph", "u", "v", "weight", copies, *order_cols),
        lambda partition: vote_sequentially_in_partition(partition, passes, weighting),
        _LABELS_SCHEMA,
    )
    if large_graphs is None:
        return labels
    return labels.unionByName(
        _vote_in_blocks(large_graphs, passes, order, weighting, blocks)
    )


@contextmanager
def shared_blocks(edges: DataFrame, weighting: str) -> Iterator[Blocks | None]:
    """Yield blocks to reuse across ``vote_sequentially`` calls, or None if no graph needs them.

    The labels do not depend on the partitioning. This one suits random orders, whose dependency
    chains are short.
    """
    large_graphs = split_by_size(edges)[1] if "graph" in edges.columns else edges
    if large_graphs is None:
        yield None
        return
    with _partition_graph(large_graphs, hash_order, weighting) as blocks:
        yield blocks


def _vote_in_blocks(
    edges: DataFrame,
    passes: int,
    order: TurnOrder,
    weighting: str,
    blocks: Blocks | None,
) -> DataFrame:
    if not passes:
        return (
            _explode_endpoints(edges)
            .distinct()
            .selectExpr("node", "node AS cls", "0 AS last_change")
        )
    if blocks:
        small_component_labels = None
        cut = nullcontext(blocks)
    else:
        small_component_labels, remaining_edges = vote_on_small_components(
            edges.drop("centre"), passes, order, weighting
        )
        cut = _partition_graph(remaining_edges, order, weighting)
    labels = _compute_final_histories(cut, passes, order).selectExpr(
        "node", "element_at(history, -1) AS cls", "size(history) - 1 AS last_change"
    )
    return (
        labels
        if small_component_labels is None
        else labels.unionByName(small_component_labels)
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(bigint(u), bigint(v))) AS node")


@contextmanager
def _partition_graph(
    edges: DataFrame, order: TurnOrder, weighting: str
) -> Iterator[Blocks]:
    edges = edges.withColumns(
        {endpoint: F.col(endpoint).cast("bigint") for endpoint in "uv"}
    )
    centre_cols = ["centre"] if "centre" in edges.columns else []
    weighted_edges = reweight(edges, weighting).select("u", "v", "weight", *centre_cols)
    weighted_edges = (
        weighted_edges if weighting == "TOP" else materialize(weighted_edges)
    )
    with cut_into_blocks(_explode_endpoints(edges), weighted_edges, order) as blocks:
        yield blocks


@materialize_result
def _compute_final_histories(
    cut: AbstractContextManager[Blocks], passes: int, order: TurnOrder
) -> DataFrame:
    with cut as blocks:
        runner = _BlockVotingRunner(blocks, passes, order)
        initial_history = "IF(home IS NULL, array(node, NULL), array(node)) AS history"
        histories, due_mask = (
            blocks.nodes.selectExpr("*", initial_history, "0 AS dirty_from"),
            _ALL_BLOCKS_MASK,
        )
        dirty_stats, stall_limit, is_sparse = [], MAX_STALLED_EXCHANGES, False
        for exchange in count(1):
            previous = histories
            histories, (num_updates, due_mask, dirty_pass) = materialize_and_measure(
                runner.exchange(previous, due_mask, is_sparse), *_DIRTY_STATS_SQL
            )
            release(previous)
            log.info(
                "exchange %d left %d histories to be heard", exchange, num_updates or 0
            )
            if not num_updates:
                return histories
            dirty_stats.append((num_updates, dirty_pass))
            is_sparse = dirty_stats[0][0] >= max(
                MIN_SPARSE_NEWS, num_updates / SPARSE_SHARE
            )
            if _is_stalled(dirty_stats, stall_limit):
                log.info("jumping the chains that hold up pass %d", dirty_pass)
                previous, histories = histories, runner.jump_chains(histories)
                release(previous)
                due_mask, dirty_stats, stall_limit, is_sparse = (
                    _ALL_BLOCKS_MASK,
                    [],
                    2 * stall_limit,
                    False,
                )


def _is_stalled(dirty_stats: list[tuple[int, int]], stall_limit: int) -> bool:
    """Check for a stall on a chain, given each exchange's update count and first dirty pass.

    Updates that advance to later passes end with the last pass anyway. Pointer jumping would not
    speed that up, and it costs a row per node and pass and forces every block to rerun.
    """
    if len(dirty_stats) <= stall_limit:
        return False
    (prev_updates, prev_dirty_pass), (num_updates, dirty_pass) = (
        dirty_stats[-1 - stall_limit],
        dirty_stats[-1],
    )
    return 2 * num_updates > prev_updates and dirty_pass <= prev_dirty_pass


class _BlockVotingRunner:
    """Computes the next table of node histories from the current one."""

    def __init__(self, blocks: Blocks, passes: int, order: TurnOrder):
        self._blocks = blocks
        self._passes = passes
        self._order = order
        self._turn = order("node")

    def exchange(
        self, histories: DataFrame, due_mask: int, is_sparse: bool
    ) -> DataFrame:
        """Run the blocks in ``due_mask`` and return the updated histories, one row per node."""
        active = self._awake(histories) if is_sparse else None
        if active is None:
            idle = histories.filter(f"home IS NULL OR NOT {_is_due('home', due_mask)}")
        else:
            idle = histories.filter(
                f"NOT (home <=> {HUB_BLOCK} AND {_is_due('home', due_mask)})"
            )
            idle = idle.join(active.filter("home = block"), "node", "left_anti")
        idle = idle.selectExpr("node", "home", "readers", "history", "NULL")
        updated = self._in_blocks(
            vote_in_block, _HISTORY_SCHEMA, histories, due_mask, active
        ).union(idle)
        if self._blocks.hub_edges is not None and due_mask >> HUB_BLOCK % 64 & 1:
            return updated.union(self._vote_of_hubs(histories))
        return updated

    @cached_property
    def _pieces(self) -> tuple[DataFrame, int]:
        """The materialized ``find_block_components`` output for all blocks, and its row count."""
        by_block = self._blocks.members.drop("weights").groupBy("block")
        components = materialize(
            by_block.applyInArrow(find_block_components, _COMPONENTS_SCHEMA)
        )
        return components, components.count()

    def _awake(self, histories: DataFrame) -> DataFrame | None:
        """Return the rows of components with a dirty boundary node, or None if too many."""
        components, num_rows = self._pieces
        dirty_nodes = materialize(
            histories.filter("dirty_from IS NOT NULL").select("node")
        )
        affected = hub_join(
            components.filter("home IS NULL"), dirty_nodes, ["node"], "left_semi"
        )
        affected = materialize(affected.select("block", "piece"))
        active = materialize(
            hub_join(components, affected, ["block", "piece"], "left_semi")
        )
        return active if active.count() <= SPARSE_SHARE * num_rows else None

    @materialize_result
    def jump_chains(self, histories: DataFrame) -> DataFrame:
        """Speculatively assign each vote the class of the root vote it was copied from."""
        traces = self._in_blocks(
            trace_block_votes, _TRACES_SCHEMA, histories, _ALL_BLOCKS_MASK
        ).selectExpr(
            "(node, pass_no) AS key",
            "IF(from_node IS NULL, NULL, (from_node AS node, from_pass AS pass_no)) AS parent",
            "cls AS value",
        )
        votes = propagate_root_values(traces).selectExpr("key.*", "value AS cls")
        speculative = histories.join(_classes_by_pass(votes), "node", "left")
        history = F.coalesce(_trim_history("classes"), "history")
        return speculative.withColumns(
            {"history": history, "dirty_from": F.lit(0)}
        ).drop("classes")

    def hub_votes(self, histories: DataFrame) -> DataFrame:
        """Return each hub's votes from its first dirty pass until its targets stop changing."""
        reads_previous_pass = F.struct(self._order("v"), "v") >= F.struct(
            self._order("u"), "u"
        )
        targets = histories.filter(F.array_contains("readers", HUB_BLOCK))
        targets = targets.selectExpr("node AS v", "history", "dirty_from")
        joined = hub_join(self._blocks.hub_edges, targets, ["v"])
        joined = joined.withColumn("lag", reads_previous_pass.cast("int"))
        pass_ranges = joined.groupBy("u").agg(
            F.expr("min(dirty_from + lag) AS first"),
            F.expr(f"least(max(size(history)), {self._passes}) AS last"),
        )
        dirty = hub_join(
            joined, pass_ranges.filter(F.col("first") <= self._passes), ["u"]
        )
        pass_no = (
            "explode(sequence(greatest(first, 1), greatest(first, last))) AS pass_no"
        )
        cls = "history[least(pass_no - lag, size(history) - 1)] AS cls"
        return dirty.selectExpr("*", pass_no).selectExpr(
            "u AS node", "pass_no", cls, "weight"
        )

    def _vote_of_hubs(self, histories: DataFrame) -> DataFrame:
        """Compute ``vote_in_block`` by aggregation, for nodes with too many edges for one task."""
        first_pass = F.min("pass_no").alias("first")
        recomputed = _classes_by_pass(
            elect(self.hub_votes(histories), ["pass_no"]), first_pass
        )
        old, new = (
            f"{name}[least(n, size({name}) - 1)]" for name in ("history", "spliced")
        )
        spliced = f"concat(transform(sequence(0, first - 1), n -> {old}), classes)"
        changed_passes = (
            f"filter(sequence(0, {self._passes}), n -> NOT {old} <=> {new})"
        )
        return (
            histories.filter(F.col("home") == HUB_BLOCK)
            .join(recomputed, "node", "left")
            .withColumn("spliced", F.expr(f"coalesce({spliced}, history)"))
            .withColumn("dirty_from", F.expr(f"array_min({changed_passes})"))
            .select(
                "node",
                "home",
                "readers",
                _trim_history("spliced").alias("history"),
                "dirty_from",
            )
        )

    def _in_blocks(
        self,
        block_fn: Callable[[pa.Table, pa.Table, int], pa.Table],
        schema: str,
        histories: DataFrame,
        due_mask: int,
        active: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``block_fn`` to each due block's members and its own and boundary node histories.

        If ``active`` is given, each block receives only the nodes listed there for that block.
        """
        passes = self._passes

        def process_block(members: pa.Table, block_histories: pa.Table) -> pa.Table:
            return block_fn(members, block_histories, passes)

        block_histories = (
            histories.selectExpr("*", "explode(array_append(readers, home)) AS block")
            .filter(f"block != {HUB_BLOCK} AND {_is_due('block', due_mask)}")
            .withColumn("readers", F.expr("IF(block = home, readers, NULL)"))
            .select("block", "node", "history", "dirty_from", "readers")
        )
        members = self._blocks.members.filter(_is_due("block", due_mask))
        if active is None:
            block_histories = block_histories.repartitionById(
                self._blocks.partitions, "block"
            )
        else:
            members, block_histories = (
                hub_join(
                    df,
                    active.selectExpr("block", "node"),
                    ["block", "node"],
                    "left_semi",
                )
                for df in (members, block_histories)
            )
        grouped = [
            df.withColumn("turn", self._turn).groupBy("block")
            for df in (members, block_histories)
        ]
        return grouped[0].cogroup(grouped[1]).applyInArrow(process_block, schema)


def _is_due(block: str, due_mask: int) -> str:
    return f"bit_get({due_mask}L, pmod({block}, 64)) = 1"


def _classes_by_pass(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    classes = F.expr("sort_array(collect_list((pass_no, cls))).cls AS classes")
    return votes.groupBy("node").agg(classes, *extra_aggs)


def _trim_history(classes: str) -> Column:
    """Truncate an array of classes after its last change."""
    changes = (
        f"transform({classes}, (cls, n) -> IF(cls <=> get({classes}, n - 1), 0, n))"
    )
    return F.expr(f"slice({classes}, 1, array_max({changes}) + 1)")
