"""Propagate fixed class labels from seed nodes, one breadth-first level (*wave*) at a time."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.components import find_component_roots
from synweave.operators.distances import compute_sparse_graph_distances
from synweave.operators.edges import to_undirected_links
from synweave.operators.in_task import spread_classes_in_partition
from synweave.operators.joins import hub_join, union_by_name
from synweave.operators.numbering import number_rows
from synweave.operators.small_graphs import solve_small_graphs
from synweave.operators.turn_voting import vote_sequentially
from synweave.operators.voting import cast_votes, elect
from synweave.scratch import materialize

# After this many waves, and each time the wave count doubles, the unlabelled nodes are split into
# connected components. Small components are labelled within one task and sparse ones from their
# shortest-path distances, so a long chain doesn't need one job per edge.
FIRST_SPLIT_WAVE = 2

_LABELS_SCHEMA = "node BIGINT, cls BIGINT, wave INT"


def spread_classes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, cls, wave)`` for the ``seeds`` (wave 0) and every node with a path to a seed.

    In each wave, every unlabelled node with labelled targets is permanently assigned the class that
    wins their weighted vote. Weights must be positive and seed classes must be non-null.
    """
    frontier = materialize(seeds.select("node", "cls", F.lit(0).alias("wave")))
    label_dfs, split_at = [frontier], FIRST_SPLIT_WAVE
    for wave in count(1):
        edges = materialize(
            hub_join(edges, frontier.selectExpr("node AS u"), ["u"], "left_anti")
        )
        if wave > split_at:
            split_at *= 2
            component_labels, edges = _label_small_or_sparse_regions(
                edges, frontier, wave
            )
            label_dfs.append(component_labels)
            if edges is None:
                break
        frontier = materialize(
            elect(cast_votes(edges, frontier)).withColumn("wave", F.lit(wave))
        )
        if frontier.isEmpty():
            break
        label_dfs.append(frontier)
    return union_by_name(label_dfs)


def _label_small_or_sparse_regions(
    edges: DataFrame, frontier: DataFrame, wave: int
) -> tuple[DataFrame, DataFrame | None]:
    """Label the small or sparse unlabelled components; return their labels and any remaining edges."""
    edges = materialize(
        hub_join(edges, frontier.selectExpr("node AS v", "cls"), ["v"], "left")
    )
    roots = find_component_roots(
        to_undirected_links(edges.filter(F.col("cls").isNull()), ("u", "v"))
    )
    component_edges = hub_join(edges, roots.toDF("u", "root"), ["u"], "left").select(
        F.coalesce("root", "u").alias("graph"), *edges.columns
    )
    labels, remaining = solve_small_graphs(
        materialize(component_edges),
        lambda table: spread_classes_in_partition(table, wave),
        _LABELS_SCHEMA,
    )
    if remaining is None:
        return labels, None

    length_sql = f"IF(cls IS NULL, 1, {wave}) AS length"
    distances = compute_sparse_graph_distances(
        remaining.selectExpr("graph", "u", "nvl2(cls, NULL, v) AS v", length_sql)
    )
    if distances is None:
        return labels, remaining.select("u", "v", "weight")
    return (
        labels.unionByName(
            _vote_in_wave_order(remaining, distances.toDF("node", "wave"), wave)
        ),
        None,
    )


def _vote_in_wave_order(
    edges: DataFrame, node_waves: DataFrame, first_wave: int
) -> DataFrame:
    """Label nodes whose waves are known, using one pass of sequential voting in wave order.

    Each frontier class is represented by a node with a self-loop, ordered before all other nodes.
    """
    class_nodes = (
        edges.select("cls")
        .dropna()
        .distinct()
        .withColumn("wave", F.lit(first_wave - 1))
    )
    schedule = number_rows(node_waves.union(class_nodes), ["wave", "node"], "turn")
    is_class = F.col("wave") < first_wave
    source_edges = hub_join(
        edges, schedule.filter(~is_class).toDF("u", "wave", "source"), ["u"]
    )
    vote_edges = source_edges.filter(
        f"(cls IS NULL) = (wave > {first_wave})"
    ).selectExpr(
        "source AS u", "coalesce(cls, v) AS node", "wave - 1 AS wave", "weight"
    )
    vote_edges = hub_join(vote_edges, schedule, ["node", "wave"]).selectExpr(
        "u", "turn AS v", "weight"
    )
    self_loops = schedule.filter(is_class).selectExpr(
        "turn AS u", "turn AS v", "1D AS weight"
    )

    winners = vote_sequentially(materialize(vote_edges.union(self_loops)), passes=1)
    class_lookup = schedule.filter(is_class).selectExpr("turn AS winner", "node AS cls")
    labels = hub_join(
        winners.selectExpr("node AS turn", "cls AS winner"), class_lookup, ["winner"]
    )
    return labels.join(schedule.filter(~is_class), "turn").selectExpr(
        "node", "cls", "int(wave) AS wave"
    )
