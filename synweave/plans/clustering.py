"""Clustering jobs for weighted graphs of integer nodes ``(u, v, weight)`` or of words.

Rows without both endpoints and a finite weight are ignored.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.folders import require_path_absent
from synweave.operators.clusters import (
    collect_cluster_members,
    label_by_min_node,
    rank_classes,
)
from synweave.operators.colouring import vote_by_colours
from synweave.operators.diagnostics import build_class_graph
from synweave.operators.edges import filter_valid_edges, count_word_mentions
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.operators.numbering import number_rows
from synweave.operators.spreading import spread_classes
from synweave.operators.turn_voting import hash_order, vote_sequentially
from synweave.operators.voting import (
    init_singleton_labels,
    vote_in_halves,
    vote_simultaneously,
)
from synweave.operators.weighting import reweight, reweight_each
from synweave.scratch import materialize
from synweave.settings import (
    DEFAULT_STEPS,
    CONVERGENT_MODES,
    WEIGHTINGS,
    check_choice,
    check_steps,
)
from synweave.sources.edge_files import load_edge_files
from synweave.sources.synset_files import write_synset_file
from synweave.sources.tables import require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConvergenceResult:
    """Clusters ``(node, cluster, size)``, the pass count, and whether the labels converged."""

    clusters: DataFrame
    passes: int
    settled: bool


@dataclass(frozen=True)
class ClusteringRun:
    """The written clusters ``(cluster_no, size, words)`` and the number of malformed lines."""

    clusters: DataFrame
    malformed_lines: int


def prepare_graph_edges(edges: DataFrame) -> DataFrame:
    """Validate the required columns and filter out invalid edges."""
    require_columns(edges, "edges", ["u", "v", "weight"])
    return filter_valid_edges(edges.select("u", "v", "weight"), ("u", "v"))


def prepare_initial_labels(classes: DataFrame) -> DataFrame:
    """Validate the columns of ``(v, cls)`` classes and convert them to ``(node, cls)`` labels."""
    require_columns(classes, "classes", ["v", "cls"])
    return classes.select(F.col("v").alias("node"), "cls")


def cluster_graph(
    edges: DataFrame,
    classes: DataFrame,
    steps: int = DEFAULT_STEPS,
    weighting: str = "TOP",
) -> DataFrame:
    """Cluster the graph by synchronous label propagation from the initial ``classes``.

    Returns ``(cluster_no, cls, size, members)``, largest cluster first.
    """
    weighted_edges = reweight(prepare_graph_edges(edges), weighting)
    return collect_cluster_members(
        vote_simultaneously(weighted_edges, prepare_initial_labels(classes), steps)
    )


def cluster_words(
    edges: DataFrame, steps: int = DEFAULT_STEPS, weighting: str = "TOP"
) -> DataFrame:
    """Cluster a ``(src, dst, weight)`` graph into ``(cluster_no, size, words)``, largest first.

    Every source starts in its own class, and words are not split into senses.
    """
    sorted_words = F.sort_array(F.collect_list("word")).alias("words")
    ranked = rank_classes(label_words(edges, steps, weighting), sorted_words)
    return ranked.select("cluster_no", "size", "words")


def label_words(
    edges: DataFrame, steps: int = DEFAULT_STEPS, weighting: str = "TOP"
) -> DataFrame:
    """Return ``(node, cls, word)`` for each word that ``cluster_words`` assigns to a cluster."""
    require_columns(edges, "edges", ["src", "dst", "weight"])
    edges = materialize(filter_valid_edges(edges.select("src", "dst", "weight")))
    words = number_rows(count_word_mentions(edges).select("word"), ["word"], "node")
    for word_col, id_col in (("src", "u"), ("dst", "v")):
        edges = hub_join(edges, words.toDF(word_col, id_col), [word_col])
    edges = materialize(edges.select("u", "v", "weight"))

    labels = vote_simultaneously(
        reweight(edges, weighting), init_singleton_labels(edges, "u"), steps
    )
    return labels.join(words, "node")


def run_clustering(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    steps: int = DEFAULT_STEPS,
    weighting: str = "TOP",
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> ClusteringRun:
    """Read edge files, cluster their words and write the clusters to a new ``output_dir``.

    Raises:
        FileExistsError: If ``output_dir`` exists.
        MalformedLinesError: If ``strict`` is set and a line is malformed.
    """
    check_steps(steps)
    check_choice("weighting", weighting, WEIGHTINGS)
    require_path_absent(spark, output_dir)
    loaded = load_edge_files(spark, input_path, quarantine_dir, strict)
    clusters = cluster_words(loaded.edges, steps, weighting)
    write_synset_file(clusters.withColumnRenamed("cluster_no", "synset_id"), output_dir)
    return ClusteringRun(clusters, loaded.malformed_lines)


def vote_under_weightings(
    edges: DataFrame,
    labels: DataFrame,
    weightings: Sequence[str],
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Run all weightings together from the same labels and return ``(weighting, node, cls)``."""
    initial_labels = labels.withColumn("weighting", F.explode(F.lit(list(weightings))))
    weighted_edges = reweight_each(prepare_graph_edges(edges), weightings)
    return vote_simultaneously(weighted_edges, initial_labels, steps, by=["weighting"])


def propagate_until_converged(
    edges: DataFrame, passes: int, weighting: str, mode: str
) -> DataFrame:
    """Run a convergent mode on materialized edges and return ``(node, cls, last_change)``."""
    check_choice("settling mode", mode, CONVERGENT_MODES)
    if mode == "in_halves":
        return vote_in_halves(edges, passes, weighting)
    if mode == "by_colours":
        return vote_by_colours(edges, passes, weighting)
    return vote_sequentially(edges, passes, hash_order, weighting)


def settle_graph(
    edges: DataFrame,
    max_passes: int = DEFAULT_STEPS,
    weighting: str = "TOP",
    mode: str = "in_turn",
) -> ConvergenceResult:
    """Propagate labels from singleton classes until convergence or ``max_passes``."""
    labels = propagate_until_converged(
        prepare_graph_edges(edges), max_passes, weighting, mode
    )
    last_change = labels.agg(F.max("last_change")).first()[0] or 0
    passes = min(last_change + 1, max_passes)
    converged = last_change < max_passes
    log.info(
        "%d passes run; the labels %s",
        passes,
        "settled" if converged else "did not settle",
    )
    return ConvergenceResult(label_by_min_node(labels), passes, converged)


def extend_classes(
    edges: DataFrame, classes: DataFrame, min_seed_size: int = 2
) -> DataFrame:
    """Propagate the classes with at least ``min_seed_size`` nodes along positive-weight edges.

    Returns ``(node, cls, wave)`` for all nodes, with nulls for those that no class reaches.
    """
    edges = prepare_graph_edges(edges).filter(F.col("weight") > 0)
    labels = prepare_initial_labels(classes)
    propagated = spread_classes(edges, _filter_classes_by_size(labels, min_seed_size))
    nodes = (
        labels.select("node")
        .union(edges.select(F.explode(F.array("u", "v"))))
        .distinct()
    )
    return nodes.join(propagated, "node", "left")


def split_large_classes(
    edges: DataFrame, classes: DataFrame, max_size: int, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Recluster each non-null class with more than ``max_size`` nodes, using its internal edges.

    Returns ``(node, old_cls, piece, piece_size)``, where ``piece`` identifies a subcluster by its
    smallest node. A node that loses its label becomes a singleton subcluster.
    """
    members = materialize(
        _filter_classes_by_size(prepare_initial_labels(classes), max_size + 1)
    )
    internal_edges = hub_join(
        prepare_graph_edges(edges), members.toDF("u", "cls"), ["u"]
    )
    internal_edges = hub_join(
        internal_edges, members.toDF("v", "cls"), ["v", "cls"], "left_semi"
    )
    labels = vote_simultaneously(
        internal_edges, members.withColumn("cls", F.col("node")), steps
    )

    relabelled = members.toDF("node", "old_cls").join(
        labels.select("node", F.struct("cls").alias("label")), "node", "left"
    )
    subclusters = with_group_aggregates(
        relabelled.withColumn("alone", F.when(F.col("label").isNull(), F.col("node"))),
        ["old_cls", "label", "alone"],
        piece=F.min("node"),
        piece_size=F.count("*"),
    )
    return subclusters.select("node", "old_cls", "piece", "piece_size")


def cluster_two_levels(edges: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Cluster the nodes, then cluster their non-null classes. Return ``(node, cls, field)``.

    ``field`` is the second-level cluster, or ``cls`` if the class is not assigned to one.
    """
    edges = prepare_graph_edges(edges)
    classes = vote_simultaneously(
        edges, init_singleton_labels(edges, "u"), steps
    ).dropna(subset=["cls"])
    class_edges = materialize(
        build_class_graph(edges, classes).filter(F.col("u") != F.col("v"))
    )
    fields = vote_simultaneously(
        class_edges, init_singleton_labels(class_edges, "u"), steps
    ).toDF("cls", "field")
    return hub_join(classes, fields, ["cls"], "left").select(
        "node", "cls", F.coalesce("field", "cls").alias("field")
    )


def _filter_classes_by_size(labels: DataFrame, min_size: int) -> DataFrame:
    with_size = with_group_aggregates(
        labels.dropna(subset=["cls"]), ["cls"], size=F.count("*")
    )
    return with_size.filter(F.col("size") >= min_size).select("node", "cls")
