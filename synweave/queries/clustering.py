"""Graph clustering queries and label propagation diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.operators import diagnostics
from synweave.operators.joins import with_group_aggregates
from synweave.operators.voting import init_singleton_labels, voting_history
from synweave.plans import clustering
from synweave.queries.inputs import (
    stage_edge_files,
    resolve_output_dir,
    read_sense_edges,
    read_start_labels,
)
from synweave.settings import DEFAULT_STEPS, WEIGHTINGS
from synweave.sources.tables import read_table, write_report

DAMPED_WEIGHTINGS = ("DIST_LOG", "DIST_NOLOG")
MAX_CLASS_SIZE = 8


def graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten synchronous steps from the initial labels and return the clusters, largest first."""
    return clustering.cluster_graph(*_read_graph_and_classes(spark, data_dir))


def graph_clustering_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's class and class size under both weightings that down-weight hubs."""
    edges = read_sense_edges(spark, data_dir)
    initial_labels = read_start_labels(spark, data_dir)
    labels = clustering.vote_under_weightings(edges, initial_labels, DAMPED_WEIGHTINGS)
    labels_with_size = with_group_aggregates(
        labels, ["weighting", "cls"], size=F.count("*")
    )
    return labels_with_size.select("weighting", "node", "cls", "size")


def graph_clustering_settled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster nodes with sequential updates, and write ``passes`` and ``settled`` to a report."""
    result = clustering.settle_graph(read_table(spark, data_dir, "sense_links"))
    output_path = resolve_output_dir(spark, output_dir, "settling")
    write_report(spark, output_path, passes=result.passes, settled=result.settled)
    return result.clusters


def graph_clustering_coloured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nodes by colouring the graph and updating the labels of one colour at a time."""
    edges = read_table(spark, data_dir, "sense_links")
    return clustering.settle_graph(edges, mode="by_colours").clusters


def edge_file_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the words in the edge files directly and write the clusters, largest first."""
    output_path = resolve_output_dir(spark, output_dir, "clusters")
    return clustering.run_clustering(
        spark, stage_edge_files(spark, data_dir), output_path
    ).clusters


def graph_clustering_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nodes by updating half of them at a time, which scales to very large graphs."""
    edges = read_table(spark, data_dir, "sense_links")
    return clustering.settle_graph(edges, mode="in_halves").clusters


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's winning class and vote margin after one step from the initial labels."""
    return diagnostics.vote_margins(
        read_sense_edges(spark, data_dir), read_start_labels(spark, data_dir)
    )


def class_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft membership as each node's vote share per initial class."""
    return diagnostics.vote_shares(
        read_sense_edges(spark, data_dir), read_start_labels(spark, data_dir)
    )


def vote_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-step convergence metrics for synchronous updates, to help choose a step limit."""
    return diagnostics.convergence_trace(_compute_voting_history(spark, data_dir))


def oscillating_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that still oscillate between two classes after ten steps, splitting synsets."""
    oscillating = diagnostics.oscillations(_compute_voting_history(spark, data_dir))
    return oscillating.withColumnsRenamed(
        {"cls": "cls_even", "previous_cls": "cls_odd"}
    )


def weighting_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the clusterings produced by the three weightings."""
    edges = read_sense_edges(spark, data_dir)
    labels = clustering.vote_under_weightings(
        edges, init_singleton_labels(edges, "u"), WEIGHTINGS
    )
    return diagnostics.pairwise_agreement(labels, "weighting", WEIGHTINGS)


def class_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate curated seed classes through the graph; ``round_no`` is the hop distance."""
    propagated_labels = clustering.extend_classes(
        *_read_graph_and_classes(spark, data_dir)
    )
    return propagated_labels.withColumnRenamed("wave", "round_no")


def oversized_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split initial classes with more than eight nodes into subclusters."""
    return clustering.split_large_classes(
        *_read_graph_and_classes(spark, data_dir), MAX_CLASS_SIZE
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial class's internal edge weight and modularity contribution."""
    return diagnostics.class_quality(
        read_sense_edges(spark, data_dir), read_start_labels(spark, data_dir)
    )


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's cluster and that cluster's parent semantic field."""
    return clustering.cluster_two_levels(read_table(spark, data_dir, "sense_links"))


def _read_graph_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sense_links"), read_table(
        spark, data_dir, "start_classes"
    )


def _compute_voting_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    edges = read_sense_edges(spark, data_dir)
    return voting_history(edges, init_singleton_labels(edges, "u"), DEFAULT_STEPS)
