"""Validation, metrics and maintenance queries for the stored graphs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.operators.adjacency import (
    build_paged_adjacency_lists,
    build_adjacency_lists,
)
from synweave.operators.components import label_components
from synweave.operators.edges import (
    aggregate_duplicate_edges,
    degree_profile,
    mark_dead_ends,
    find_one_way_pairs,
    count_word_mentions,
)
from synweave.operators.weighting import voting_weight, with_target_degree
from synweave.plans.stores import EdgeStore
from synweave.queries import inputs
from synweave.scratch import materialize
from synweave.sources.tables import read_table, write_report

log = logging.getLogger(__name__)

ADJACENCY_PAGE_SIZE = 100


def one_way_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the pairs with no reverse edge, and write the ``symmetric`` flag to a report."""
    edges = read_table(spark, data_dir, "word_edges")
    one_way_pairs = materialize(find_one_way_pairs(edges))
    is_symmetric = one_way_pairs.isEmpty()
    if not is_symmetric:
        log.warning("the graph is not symmetric")
    write_report(
        spark,
        inputs.resolve_output_dir(spark, output_dir, "symmetry"),
        symmetric=is_symmetric,
    )
    return mark_dead_ends(one_way_pairs, edges)


def repeated_edges_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate edges, keeping the total weight (for voting) and the maximum (for contexts)."""
    pairs = aggregate_duplicate_edges(inputs.read_word_graph(spark, data_dir))
    return pairs.withColumn("weight_sum", F.round("weight_sum", 6))


def edge_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored graph, recording each edge's last applied change."""
    store = EdgeStore(spark, inputs.resolve_output_dir(spark, output_dir, "graph"))
    store.load(read_table(spark, data_dir, "word_edges"))
    store.merge(read_table(spark, data_dir, "edge_changes"))
    return store.edges().drop("changed_at")


def word_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's degrees, neighbour count and outgoing weight, to find hubs and sinks."""
    return degree_profile(inputs.read_word_graph(spark, data_dir))


def edge_reweight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote weights under all three weightings, excluding edges that any of them drops."""
    edges = with_target_degree(
        inputs.read_word_graph(spark, data_dir).toDF("u", "v", "weight")
    )
    return edges.filter(F.col("target_degree").isNotNull()).select(
        F.col("u").alias("src"),
        F.col("v").alias("dst"),
        "target_degree",
        voting_weight("TOP").alias("weight_top"),
        voting_weight("DIST_LOG").alias("weight_log"),
        voting_weight("DIST_NOLOG").alias("weight_nolog"),
    )


def word_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's connected component, labelled by its minimum word, and its size."""
    words = count_word_mentions(read_table(spark, data_dir, "word_edges")).selectExpr(
        "word AS node"
    )
    components = label_components(words, inputs.read_word_links(spark, data_dir))
    return components.withColumnRenamed("node", "word")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sense graph as one sorted, weighted adjacency list per node."""
    return build_adjacency_lists(inputs.read_sense_edges(spark, data_dir))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated adjacency lists, for graphs whose hubs have too many edges for one row."""
    return build_paged_adjacency_lists(
        inputs.read_sense_edges(spark, data_dir), ADJACENCY_PAGE_SIZE
    )
