"""Queries that ingest, validate and export edge files."""

from pyspark.sql import DataFrame, SparkSession

from synweave.operators.dictionaries import audit_lines, build_dictionary_count_graph
from synweave.operators.edges import diff_graphs, symmetrise
from synweave.operators.usages import build_cooccurrence_graph
from synweave.plans.induction import report_on_input
from synweave.queries import inputs
from synweave.scratch import materialize, new_scratch_path
from synweave.sources.edge_files import (
    load_edge_files,
    load_edges,
    read_dictionaries,
    write_dictionaries,
    write_edge_file,
)
from synweave.sources.tables import read_table, write_table

MIN_COOCCURRENCES = 3


def edge_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the dictionary files into the ``edges`` and ``quarantine`` tables."""
    staging_path = new_scratch_path(spark, "dictionaries")
    write_dictionaries(read_table(spark, data_dir, "edge_lines"), staging_path)
    output_path = inputs.resolve_output_dir(spark, output_dir, "ingest")
    result = load_edges(
        read_dictionaries(spark, staging_path), f"{output_path}/quarantine", strict
    )
    return write_table(result.edges, f"{output_path}/edges")


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per dictionary.

    Covers malformed lines, duplicates, self-loops, invalid weights and missing reverse edges.
    """
    return audit_lines(read_table(spark, data_dir, "edge_lines"))


def edge_file_symmetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a one-row report on whether the combined edge files form a symmetric graph."""
    report = report_on_input(
        load_edge_files(spark, inputs.stage_edge_files(spark, data_dir))
    )
    return report.write(spark, inputs.resolve_output_dir(spark, output_dir, "symmetry"))


def graph_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges added, removed or reweighted in the incoming files versus the stored graph."""
    stored = inputs.read_word_graph(spark, data_dir)
    incoming = inputs.read_delivered_edges(spark, data_dir)
    return diff_graphs(stored, incoming)


def dictionary_count_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one symmetric edge file, weighted by the number of dictionaries that list a pair."""
    return _export_edge_file(
        build_dictionary_count_graph(inputs.read_delivered_edges(spark, data_dir)),
        output_dir,
    )


def edges_symmetrise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored graph as an edge file in which each edge has a reverse of equal weight."""
    return _export_edge_file(
        symmetrise(inputs.read_word_graph(spark, data_dir)), output_dir
    )


def cooccurrence_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an edge file of frequently adjacent words, for use when no dictionary is available."""
    edges = build_cooccurrence_graph(
        inputs.read_usages(spark, data_dir), MIN_COOCCURRENCES
    )
    return _export_edge_file(edges, output_dir)


def _export_edge_file(edges: DataFrame, output_dir: str | None) -> DataFrame:
    edges = materialize(edges)
    write_edge_file(
        edges, inputs.resolve_output_dir(edges.sparkSession, output_dir, "edges")
    )
    return edges
