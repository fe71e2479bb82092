"""Shared input readers and output directory resolution for queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from synweave.operators.contexts import clean_contexts
from synweave.operators.edges import to_undirected_links, filter_valid_edges
from synweave.operators.usages import deduplicate_usages
from synweave.plans.clustering import prepare_initial_labels, prepare_graph_edges
from synweave.scratch import new_scratch_path
from synweave.sources.edge_files import parse_valid_edges
from synweave.sources.replay import restore_text_files
from synweave.sources.tables import read_table

log = logging.getLogger(__name__)


def read_word_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored edges that have non-null endpoints and a finite weight."""
    return filter_valid_edges(read_table(spark, data_dir, "word_edges"))


def read_word_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored graph as undirected, unweighted links without duplicates or self-loops."""
    return to_undirected_links(read_table(spark, data_dir, "word_edges"))


def read_delivered_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edges from the dictionary edge files, dropping malformed lines."""
    return parse_valid_edges(read_table(spark, data_dir, "edge_lines"))


def stage_edge_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived edge lines as text files in a new directory and return its path."""
    return restore_text_files(read_table(spark, data_dir, "edge_lines"))


def read_sense_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_graph_edges(read_table(spark, data_dir, "sense_links"))


def read_start_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_initial_labels(read_table(spark, data_dir, "start_classes"))


def read_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_contexts(read_table(spark, data_dir, "sense_contexts"))


def read_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_usages(read_table(spark, data_dir, "word_usages"))


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, output_name: str
) -> str:
    """Return ``output_dir``, defaulting to a new path under the scratch directory's ``outputs``."""
    output_path = output_dir or new_scratch_path(spark, f"outputs/{output_name}")
    log.info("writing %s to %s", output_name, output_path)
    return output_path
