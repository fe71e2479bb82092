"""Approximate statistics for sizing a job before running it."""

from pyspark.sql import DataFrame, SparkSession

from synweave.operators.estimates import (
    estimate_ego_sizes,
    estimate_two_hop_reach,
    profile_dictionaries,
)
from synweave.queries import inputs


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dictionary: edge count, distinct words and pairs, and median and p99 weight."""
    return profile_dictionaries(inputs.read_delivered_edges(spark, data_dir))


def approx_ego_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ego graph link counts per degree bucket without building the graphs."""
    return estimate_ego_sizes(inputs.read_word_links(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each word's two-hop neighbourhood (synonyms of synonyms)."""
    return estimate_two_hop_reach(inputs.read_word_links(spark, data_dir))
