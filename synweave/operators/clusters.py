"""Convert node labels into numbered clusters and synsets.

Cluster members are collected into an array only at this final stage, because each synset is
written as one line. ``rank_classes`` numbers clusters without collecting their members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.text import join_words
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.operators.numbering import number_rows

# Number of leading words used in the partition key when assigning synset ids.
_PREFIX_WORDS = 4


def _order_by_size_desc() -> list[Column]:
    return [F.desc("size"), F.asc("first_node")]


def _classes(labels: DataFrame, *extra_aggs: Column) -> DataFrame:
    return labels.groupBy("cls").agg(
        F.count("*").alias("size"), F.min("node").alias("first_node"), *extra_aggs
    )


def _names_in_node_order() -> Column:
    return join_words(F.sort_array(F.collect_list(F.struct("node", "name")))["name"])


def rank_classes(labels: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(cls, size, cluster_no)``, numbered from 0 by descending size, then smallest node.

    ``extra_aggs`` are additional aggregations over each class's labels.
    """
    return number_rows(
        _classes(labels, *extra_aggs), _order_by_size_desc(), "cluster_no"
    ).drop("first_node")


def with_class_columns(labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Join ``labels`` to ``classes`` with a null-safe inner join on ``cls``."""
    labels, classes = (
        df.withColumn("_cls", F.struct("cls")) for df in (labels, classes)
    )
    return hub_join(labels, classes.drop("cls"), ["_cls"]).drop("_cls")


def collect_cluster_members(labels: DataFrame) -> DataFrame:
    """Return ``(cluster_no, cls, size, members)``, numbered largest first, with sorted members."""
    members = F.sort_array(F.collect_list("node")).alias("members")
    return rank_classes(labels, members).select("cluster_no", "cls", "size", "members")


def label_by_min_node(labels: DataFrame) -> DataFrame:
    """Return ``(node, cluster, size)``, using each cluster's smallest node as its id."""
    relabelled = with_group_aggregates(
        labels, ["cls"], cluster=F.min("node"), size=F.count("*")
    )
    return relabelled.select("node", "cluster", "size")


def collect_cluster_names(labels: DataFrame) -> DataFrame:
    """Return ``(cluster_no, size, names)``, concatenating the ``name`` values in node order."""
    ranked = rank_classes(labels, _names_in_node_order().alias("names"))
    return ranked.select("cluster_no", "size", "names")


def collect_cluster_names_slice(
    labels: DataFrame, offset: int, limit: int
) -> DataFrame:
    """Compute ``collect_cluster_names`` for only ``limit`` clusters, starting at ``offset``."""
    page = _classes(labels).orderBy(*_order_by_size_desc()).offset(offset).limit(limit)
    numbered = number_rows(page, _order_by_size_desc(), "cluster_no", start=offset)
    members = with_class_columns(labels, numbered)
    return members.groupBy("cluster_no", "size").agg(
        _names_in_node_order().alias("names")
    )


def collect_words(senses: DataFrame, group_col: str) -> DataFrame:
    """Return the ``size`` and sorted ``words`` of each group of senses, one ``word`` per sense."""
    return senses.groupBy(group_col).agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list("word")).alias("words")
    )


def number_synsets(labels: DataFrame) -> DataFrame:
    """Return ``(synset_id, size, words)``, numbered by descending size, then words.

    ``labels`` must have a ``word`` column.
    """
    numbered = assign_synset_ids(collect_words(labels, "cls"), "cls")
    return numbered.select("synset_id", "size", "words")


def assign_synset_ids(synsets: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Add a ``synset_id`` ordered by descending ``size``, then ``words``, then a unique ``key``."""
    size_desc = F.desc("size")
    partition_order = [size_desc, F.slice("words", 1, _PREFIX_WORDS)]
    return number_rows(
        synsets, [size_desc, "words", key], "synset_id", start, partition_order
    )
