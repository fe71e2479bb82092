"""Export a graph as adjacency lists. The operators themselves work on edge lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.numbering import number_rows_within_groups


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(u, degree, targets)``, with each node's ``(v, weight)`` pairs in one sorted array.

    Each list is stored in a single row. If a high-degree node's list may not fit in memory, use
    ``build_paged_adjacency_lists``.
    """
    return edges.groupBy("u").agg(F.count("*").alias("degree"), _targets("v", "weight"))


def build_paged_adjacency_lists(edges: DataFrame, page_size: int) -> DataFrame:
    """Return ``(u, page_no, targets)``, paginated to bound the row size for high-degree nodes.

    Duplicate edges are listed once, with their count in ``copies``.
    """
    edge_counts = edges.groupBy("u", "v", "weight").agg(F.count("*").alias("copies"))
    numbered_edges = number_rows_within_groups(
        edge_counts, ["u"], ["v", "weight"], "place"
    )
    page_no = F.call_function("div", F.col("place"), F.lit(page_size)).alias("page_no")
    return numbered_edges.groupBy("u", page_no).agg(_targets("v", "weight", "copies"))


def _targets(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields))).alias("targets")
