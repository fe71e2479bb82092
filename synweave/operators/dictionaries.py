"""Validate and merge the edge files of multiple dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.edges import to_bidirectional_edges, with_sorted_endpoints
from synweave.sources.edge_files import BAD_WEIGHT, TOO_SHORT, parse_lines


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count data quality issues per dictionary in a single pass over ``(dict_name, line)`` rows.

    A dictionary is ``runnable`` if no line is malformed and every edge has a reverse edge.
    """
    is_edge = F.col("reason").isNull()
    line_conditions = {
        "lines": F.lit(True),
        "too_short": F.col("reason") == TOO_SHORT,
        "bad_weight": F.col("reason") == BAD_WEIGHT,
        "extra_fields": is_edge & (F.col("field_count") > 3),
        "loops": is_edge & (F.col("src") == F.col("dst")),
        "non_positive": is_edge & (F.col("weight") <= 0),
    }
    directions = {
        "forward": is_edge & (F.col("src") < F.col("dst")),
        "backward": is_edge & (F.col("src") > F.col("dst")),
    }
    pair_counts = (
        with_sorted_endpoints(parse_lines(lines))
        .groupBy("dict_name", "a", "b")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (line_conditions | directions).items()
            )
        )
    )
    duplicate_count = sum(
        F.greatest(F.col(name) - 1, F.lit(0)) for name in ("loops", *directions)
    )
    audit = pair_counts.groupBy("dict_name").agg(
        *(F.sum(name).alias(name) for name in line_conditions),
        F.sum(duplicate_count).alias("repeats"),
        F.count_if((F.col("forward") > 0) != (F.col("backward") > 0)).alias("one_way"),
    )
    return audit.withColumn("runnable", F.expr("too_short + bad_weight + one_way = 0"))


def build_dictionary_count_graph(edges: DataFrame) -> DataFrame:
    """Build a symmetric graph weighted by how many dictionaries list each pair in either direction.

    ``edges`` must have a ``dict_name`` column. Self-loops and non-positive weights are ignored.
    """
    valid_edges = edges.filter((F.col("weight") > 0) & (F.col("src") != F.col("dst")))
    grouped = with_sorted_endpoints(valid_edges).groupBy("a", "b")
    return to_bidirectional_edges(
        grouped.agg(F.count_distinct("dict_name").alias("weight"))
    )
