"""Cleaning, validating, repairing and comparing word graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import is_finite, sum_or_zero
from synweave.operators.joins import hub_join, union_by_name
from synweave.scratch import materialize


def filter_valid_edges(
    edges: DataFrame, endpoints: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Return edges with non-null endpoints and a finite weight, keeping duplicates and self-loops."""
    source, target = (F.col(endpoint) for endpoint in endpoints)
    typed_edges = edges.withColumn("weight", F.col("weight").cast("double"))
    return typed_edges.filter(
        source.isNotNull() & target.isNotNull() & is_finite("weight")
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by ``(src, dst)``, keeping the maximum weight."""
    return edges.groupBy("src", "dst").agg(F.max("weight").alias("weight"))


def aggregate_duplicate_edges(edges: DataFrame) -> DataFrame:
    """Compute ``copies``, ``weight_sum``, ``weight_max`` and ``conflicting`` per directed pair.

    Votes use the sum and contexts use the maximum weight. ``conflicting`` flags duplicates whose
    weights differ.
    """
    return edges.groupBy("src", "dst").agg(
        F.count("*").alias("copies"),
        F.sum("weight").alias("weight_sum"),
        F.max("weight").alias("weight_max"),
        (F.min("weight") != F.max("weight")).alias("conflicting"),
    )


def with_sorted_endpoints(
    edges: DataFrame, endpoints: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Add a direction-independent key: the smaller endpoint as ``a`` and the larger as ``b``."""
    return edges.withColumns({"a": F.least(*endpoints), "b": F.greatest(*endpoints)})


def to_undirected_links(
    edges: DataFrame, endpoints: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Return the distinct undirected links ``a < b``, dropping self-loops and null endpoints."""
    non_loop_edges = edges.filter(F.col(endpoints[0]) != F.col(endpoints[1]))
    return with_sorted_endpoints(non_loop_edges, endpoints).select("a", "b").distinct()


def to_bidirectional_edges(
    links: DataFrame, endpoints: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Explode each link ``(a, b)`` into one edge per direction, preserving its other columns."""
    directions = F.array(
        F.struct(F.col("a").alias(endpoints[0]), F.col("b").alias(endpoints[1])),
        F.struct(F.col("b").alias(endpoints[0]), F.col("a").alias(endpoints[1])),
    )
    return links.select(F.inline(directions), *links.drop("a", "b").columns)


def link_degrees(links: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` for every node that appears in a link."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
    return nodes.groupBy("node").agg(F.count("*").alias("degree"))


def induced_subgraph(
    edges: DataFrame, words: DataFrame, endpoints: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Return the edges with both endpoints in the single-column DataFrame ``words``."""
    words = materialize(words.distinct())
    subgraph = edges
    for endpoint in endpoints:
        subgraph = hub_join(subgraph, words.toDF(endpoint), [endpoint], "left_semi")
    return subgraph.select(*edges.columns)


def count_word_mentions(edges: DataFrame) -> DataFrame:
    """Count each non-null word's occurrences in ``src`` and ``dst`` as ``(word, mentions)``."""
    words = edges.select(F.explode(F.array("src", "dst")).alias("word")).dropna()
    return words.groupBy("word").agg(F.count("*").alias("mentions"))


def degree_profile(edges: DataFrame) -> DataFrame:
    """Compute each word's out-degree, in-degree, distinct target count and total outgoing weight."""
    endpoint_rows = aggregate_duplicate_edges(edges).select(
        F.posexplode(F.array("src", "dst")).alias("end", "word"), "copies", "weight_sum"
    )
    is_outgoing = F.col("end") == 0
    return endpoint_rows.groupBy("word").agg(
        sum_or_zero(F.when(is_outgoing, F.col("copies"))).alias("out_degree"),
        sum_or_zero(F.when(~is_outgoing, F.col("copies"))).alias("in_degree"),
        F.count_if(is_outgoing).alias("neighbours"),
        F.round(sum_or_zero(F.when(is_outgoing, F.col("weight_sum"))), 6).alias(
            "out_weight"
        ),
    )


def find_one_way_pairs(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, copies)`` for each pair with no reverse edge, ignoring weights.

    The result is empty if and only if the graph is symmetric. A self-loop is its own reverse.
    """
    is_forward = F.col("src") < F.col("dst")
    links = (
        with_sorted_endpoints(edges.filter(F.col("src") != F.col("dst")))
        .groupBy("a", "b")
        .agg(F.count("*").alias("copies"), F.count_if(is_forward).alias("forward"))
    )
    only_forward = F.col("forward") == F.col("copies")
    return links.filter(only_forward | (F.col("forward") == 0)).select(
        F.when(only_forward, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(only_forward, F.col("b")).otherwise(F.col("a")).alias("dst"),
        "copies",
    )


def symmetry_summary(edges: DataFrame) -> DataFrame:
    """Return one row with counts of ``edges``, ``one_way`` pairs and ``dead_ends`` (sink nodes)."""
    links = (
        with_sorted_endpoints(edges)
        .groupBy("a", "b")
        .agg(
            F.expr("count_if(src <= dst) AS from_a"),
            F.expr("count_if(src > dst) AS from_b"),
        )
    )
    endpoint_rows = links.selectExpr(
        "a != b AS proper", "stack(2, a, from_a, b, from_b) AS (word, leaving)"
    )
    word_stats = endpoint_rows.groupBy("word").agg(
        F.sum("leaving").alias("edges"),
        F.expr("count_if(proper AND leaving = 0) AS one_way"),
    )
    return word_stats.agg(
        sum_or_zero("edges").alias("edges"),
        sum_or_zero("one_way").alias("one_way"),
        F.count_if(word_stats.edges == 0).alias("dead_ends"),
    )


def mark_dead_ends(pairs: DataFrame, graph: DataFrame) -> DataFrame:
    """Add a ``dead_end`` flag for targets with no outgoing edge in ``graph``, and so no senses."""
    sources = (
        graph.dropna(subset=["src", "dst"]).select(F.col("src").alias("dst")).distinct()
    )
    joined = hub_join(
        pairs, sources.withColumn("dead_end", F.lit(False)), ["dst"], "left"
    )
    return joined.select(*pairs.columns, F.col("dead_end").isNull().alias("dead_end"))


def symmetrise(edges: DataFrame) -> DataFrame:
    """Return one edge per direction for each linked pair, using the maximum weight across both.

    ``added`` flags the edges that were missing from the input.
    """
    links = (
        with_sorted_endpoints(edges)
        .groupBy("a", "b")
        .agg(
            F.max("weight").alias("weight"),
            F.bool_or(F.col("src") <= F.col("dst")).alias("forward"),
            F.bool_or(F.col("src") > F.col("dst")).alias("backward"),
        )
    )

    def build_edge(src: str, dst: str, exists_col: str) -> Column:
        endpoints = F.col(src).alias("src"), F.col(dst).alias("dst")
        return F.struct(*endpoints, "weight", (~F.col(exists_col)).alias("added"))

    directions = F.array(
        build_edge("a", "b", "forward"), build_edge("b", "a", "backward")
    )
    num_directions = F.when(F.col("a") == F.col("b"), 1).otherwise(2)
    return links.select(F.inline(F.slice(directions, 1, num_directions)))


def diff_graphs(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``reweighted`` directed pairs, with both weights."""
    combined = union_by_name(
        edges.select("src", "dst", F.col("weight").alias(weight_col))
        for edges, weight_col in ((old_edges, "old_weight"), (new_edges, "new_weight"))
    )
    pairs = combined.groupBy("src", "dst").agg(
        F.max("old_weight").alias("old_weight"), F.max("new_weight").alias("new_weight")
    )
    change_type = (
        F.when(F.col("old_weight").isNull(), "added")
        .when(F.col("new_weight").isNull(), "removed")
        .when(F.col("old_weight") != F.col("new_weight"), "reweighted")
    )
    changed = pairs.filter(change_type.isNotNull())
    return changed.select(
        "src", "dst", change_type.alias("change"), "old_weight", "new_weight"
    )
