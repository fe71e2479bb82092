"""Cheap estimates for sizing a run before it is started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import sum_or_zero
from synweave.operators.edges import to_bidirectional_edges, link_degrees
from synweave.operators.joins import hub_join, union_by_name, with_group_aggregates
from synweave.scratch import materialize, materialize_result

# HyperLogLog precision: the relative error is about 0.8% with 2^14 registers and 1.6% with 2^12.
PROFILE_SKETCH_BITS = 14
REACH_SKETCH_BITS = 12

QUANTILE_ACCURACY = 10_000

# Keeps the standard error of a degree band's inner link estimate below 1 / sqrt(2500), or 2%, of
# the true value or of the band's member count, whichever is larger.
EGO_SAMPLE_BUDGET = 2_500


def profile_dictionaries(edges: DataFrame) -> DataFrame:
    """Profile each ``dict_name`` in a single pass.

    Returns the edge count, approximate distinct word and pair counts, and weight quantiles.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), PROFILE_SKETCH_BITS)

    quantiles = F.percentile_approx("weight", [0.5, 0.99], QUANTILE_ACCURACY)
    return edges.groupBy("dict_name").agg(
        F.count("*").alias("edges"),
        F.hll_sketch_estimate(
            F.hll_union(build_sketch("src"), build_sketch("dst"))
        ).alias("words"),
        F.hll_sketch_estimate(build_sketch("src", "dst")).alias("pairs"),
        quantiles[0].alias("weight_p50"),
        quantiles[1].alias("weight_p99"),
    )


def estimate_ego_sizes(links: DataFrame) -> DataFrame:
    """Return ``words``, ``members`` and ``inner_links`` counts per degree ``band`` (1, 10, 100, ...).

    Inner links are estimated by counting common neighbours over a sample of links, each weighted
    by its inverse inclusion probability (Horvitz-Thompson). The sample size doesn't grow with the
    number of words.
    """
    links = materialize(links)
    band = F.rpad(F.lit("1"), F.length(F.col("degree").cast("string")), "0").cast(
        "bigint"
    )
    degrees = materialize(link_degrees(links).withColumn("band", band))

    edges = to_bidirectional_edges(links, ("node", "other"))
    wedges = materialize(
        hub_join(_sample_links(edges, degrees), edges, ["node"]).drop("node")
    )
    triangles = hub_join(
        wedges, edges.withColumnRenamed("node", "far_end"), ["far_end", "other"]
    )
    return (
        union_by_name([degrees, triangles.select("band", "chance")])
        .groupBy("band")
        .agg(
            F.count("degree").alias("words"),
            F.sum("degree").alias("members"),
            F.round(sum_or_zero(0.5 / F.col("chance")))
            .cast("bigint")
            .alias("inner_links"),
        )
    )


@materialize_result
def _sample_links(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Sample words, then their links, and return ``(band, chance, node, far_end)``.

    ``node`` is the lower-degree endpoint. In both stages the inclusion probability grows with the
    maximum number of triangles the item could contribute, so no single sampled item has much
    effect on its band's estimate.
    """

    def get_inclusion_prob(max_triangles: Column) -> Column:
        return F.least(EGO_SAMPLE_BUDGET * max_triangles / F.col("members"), F.lit(1.0))

    def hash_to_uniform(*columns: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)

    word_prob = get_inclusion_prob(F.pow("degree", 2))
    degrees_with_totals = with_group_aggregates(
        degrees, ["band"], members=F.sum("degree")
    )
    sampled_words = materialize(
        degrees_with_totals.filter(hash_to_uniform("node") < word_prob)
    )

    neighbour_degrees = degrees.selectExpr("node AS other", "degree AS other_degree")
    candidate_edges = hub_join(
        hub_join(edges, sampled_words, ["node"]), neighbour_degrees, ["other"]
    )
    link_prob = get_inclusion_prob(F.least("degree", "other_degree") - 1)
    return candidate_edges.filter(
        hash_to_uniform("node", "other") < link_prob / word_prob
    ).select(
        "band",
        link_prob.alias("chance"),
        F.expr("IF(degree <= other_degree, node, other) AS node"),
        F.expr("IF(degree <= other_degree, other, node) AS far_end"),
    )


def estimate_two_hop_reach(links: DataFrame) -> DataFrame:
    """Return each word's exact ``neighbours`` count and estimated ``reach`` within two hops.

    Builds a HyperLogLog sketch of each word and its neighbours, then merges the sketches of each
    word's neighbours. A path through a hub therefore costs one fixed-size sketch instead of the
    hub's whole neighbourhood.
    """
    edges = to_bidirectional_edges(materialize(links), ("word", "via"))
    neighbourhoods = edges.select(
        "via", F.explode(F.array("word", "via")).alias("near")
    )
    sketches = neighbourhoods.groupBy("via").agg(
        F.hll_sketch_agg(F.xxhash64("near"), REACH_SKETCH_BITS).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        hub_join(edges, sketches, ["via"])
        .groupBy("word")
        .agg(
            F.count("*").alias("neighbours"),
            F.greatest(estimate, F.count("*") + 1).alias("reach"),
        )
    )
