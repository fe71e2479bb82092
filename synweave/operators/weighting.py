"""Damping of edge weights by target degree, so that hubs don't dominate their neighbours.

``TOP`` leaves the weight unchanged, ``DIST_LOG`` divides it by ``ln(degree + 1)`` and
``DIST_NOLOG`` by the degree. Both damped weightings drop edges whose target has no outgoing edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.joins import hub_join
from synweave.settings import WEIGHTINGS, check_choice


def with_target_degree(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``target_degree``, the out-degree of ``v``; null if it has no outgoing edges.

    An optional ``copies`` column gives each edge's multiplicity. ``by`` identifies separate graphs.
    """
    count = F.sum("copies") if "copies" in edges.columns else F.count("*")
    degrees = edges.groupBy(*by, F.col("u").alias("v")).agg(
        count.alias("target_degree")
    )
    return hub_join(edges, degrees, [*by, "v"], "left")


def voting_weight(weighting: str) -> Column:
    """Compute the vote weight from ``weight`` and ``target_degree``; null for dropped edges."""
    check_choice("weighting", weighting, WEIGHTINGS)
    weight = F.col("weight")
    degree = F.col("target_degree")
    if weighting == "TOP":
        return weight
    return weight / (F.log(degree + 1) if weighting == "DIST_LOG" else degree)


def reweight(edges: DataFrame, weighting: str) -> DataFrame:
    """Replace each edge's ``weight`` with its vote weight under the given weighting."""
    vote_weight = voting_weight(weighting)
    if weighting == "TOP":
        return edges
    with_degree = with_target_degree(edges).filter(F.col("target_degree").isNotNull())
    return with_degree.withColumn("weight", vote_weight).select(*edges.columns)


def reweight_each(
    edges: DataFrame, weightings: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one copy of the graph per weighting, identified by the ``weighting`` column."""
    weight_structs = (
        F.struct(F.lit(name).alias("weighting"), voting_weight(name).alias("weight"))
        for name in weightings
    )
    exploded = with_target_degree(edges, by).select(
        *by, "u", "v", F.inline(F.array(*weight_structs))
    )
    return exploded.filter(F.col("weight").isNotNull())
