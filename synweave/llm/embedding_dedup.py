"""Find near-duplicate embeddings: vectors with the same label and high cosine similarity.

Vectors within half the threshold angle of a common direction are all linked to each other. This
*core* of a dense group can therefore be verified with one cosine per vector instead of per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synweave.llm.batches import with_computed_columns
from synweave.llm.candidates import (
    assign_candidate_tiles,
    canonical_node_id,
    explode_partner_links,
    filter_shared_buckets,
    find_spanning_partners,
    split_tile_sides,
    with_component_aggregates,
)
from synweave.llm.columns import hash128, let
from synweave.llm.cross_polytope import CrossPolytopeHash, l2_normalise
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.scratch import materialize, materialize_result

MIN_COSINE = 0.98

# A group is dense if at least this many nodes share its leader. Its centroid is estimated from a
# sample of about this size. The choice of centroid affects cost but never causes false positives.
DENSE_GROUP_NODES = 64

# Sample size for tuning bucket granularity. All vectors are then assigned to buckets.
SAMPLE_VECTORS = 1000

_DENSE_GROUP_KEYS = ("leader", "label", "dimension")
_ROUNDING_MARGIN = 1e-9


@materialize_result
def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = 1e-4,
    probes: int = 6,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension that share a cross-polytope bucket are linked if their
    double-precision cosine similarity is at least ``min_cosine``. The false negative rate is about
    ``miss_rate`` at the threshold, much lower for closer pairs, and zero for identical vectors.
    ``n_links`` counts the other rows linked directly. ``component_id`` is the minimum id in the
    connected component, and ``kept`` flags the rows with that id.

    A row is invalid and has no links if its label is null, or its vector is null, empty, zero or
    has a null or non-finite element. Duplicate rows are linked to each other. Valid rows with the
    same id belong to the same component. ``component_id`` is null only if every id in the component
    is null. Extra columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1 and 1 <= probes <= 64):
        raise ValueError(
            "need 0 < min_cosine <= 1, 0 < miss_rate < 1 and 1 to 64 probes"
        )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed = vectors.select("vec_id", "label", "embedding").withColumn(
        "digest", F.when(is_valid, hash128("label", "embedding"))
    )
    nodes = materialize(
        keyed.filter(F.col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(canonical_node_id("vec_id"), F.count("*").alias("copies"))
        .withColumn("dimension", F.size("embedding"))
    )
    n_nodes, dimension = nodes.agg(F.count("*"), F.max("dimension")).first()
    sampled = (
        nodes.filter(F.col("dimension") == dimension)
        .orderBy("digest")
        .limit(SAMPLE_VECTORS)
    )
    sample = (
        _to_unit_matrix(sampled.toArrow()["embedding"].combine_chunks())
        if n_nodes
        else None
    )
    lsh_params = min_cosine, miss_rate, probes
    hasher = CrossPolytopeHash.for_corpus(n_nodes, dimension or 1, *lsh_params, sample)
    members = filter_shared_buckets(_assign_buckets(nodes, hasher))
    cores = _find_dense_cores(
        members.select("node", "leader").distinct(), nodes, min_cosine
    )
    core_nodes = cores.selectExpr("node", "true AS settled").distinct()
    members = members.join(core_nodes, "node", "left").fillna(False, "settled")
    tiles = assign_candidate_tiles(members.withColumn("weight", F.lit(1))).join(
        nodes, "node"
    )
    verified = materialize(
        _verified(tiles, min_cosine).unionByName(_build_core_links(cores))
    )

    duplicate_counts = nodes.select(
        "digest", "node", (F.col("copies") - 1).alias("n_links")
    )
    by_node = duplicate_counts.unionByName(verified.drop("partners")).groupBy(
        "digest", "node"
    )
    link_counts = by_node.agg(F.sum("n_links").alias("n_links"))
    valid = hub_join(keyed.select("vec_id", "digest"), link_counts, ["digest"]).drop(
        "digest"
    )
    grouped = with_component_aggregates(
        valid, explode_partner_links(verified), component_id=F.min("vec_id")
    )
    invalid = keyed.filter(F.col("digest").isNull()).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    all_rows = grouped.select("vec_id", "n_links", "component_id").union(invalid)
    return all_rows.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _assign_buckets(nodes: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Return a ``(bucket, node)`` row for each bucket that a vector probes."""

    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            dimensions = batch.value_lengths().to_numpy()
            keys = np.empty((len(batch), hasher.tables * hasher.probes), np.int64)
            for dimension in np.unique(dimensions):
                mask = dimensions == dimension
                keys[mask] = hasher.buckets(_to_unit_matrix(batch.filter(mask)))
            yield (list(keys),)

    hashed = with_computed_columns(
        nodes, "embedding", compute_keys, "keys ARRAY<BIGINT>"
    )
    node_keys = materialize(hashed.select("node", "label", "dimension", "keys"))
    exploded = node_keys.withColumn("key", F.explode("keys"))
    return exploded.select(
        F.xxhash64("label", "dimension", "key").alias("bucket"), "node"
    )


@materialize_result
def _find_dense_cores(
    followers: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the vectors within half the threshold angle of their dense group's centroid."""
    dense_groups = materialize(
        followers.groupBy("leader").count().filter(F.col("count") >= DENSE_GROUP_NODES)
    )
    dense_nodes = hub_join(followers, dense_groups, ["leader"]).join(nodes, "node")
    sampled = dense_nodes.filter(
        F.pmod(F.xxhash64("node"), F.col("count")) < DENSE_GROUP_NODES
    )
    vector_sum = F.aggregate(
        F.collect_list("unit"),
        F.array_repeat(F.lit(0.0), F.col("dimension")),
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
    normalised = sampled.withColumn("unit", _l2_normalise_column("embedding"))
    centroids = materialize(
        normalised.groupBy(*_DENSE_GROUP_KEYS).agg(vector_sum.alias("centre"))
    )

    with_centroids = hub_join(dense_nodes, centroids, _DENSE_GROUP_KEYS, "left")
    threshold = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    is_close = _dot(_l2_normalise_column("embedding"), "centre") > threshold * F.sqrt(
        _dot("centre", "centre")
    )
    flagged = with_centroids.select(
        *_DENSE_GROUP_KEYS,
        "digest",
        "node",
        "copies",
        is_close.eqNullSafe(True).alias("is_close")
    )
    # Vectors with the same id form one node, which is in a core only if all of them qualify.
    all_close = F.bool_and("is_close").over(Window.partitionBy("node"))
    return flagged.withColumn("is_close", all_close).filter("is_close").drop("is_close")


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Build the rows that ``_verified`` would return if each core were a tile."""
    with_totals = with_group_aggregates(
        cores, _DENSE_GROUP_KEYS, vectors=F.sum("copies"), first_node=F.min("node")
    )
    return with_totals.selectExpr(
        "digest", "node", "vectors - copies AS n_links", "array(first_node) AS partners"
    )


def _verified(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs, returning ``n_links`` and ``partners`` per vector and tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = split_tile_sides(tile)
        unit_vectors = _to_unit_matrix(tile["embedding"].combine_chunks())
        copies = tile["copies"].to_numpy()
        linked = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
            left[:, None] != right
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[right] = copies[left] @ linked
        n_links[left] = linked @ copies[right]
        link_columns = {
            "n_links": n_links,
            "partners": find_spanning_partners(tile, linked),
        }
        return pa.table({"digest": tile["digest"], "node": tile["node"]} | link_columns)

    schema = (
        "digest STRUCT<high: BIGINT, low: BIGINT>, node BIGINT, n_links BIGINT, "
        "partners ARRAY<BIGINT>"
    )
    return tiles.groupBy("tile", "label", "dimension").applyInArrow(verify_tile, schema)


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _l2_normalise_column(vector: str) -> Column:
    """Scale an array column to unit length, as ``l2_normalise`` does for NumPy arrays."""

    def divide(values: Column | str, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: F.transform(values, lambda value: value / scale)
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _to_unit_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a float64 matrix with L2-normalised rows."""
    return l2_normalise(
        embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    )
