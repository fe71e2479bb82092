"""Candidate generation for exact similarity joins using prefix filtering (Bayardo et al., 2007).

Two sets can only be similar if their rarest shared item, together with all more frequent items, is
enough to reach the threshold in each set. Very frequent items, such as hub words, rarely pass this
filter, which avoids comparing the many sets that contain them. There are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.scratch import materialize

# Bounds are relaxed by this much so that rounding errors never drop a pair at the threshold.
TOLERANCE = 1e-8

# Buckets are salted into tiles of about this many rows, which can be joined in separate tasks.
TILE_ROWS = 500


def select_prefix_items(
    items: DataFrame, set_keys: Sequence[str], threshold: float, min_shared: int = 1
) -> DataFrame:
    """Select each set's prefix: the items that could be the rarest one shared with a similar set.

    ``items`` has the ``set_keys`` columns, each item's ``frequency`` across all sets, and its
    ``share``: its maximum contribution towards ``threshold``. The result adds ``reach``, the
    cumulative share of the set's items that are at least as frequent.
    """
    items = materialize(items.filter(F.col("frequency") > 1))
    # The window runs over a set's distinct frequencies. With n input rows there are at most
    # sqrt(2n) of them, so even the largest set has a small window partition.
    frequency_window = Window.partitionBy(*set_keys).orderBy(F.desc("frequency"))
    prefix_frequencies = (
        items.groupBy(*set_keys, "frequency")
        .agg(F.sum("share").alias("reach"), F.count("*").alias("depth"))
        .withColumns(
            {name: F.sum(name).over(frequency_window) for name in ("reach", "depth")}
        )
        .filter(
            (F.col("reach") >= threshold - TOLERANCE) & (F.col("depth") >= min_shared)
        )
    )
    return hub_join(items, prefix_frequencies.drop("depth"), [*set_keys, "frequency"])


def generate_candidate_pairs(
    entries: DataFrame, bucket: Sequence[str], member_col: str
) -> DataFrame:
    """Self-join materialized ``entries`` to pair the members of each bucket, smaller member first.

    Every column not in ``bucket`` is returned twice, with the suffixes ``_a`` and ``_b``.
    """
    with_sizes = with_group_aggregates(entries, bucket, _size=F.count("*")).filter(
        F.col("_size") > 1
    )
    num_tiles = F.ceil(F.col("_size") / TILE_ROWS)

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = (
            F.col(name).alias(name + suffix) for name in entries.drop(*bucket).columns
        )
        return with_sizes.select(*bucket, tile.alias("_tile"), *suffixed_cols)

    salted = build_join_side("_a", F.pmod(F.xxhash64(member_col), num_tiles))
    replicated = build_join_side("_b", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    pairs = salted.join(replicated, [*bucket, "_tile"]).drop("_tile")
    return pairs.filter(F.col(f"{member_col}_a") < F.col(f"{member_col}_b"))
