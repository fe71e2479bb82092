"""Skew-tolerant joins for data where one key, such as a hub word, accounts for many of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hub_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation or a second join on the same key
    silently disables the optimization. Adding a hash of the key to the join keys gives this join a
    partitioning that no adjacent operator shares, and a cheaper sort. For outer, semi and anti
    joins only the left side can be split, so pass the skewed DataFrame as ``left``.
    """
    hash_expr = f"hash({_quote_columns(on)}) AS _route"
    left, right = (df.selectExpr("*", hash_expr) for df in (left, right))
    return left.join(right, ["_route", *on], how).drop("_route")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form groups too.

    Equivalent to an unbounded window, but avoids sending an entire group to one task.
    ``df`` is read twice.
    """
    group_key_expr = f"struct({_quote_columns(keys)}) AS _group"
    aggregated = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    joined = hub_join(
        df.selectExpr("*", group_key_expr),
        aggregated.selectExpr(group_key_expr, *aggregates),
        ["_group"],
    )
    return joined.drop("_group")


def intersect_set_pairs(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
) -> DataFrame:
    """Intersect each of the given pairs of sets without collecting any set into an array.

    ``left`` and ``right`` represent sets as rows of a key and an ``item``; ``pairs`` has both keys.
    The result has one row per pair and common item, with the other columns of all three inputs.
    Each pair expands its smaller set and looks the items up in the larger one, so the cost of a
    pair with a hub is bounded by its smaller side. The inputs are read several times and should be
    materialized.
    """
    left_sizes = left.groupBy(*left_key).agg(F.count("*").alias("_left_size"))
    right_sizes = right.groupBy(*right_key).agg(F.count("*").alias("_right_size"))
    pairs_with_sizes = hub_join(
        hub_join(pairs, left_sizes, left_key), right_sizes, right_key
    )
    left_is_smaller = F.col("_left_size") <= F.col("_right_size")

    left_items = hub_join(pairs_with_sizes.filter(left_is_smaller), left, left_key)
    right_items = hub_join(pairs_with_sizes.filter(~left_is_smaller), right, right_key)
    return (
        hub_join(left_items, right, [*right_key, "item"])
        .unionByName(hub_join(right_items, left, [*left_key, "item"]))
        .drop("_left_size", "_right_size")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)
