"""Consecutive row numbering in a given order, without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.operators.joins import with_group_aggregates
from synweave.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    partition_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, counting from ``start`` in the given order.

    Rows are range-partitioned, sorted and indexed within each partition. They are materialized
    before the partition sizes are read, so task retries can't change the numbering. Spark collects
    a sample of the sort keys to choose the range boundaries. If the keys can be large, pass a
    compact ``partition_by`` whose ordering is consistent with ``order_by``.
    """
    if partition_by:
        sorted_df = df.repartitionByRange(*partition_by).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )


def number_rows_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers per group as ``output_col``. Groups may span many partitions."""
    numbered_df = number_rows(df, [*keys, *order_by], output_col)
    with_group_min = with_group_aggregates(numbered_df, keys, _first=F.min(output_col))
    return with_group_min.withColumn(
        output_col, F.col(output_col) - F.col("_first")
    ).drop("_first")
