"""Exact distances of quantised vectors from their mean, using integer arithmetic.

Given ``n`` vectors with sum ``S``, the *deviation* of x is the squared L2 norm of ``n x - S``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import limit_arrow_batch_size, with_computed_columns
from synweave.llm.whitening import extract_valid_vectors


def compute_exact_sums(
    df: DataFrame, dimension: int, column: str = "embedding"
) -> list[int]:
    """Sum the valid vectors of this dimension without overflow. Return zeros if there are none."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(dimension, object)
        for batch in batches:
            _, matrix = extract_valid_vectors(batch["v"], dimension)
            # Sum the high and low 32 bits separately so that neither overflows within a batch.
            high = (matrix >> 32).sum(axis=0)
            low = (matrix & 0xFFFFFFFF).sum(axis=0)
            totals += (high.astype(object) << 32) + low.astype(object)
        partial_sums = pa.array(totals.tolist(), pa.decimal128(38))
        yield pa.record_batch({"place": np.arange(dimension), "total": partial_sums})

    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(F.col(column).cast("array<bigint>").alias("v"))
    by_index = vectors.mapInArrow(
        sum_partition, "place BIGINT, total DECIMAL(38)"
    ).groupBy("place")
    return [int(total) for _, total in sorted(by_index.sum("total").collect())]


def with_deviation(
    df: DataFrame, count: int, sums: Sequence[int], column: str = "embedding"
) -> DataFrame:
    """Add ``deviation``, given the vector ``count`` and the ``sums`` from ``compute_exact_sums``.

    The value is null if the vector is invalid, has a different dimension or its deviation overflows
    64 bits. All rows and other columns are preserved; an existing ``deviation`` column is replaced.
    """
    mean_parts = [divmod(total, max(count, 1)) for total in sums]
    mean, remainder = np.array(mean_parts, np.int64).reshape(-1, 2).T

    def compute_deviations(batches: Iterator[pa.Array]) -> Iterator[list]:
        for vectors in batches:
            is_valid, matrix = extract_valid_vectors(vectors, len(mean))
            centred = matrix - mean
            # Integer arithmetic wraps modulo 2**64, so use a float estimate to detect overflow.
            wrapped = np.square(count * centred - remainder).sum(axis=1)
            estimate = np.square(count * centred.astype(float) - remainder).sum(axis=1)
            in_range = (np.abs(matrix.astype(float) - mean) < 2.0**62).all(axis=1)
            deviations = np.zeros(len(vectors), np.int64)
            deviations[is_valid] = wrapped
            is_valid[is_valid] = in_range & (estimate < 1.5 * 2.0**63) & (wrapped >= 0)
            yield [pa.array(deviations, mask=~is_valid)]

    return with_computed_columns(
        df, F.col(column).cast("array<bigint>"), compute_deviations, "deviation BIGINT"
    )
