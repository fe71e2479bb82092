"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The vectors are never shuffled. Each task computes the Gram matrix of its centred vectors, and these
matrices are summed row by row. Only the resulting d-by-d matrix is decomposed on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    with_computed_columns,
)
from synweave.llm.eigen import refined_eigh

_MATRIX_ROW_SCHEMA = "row INT, values ARRAY<DOUBLE>"
_SUMMARY_SCHEMA = (
    "vectors BIGINT, total ARRAY<DOUBLE>, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class Moments:
    """The count, mean (``origin + offset``) and covariance of a set of vectors.

    The mean is stored in two parts to avoid losing precision when the vectors are far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform and the ``moments`` of its training data.

    The columns of ``components`` are unit vectors, ordered by descending ``variances``.
    """

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and all its entries are finite. Never null."""
    all_finite = F.forall(
        vector, lambda entry: F.abs(entry.cast("double")) < float("inf")
    )
    return (all_finite & (F.size(vector) > 0)).eqNullSafe(True)


def extract_valid_vectors(
    vectors: pa.ListArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of length ``dimension``, and those vectors as a matrix."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    is_valid = (lengths == dimension) & (lengths > 0)
    # Null entries are converted to NaN.
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    is_valid[is_valid] = (
        np.isfinite(entries).reshape(is_valid.sum(), dimension).all(axis=1)
    )
    return is_valid, _to_matrix(vectors.filter(is_valid), dimension)


def fit_whitening(
    df: DataFrame, components: int = 32, column: str = "embedding"
) -> Whitening:
    """Fit up to ``components`` principal components to all valid vectors of the most common length.

    Ties go to the greatest length. Duplicate rows are all counted, and the population covariance
    is used. Zero-variance directions can't be whitened and are dropped, so fewer than two distinct
    vectors yield no components. The order of components with equal variance is unspecified.
    """
    if components < 1:
        raise ValueError(f"at least one component must be asked for, not {components}")
    moments = compute_moments(df, column)
    dimension = len(moments.origin)
    if not dimension:
        return Whitening(moments, np.zeros((0, 0)), np.zeros(0))
    variances, eigenvectors = refined_eigh(moments.covariance)
    tolerance = 4 * dimension * np.finfo(np.float64).eps * abs(variances[0])
    n_components = min(components, np.count_nonzero(variances > tolerance))
    return Whitening(moments, eigenvectors[:, :n_components], variances[:n_components])


def with_whitened(
    df: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, which is null for vectors that are invalid or have the wrong dimension.

    All rows and other columns are preserved. An existing ``whitened`` column is overwritten.
    """
    origin = whitening.moments.origin
    offset = whitening.moments.offset
    sc = df.sparkSession.sparkContext
    projection = sc.broadcast(whitening.components / np.sqrt(whitening.variances))

    def whiten(batches: Iterator[pa.Array]) -> Iterator[list]:
        for vectors in batches:
            is_valid, matrix = extract_valid_vectors(vectors, len(origin))
            whitened = (matrix - origin - offset) @ projection.value
            list_offsets = pa.array(
                sizes_to_offsets(is_valid * whitened.shape[1]), pa.int32()
            )
            yield [
                pa.ListArray.from_arrays(
                    list_offsets, whitened.ravel(), mask=pa.array(~is_valid)
                )
            ]

    input_col = F.col(column).cast("array<double>")
    return with_computed_columns(df, input_col, whiten, "whitened ARRAY<DOUBLE>")


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the moments of the vectors that ``fit_whitening`` uses.

    Takes two passes: one for an approximate mean, and one for the centred Gram matrix.
    """
    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(F.col(column).cast("array<double>").alias("v"))
    origin = _approximate_mean(vectors)
    size = len(origin) + 1
    if size == 1:
        return Moments(0, origin, origin, np.zeros((0, 0)))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            _, matrix = extract_valid_vectors(batch["v"], size - 1)
            # Append a column of ones so that the Gram matrix also holds the sums and the count.
            centred = np.ones((len(matrix), size))
            centred[:, :-1] = matrix - origin
            gram += centred.T @ centred
        yield _to_record_batch(np.arange(size), gram)

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, size))
        for batch in batches:
            row = batch["row"][0].as_py()
            total = total + _to_matrix(batch["values"], size).sum(axis=0)
        yield _to_record_batch([row], total)

    partial = vectors.mapInArrow(compute_partial_gram, _MATRIX_ROW_SCHEMA)
    summed = (
        partial.groupBy("row")
        .applyInArrow(sum_rows, _MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("row")
    )
    gram = _to_matrix(summed["values"].combine_chunks(), size)
    count = gram[-1, -1]
    offset = gram[-1, :-1] / count
    covariance = gram[:-1, :-1] / count - np.outer(offset, offset)
    return Moments(int(count), origin, offset, (covariance + covariance.T) / 2)


def _approximate_mean(vectors: DataFrame) -> np.ndarray:
    """Return the mean of the vectors of the most common length, exact for constant dimensions."""
    entries = vectors.mapInArrow(_summarise_batches, _SUMMARY_SCHEMA).selectExpr(
        "vectors",
        "size(total) AS length",
        "posexplode(arrays_zip(total, low, high)) AS (place, x)",
    )
    means = entries.groupBy("length", "place").agg(
        F.expr(
            "IF(min(x.low) = max(x.high), min(x.low), sum(x.total) / sum(vectors)) AS mean"
        ),
        F.expr("sum(vectors) AS vectors"),
    )
    mean_vector = F.expr("sort_array(collect_list((place, mean))).mean AS mean")
    by_length = means.groupBy("vectors", "length").agg(mean_vector)
    most_common = by_length.orderBy(F.desc("vectors"), F.desc("length")).first()
    return np.array(most_common["mean"] if most_common else [])


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count, sum, minimum and maximum of the valid vectors per batch and length."""
    for batch in batches:
        for length in batch["v"].value_lengths().drop_null().unique().to_pylist():
            _, matrix = extract_valid_vectors(batch["v"], length)
            if len(matrix):
                summary = (
                    len(matrix),
                    matrix.sum(axis=0),
                    matrix.min(axis=0),
                    matrix.max(axis=0),
                )
                names = ["vectors", "total", "low", "high"]
                yield pa.record_batch([[value] for value in summary], names)


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _to_record_batch(
    row_indices: np.ndarray | list[int], matrix: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": pa.array(row_indices, pa.int32()), "values": list(matrix)}
    )
