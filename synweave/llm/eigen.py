"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition" (2018) and its second part on clustered eigenvalues (2019). Each iteration uses only
matrix products and doubles the number of correct digits.
"""

import numpy as np

MAX_ITERATIONS = 30

# Eigenvalues form a cluster if their gap is at most this multiple of their error.
CLUSTER_WIDTH = 20

_EPSILON = np.finfo(np.float64).eps


def refined_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace.
    """
    vectors = _estimate_eigenvectors(matrix, noise=_EPSILON * np.abs(matrix).max())
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    descending = np.argsort(-values, kind="stable")
    return values[descending], (vectors * signs)[:, descending]


def refine_once(
    matrix: np.ndarray, vectors: np.ndarray, noise: float
) -> tuple[np.ndarray, float]:
    """Return refined eigenvectors and the input vectors' error relative to the matrix norm."""
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    rotated = (rotated + rotated.T) / 2
    values = rotated.diagonal() / (1 - gram_residual.diagonal())
    norm = np.abs(values).max()
    error = np.linalg.norm(rotated - np.diag(values)) / norm + np.linalg.norm(
        gram_residual
    )

    labels = _cluster_eigenvalues(
        values, gap=norm * max(CLUSTER_WIDTH * error, np.sqrt(_EPSILON))
    )
    separated = labels[:, None] != labels
    # Gaps within a cluster are too small to divide by, so its vectors are only orthogonalised.
    correction = gram_residual / 2
    np.divide(
        rotated + values * gram_residual,
        values - values[:, None],
        out=correction,
        where=separated,
    )
    vectors = vectors + vectors @ correction

    for members in (labels == label for label in range(labels.max() + 1)):
        if 1 < members.sum() < len(matrix):
            basis = vectors[:, members]
            block = basis.T @ (matrix @ basis - values[members].mean() * basis)
            vectors[:, members] = basis @ _estimate_eigenvectors(
                (block + block.T) / 2, noise
            )
    return vectors, error


def _estimate_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Estimate eigenvectors in single precision and refine them until they converge.

    The matrix is shifted and scaled first so that single precision can resolve its eigenvalue gaps.
    """
    identity = np.eye(len(matrix))
    centred = matrix - matrix.diagonal().mean() * identity
    scale = np.abs(centred).max()
    if scale <= noise:
        return identity
    scaled = centred / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_ITERATIONS):
        refined, error = refine_once(scaled, vectors, max(noise / scale, _EPSILON))
        if error <= 8 * len(matrix) * max(noise / scale, _EPSILON) and _is_orthonormal(
            vectors
        ):
            return vectors
        vectors = refined
    raise ArithmeticError(
        f"the eigenvectors did not settle: their error is still {error:.1e}"
    )


def _is_orthonormal(vectors: np.ndarray) -> bool:
    gram_residual = vectors.T @ vectors - np.eye(len(vectors))
    return np.linalg.norm(gram_residual) <= 8 * len(vectors) * _EPSILON


def _cluster_eigenvalues(values: np.ndarray, gap: float) -> np.ndarray:
    """Return cluster labels, splitting where adjacent sorted values differ by more than ``gap``."""
    order = np.argsort(values)
    labels = np.empty(len(values), int)
    labels[order] = np.cumsum(np.diff(values[order], prepend=values.min()) > gap)
    return labels
