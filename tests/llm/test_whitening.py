import numpy as np
import pytest

from synweave.llm.eigen import refine_once, refined_eigh
from synweave.llm.queries import whitened_components
from synweave.llm.whitening import fit_whitening, identity_error, with_whitened
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
QUANTISED_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"

SPECTRA = {
    "apart": np.arange(1.0, 65),
    "graded": np.logspace(0, -14, 64),
    "clusters in clusters": np.array(
        [5, 1, 1 + 1e-8, 1 + 2e-8, 1 + 2e-8 + 1e-12, 3, 3 + 1e-6]
    ),
    "one cluster": 1 + 1e-10 * np.arange(40),
    "repeated": np.array([2.0] * 10 + [1.0] * 10 + [0.0] * 10),
    "all equal": np.full(8, 3.0),
    "zero": np.zeros(3),
    "huge": 1e200 * np.arange(1.0, 9),
    "single": np.array([4.0]),
    "wide": np.random.default_rng(0).exponential(size=300),
}


def make_matrix_with_spectrum(spectrum, seed):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
    )
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    spectrum = SPECTRA[name]
    scale = spectrum.max() or 1
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(spectrum, seed)
        eigenvalues, eigenvectors = refined_eigh(matrix)
        assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= 1e-13 * scale
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= 1e-13 * scale
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            <= 1e-13
        )


def test_refinement_resolves_eigenvalues_too_close_for_single_precision():
    matrix, basis = make_matrix_with_spectrum(
        np.array([9, 1 + 2e-9, 1 + 1e-9, 1, 0.5]), seed=1
    )
    float32_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors[:, ::-1]
    assert np.abs((float32_vectors.T @ basis).diagonal()).min() < 0.99
    assert np.abs((refined_eigh(matrix)[1].T @ basis).diagonal()).min() > 1 - 1e-9


def test_refinement_converges_quadratically():
    matrix, _ = make_matrix_with_spectrum(np.arange(1.0, 9), seed=2)
    initial_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(
        np.float64
    )
    refined_vectors, error_before = refine_once(matrix, initial_vectors, noise=0)
    _, error_after = refine_once(matrix, refined_vectors, noise=0)
    assert 1e-8 < error_before < 1e-5 and error_after < 100 * error_before**2


def test_whitening_with_large_mean_matches_numpy_reference(frame):
    rng = np.random.default_rng(3)
    samples = np.floor(rng.normal(size=(200, 40)) @ rng.normal(size=(40, 40))).astype(
        np.int64
    )
    samples[-1] = samples[0]
    rows = [
        *enumerate((samples + 10**12).tolist()),
        (900, None),
        (901, [1, None] * 20),
        (902, [5]),
    ]
    result = whitened_components(
        frame(rows, QUANTISED_SCHEMA).repartition(3)
    ).toPandas()
    result = result.sort_values(["vec_id", "component"])

    centred = samples - samples.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 200)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]
    whitened = result.whitened.to_numpy().reshape(200, 32)
    assert np.allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    assert np.allclose(
        result.explained[:32], eigenvalues[:-33:-1] / eigenvalues.sum(), rtol=1e-12
    )
    scaled_deviations = 200 * samples - samples.sum(axis=0)
    assert list(result.deviation[::32]) == list((scaled_deviations**2).sum(axis=1))
    assert list(result.component[:32]) == list(range(1, 33))
    assert set(result.n) == {200} and 0 < result.identity_error.max() < 1e-12


def test_whitening_skips_invalid_vectors_and_preserves_other_columns(frame):
    valid = [[0.0, 0.0, 0.1], [2.0, 0.0, 0.1], [0.0, 2.0, 0.1], [2.0, 2.0, 0.1]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [float("nan"), 0.0, 0.0],
        [float("-inf"), 0.0, 0.0],
    ]
    schema = f"{VECTORS_SCHEMA}, v INT, computed INT, whitened INT"
    vectors_df = frame([(None, vector, 1, 2, 3) for vector in invalid + valid], schema)
    whitening = fit_whitening(vectors_df)
    assert whitening.moments.count == 4 and np.allclose(whitening.variances, [1, 1])

    whitened_df = with_whitened(vectors_df, whitening)
    sizes = collect_sorted_rows(
        whitened_df.selectExpr("v", "computed", "array_size(whitened)")
    )
    assert sizes == [(1, 2, None)] * 6 + [(1, 2, 2)] * 4
    assert identity_error(whitened_df) < 1e-14


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4], [3, 4]]])
def test_vectors_without_variance_have_no_components(frame, vectors):
    assert (
        collect_sorted_rows(
            whitened_components(frame(enumerate(vectors), QUANTISED_SCHEMA))
        )
        == []
    )
