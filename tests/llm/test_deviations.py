import math

import pytest

from synweave.llm.deviations import compute_exact_sums, with_deviation

INT64_MAX = 2**63 - 1
SQRT_INT64_MAX = math.isqrt(INT64_MAX)
MALFORMED_VECTORS = [None, [], [1], [1, None], [1, 2, 3]]

CASES = {
    "small": [[1, -5], [2, 7], [2, 7], [-9, 0]],
    "sums beyond 64 bits": [[INT64_MAX - n, n * n - INT64_MAX] for n in range(7)],
    "just within 64 bits": [[0, 0], [SQRT_INT64_MAX, 0]],
    "just beyond 64 bits": [[0, 0], [SQRT_INT64_MAX + 1, 0]],
    "wrapping to zero": [[0, 0], [2**32, 0]],
    "opposite ends": [[INT64_MAX, 0]] * 3 + [[-INT64_MAX, 0]],
    "none": [],
}


@pytest.mark.parametrize("name", CASES)
def test_deviations_match_arbitrary_precision_reference(frame, name):
    vectors = CASES[name]
    sums = [sum(vector[dim] for vector in vectors) for dim in range(2)]
    exact = [
        sum((len(vectors) * x - s) ** 2 for x, s in zip(vector, sums))
        for vector in vectors
    ]
    expected = [value if value <= INT64_MAX else None for value in exact] + [
        None
    ] * len(MALFORMED_VECTORS)

    rows = [(n, vector, "old") for n, vector in enumerate(vectors + MALFORMED_VECTORS)]
    df = frame(rows, "v INT, embedding ARRAY<BIGINT>, deviation STRING").repartition(2)
    assert compute_exact_sums(df, 2) == sums
    actual = with_deviation(df, len(vectors), sums).select("v", "deviation").collect()
    assert dict(actual) == dict(enumerate(expected))
