"""Shuffle size tests for word operators. Long words make each extra copy measurable."""

from itertools import permutations

import pytest

from synweave.operators import disambiguation
from tests.support import assert_same_rows, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")

LINKS_SCHEMA = "a STRING, b STRING"
WORD_BYTES = 1000
WORDS = [f"{n:02d}".ljust(WORD_BYTES, "x") for n in range(20)]


def test_sense_matching_avoids_shuffling_word_strings(frame):
    entries = [(word, 0, neighbour, 1.0) for word, neighbour in permutations(WORDS, 2)]
    matches = disambiguation.choose_senses_by_plain_context(
        frame(entries, "sense_contexts")
    )
    assert measure_shuffle_bytes(matches) < 10 * WORD_BYTES * len(entries)
    assert_same_rows(
        matches.collect(), [(*entry[:3], 0, 1.0, 18 / 19) for entry in entries]
    )
