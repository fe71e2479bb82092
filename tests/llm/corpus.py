"""Synthetic test documents and reference implementations for validating the operators."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "north": "th er wh ing st ea ly nd".split(),
    "south": "ció ña os ll ez do rr ja".split(),
    "east": "ка ро ж ный ст во ще ль".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  words",
    "\x00",
    "É É É É",
    "😀 " * 5,
    "a b c d",
]


def generate_text(seed: int, words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def components(items: Sequence, is_linked: Callable) -> list[int]:
    """Return the smallest index in each item's connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
