"""Synset induction settings, validated before any job runs."""

from collections.abc import Sequence
from dataclasses import dataclass

WEIGHTINGS = ("TOP", "DIST_LOG", "DIST_NOLOG")
CONVERGENT_MODES = ("in_turn", "by_colours", "in_halves")
GLOBAL_MODES = ("simultaneous", *CONVERGENT_MODES)
DUPLICATE_EDGE_POLICIES = ("keep", "sum", "max")
DEFAULT_STEPS = 10


def check_choice(option: str, value: str, allowed: Sequence[str]) -> None:
    if value not in allowed:
        raise ValueError(
            f"unknown {option} {value!r}: choose one of {', '.join(allowed)}"
        )


def check_steps(steps: int) -> None:
    if not isinstance(steps, int) or steps < 0:
        raise ValueError(
            f"a step limit must be a whole number of at least 0, not {steps!r}"
        )


@dataclass(frozen=True)
class InductionSettings:
    """Settings for word sense induction (local) and clustering senses into synsets (global).

    Attributes:
        local_steps: Maximum label propagation iterations over each word's neighbourhood.
        local_weighting: Vote weighting scheme within a neighbourhood, one of ``WEIGHTINGS``.
        global_steps: Label propagation iterations over the sense graph.
        global_weighting: Vote weighting scheme in the sense graph.
        global_mode: ``simultaneous`` updates all labels synchronously, which is the cheapest;
            ``in_turn`` updates them sequentially, so that two senses linked only to each other
            merge instead of oscillating; ``by_colours`` does the same in an order that suits
            large graphs without dense clusters; ``in_halves`` approximates it by updating half
            of the senses at a time, which costs least on a very large graph.
        repeats: How to handle duplicate edges: ``keep`` counts each in votes and degrees, while
            ``sum`` and ``max`` first merge them into one edge with the aggregated weight.
        split_unattached: Assign each unclustered neighbour its own sense, instead of one shared
            fallback sense per word.
    """

    local_steps: int = DEFAULT_STEPS
    local_weighting: str = "TOP"
    global_steps: int = DEFAULT_STEPS
    global_weighting: str = "TOP"
    global_mode: str = "simultaneous"
    repeats: str = "keep"
    split_unattached: bool = False

    def __post_init__(self) -> None:
        check_steps(self.local_steps)
        check_steps(self.global_steps)
        check_choice("weighting", self.local_weighting, WEIGHTINGS)
        check_choice("weighting", self.global_weighting, WEIGHTINGS)
        check_choice("global mode", self.global_mode, GLOBAL_MODES)
        check_choice("rule for repeats", self.repeats, DUPLICATE_EDGE_POLICIES)


DEFAULT_SETTINGS = InductionSettings()
