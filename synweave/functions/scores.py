"""Weights and scores: validity, comparison and the choice of a best one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores compare at nine decimals, so that the order of a floating-point sum decides nothing.
SCORE_SCALE = 1e9

# A class must gather more than this to win a vote; otherwise the voter takes the null class.
WINNING_TOTAL = -1.0


def is_finite(weight: Column | str) -> Column:
    """True for a number; false for NaN and the infinities; null for null."""
    return F.abs(weight) < float("inf")


def round_score(score: Column) -> Column:
    """The score rounded to nine decimals."""
    return F.rint(score * SCORE_SCALE) / SCORE_SCALE


def argmax(score: Column, choice: Column | str, *carried: Column | str) -> Column:
    """Aggregate to a struct with the ``choice`` of highest score and its ``carried`` columns.

    Ties go to the smallest choice, null first. Being a plain minimum, it is computed partially
    before the shuffle, however large the group.
    """
    return F.min(F.struct((-score).alias("negated_score"), choice, *carried))


def l2_norm_sql(component: str) -> str:
    """SQL that aggregates a Euclidean length. Extreme components are scaled before squaring."""

    def scaled_by(factor: str) -> str:
        return f"sqrt(sum(pow(({component}) * {factor}, 2))) / {factor}"

    largest = f"max(abs({component}))"
    return (
        f"CASE WHEN {largest} > 1e140 THEN {scaled_by('1e-200')}"
        f" WHEN {largest} < 1e-140 THEN {scaled_by('1e200')} ELSE {scaled_by('1')} END"
    )


def pair_count(size: Column) -> Column:
    """The number of unordered pairs among ``size`` things."""
    return F.shiftright(size * (size - 1), 1)


def sum_or_zero(value: Column | str) -> Column:
    """A sum that is 0 where there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0))
