"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

A number is an array of ``(value, radix)`` digits. The digits at even and odd indices form the two
halves of a Feistel network. Each round derives a keyed hash from one half and adds it to the other,
digit by digit, modulo the radix. Every round is invertible, so the mapping is a bijection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from synweave.llm.columns import let

ROUNDS = 10


def make_digit(value: Column, radix: Column | int) -> Column:
    return F.struct(value, F.lit(radix)).cast("struct<value: bigint, radix: bigint>")


def permute(digits: Column, key: str, tweak: Column) -> Column:
    """Apply the permutation determined by ``key`` and ``tweak`` to ``digits``."""

    def apply_round(state: Column, round_no: Column) -> Column:
        def in_target_half(index: Column) -> Column:
            return index % 2 == round_no % 2

        def add_digest(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                shift = F.when(
                    in_target_half(index),
                    F.pmod(F.xxhash64(digest, index), digit.radix),
                )
                return make_digit(
                    (digit.value + shift.otherwise(0)) % digit.radix, digit.radix
                )

            return F.transform(state, shift_digit)

        source_half = F.filter(state.value, lambda _, i: ~in_target_half(i)).cast(
            "array<string>"
        )
        message = F.concat_ws("|", tweak, F.size(state), round_no, source_half)
        inner_hash = F.sha2(F.concat(F.lit(key), F.lit("|"), message), 256)
        return let(F.sha2(F.concat(F.lit(key), inner_hash), 256), add_digest)

    initial_state = digits.cast("array<struct<value: bigint, radix: bigint>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), initial_state, apply_round)
