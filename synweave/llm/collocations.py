"""Mine collocations: frequent phrases whose parts rarely occur separately."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synweave.llm.phrase_counts import PhraseCounts, count_phrases
from synweave.operators.joins import hub_join
from synweave.scratch import materialize, materialize_result

# The score of a phrase whose parts only occur together.
MAX_SCORE = 1_000_000

# Top-k is computed per hash bucket, and each round reduces the bucket count by this factor.
_TOP_K_MERGE_FAN_IN = 16


@materialize_result
def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top-scoring phrases for each language.

    The output columns are ``(lang, rank, phrase, count, left_count, right_count, n_words, score)``.
    See ``phrase_counts.count_phrases`` for the definition of a phrase and edge case handling, and
    ``score_phrases`` for scoring. Ranks start at 1 in descending score order. Ties are broken by
    descending count, then by byte order.
    """
    counts = count_phrases(docs, min_count, max_words)
    top_phrases = _top_k_per_language(
        score_phrases(counts, absorbed_percent), per_language
    )
    return hub_join(top_phrases, counts.totals, ["lang"]).select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def score_phrases(counts: PhraseCounts, absorbed_percent: int = 80) -> DataFrame:
    """Return ``(lang, phrase, count, left_count, right_count, score)`` for multi-word phrases.

    Each split into a left and right part is scored by its Dice coefficient, in integer millionths.
    A phrase takes its lowest-scoring split, the leftmost on ties. It is dropped if a single longer
    phrase accounts for at least ``absorbed_percent`` of its occurrences.
    """
    splits = materialize(_enumerate_splits(counts.phrases))
    score = (
        f"CAST(count AS DECIMAL(20)) * {2 * MAX_SCORE} DIV (left_count + right_count)"
    )
    worst_split = F.expr(
        f"min(({score} AS score, cut, left_count, right_count)) AS worst"
    )
    scored = splits.groupBy("lang", "phrase", "count").agg(worst_split)

    # Checking one-word extensions is sufficient, as longer ones cannot be more frequent.
    parts = (
        "stack(2, left_part, left_count, right_part, right_count) AS (phrase, total)"
    )
    subsumed = splits.selectExpr("lang", "count", parts).filter(
        f"contains(phrase, ' ') AND 100BD * count >= {absorbed_percent}BD * total"
    )
    return scored.join(subsumed, ["lang", "phrase"], "left_anti").select(
        "lang",
        "phrase",
        "count",
        "worst.left_count",
        "worst.right_count",
        "worst.score",
    )


def _enumerate_splits(phrases: DataFrame) -> DataFrame:
    """Return every two-way split of each phrase, with the counts of both parts.

    A part is at least as frequent as its phrase, so it is always present in ``phrases``.
    """
    splits = (
        phrases.filter("contains(phrase, ' ')")
        .selectExpr("*", "size(split(phrase, ' ')) AS words")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    )
    for side, offset in (("left", "cut"), ("right", "cut - words")):
        splits = splits.selectExpr(
            "*", f"substring_index(phrase, ' ', {offset}) AS {side}_part"
        )
        part_counts = phrases.toDF("lang", f"{side}_part", f"{side}_count")
        splits = hub_join(splits, part_counts, ["lang", f"{side}_part"])
    return splits


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Return each language's top ``k`` rows with ``rank``, avoiding a single-task full sort."""
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("count"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= k)
        if n_buckets == 1:
            return scored
        n_buckets = math.ceil(n_buckets / _TOP_K_MERGE_FAN_IN)
