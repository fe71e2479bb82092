"""Find a word's best sense for each of many vectors without scoring every sense of a hub word.

A sense's score is the dot product of its values with the vector's weights. Rare tokens, which occur
in few of the word's senses, are looked up directly in an inverted index. Senses with a frequent
token are searched by branch and bound: they are sorted into a tree that stores each branch's
minimum and maximum values, and branches that cannot beat the best sense so far are pruned. The
result is identical to exhaustive scoring, including ties and negative values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import argmax, round_score, sum_or_zero
from synweave.operators.contexts import SENSE_KEY
from synweave.operators.joins import hub_join, union_by_name, with_group_aggregates
from synweave.operators.numbering import number_rows
from synweave.scratch import materialize

# A token is frequent if it occurs in more than this many senses of one word.
CROWDED_SENSES = 32

_BRANCH_BITS = 4
_POSTING_KEY_SQL = "struct(word, token) AS key"


class SenseIndex:
    """An inverted index over materialized postings ``(word, token, sense_no, value)``.

    Null is a valid token.

    Attributes:
        rows: The postings, with each frequent token collapsed to one row with a null ``sense_no``.
    """

    def __init__(self, postings: DataFrame):
        self.rows, self._levels = postings, 0
        keyed_postings = postings.selectExpr("*", _POSTING_KEY_SQL)
        frequent_keys = (
            keyed_postings.groupBy("key")
            .count()
            .filter(F.col("count") > CROWDED_SENSES)
            .select("key")
        )
        if frequent_keys.isEmpty():
            return
        frequent_keys = materialize(frequent_keys)
        rare_postings = hub_join(
            keyed_postings, frequent_keys, ["key"], "left_anti"
        ).drop("key")
        self.rows = materialize(
            union_by_name([rare_postings, frequent_keys.select("key.*")])
        )
        frequent_postings = materialize(
            hub_join(keyed_postings, frequent_keys, ["key"], "left_semi")
        )
        self._common = frequent_postings.select("key", "sense_no", "value")
        self._levels, self._branches = _build_bounds_tree(frequent_postings)

    def hits(self, vectors: DataFrame) -> DataFrame:
        """Join vectors, given as rows ``(word, token, weight, ...)``, with the index's ``rows``."""
        postings = self.rows.selectExpr(_POSTING_KEY_SQL, "sense_no", "value")
        return hub_join(
            vectors.selectExpr("*", _POSTING_KEY_SQL), postings, ["key"]
        ).drop("key")

    def best_senses(self, hits: DataFrame, vector_key: Sequence[str]) -> DataFrame:
        """Return the ``sense_no`` with the highest ``score`` for each vector in ``hits``.

        ``vector_key`` lists the columns that identify a vector. Ties go to the smallest
        ``sense_no``. A sense that shares no token with a vector scores 0 and may be skipped.
        """
        scores = (
            self._search(materialize(hits), vector_key)
            if self._levels
            else _sum_scores(hits, vector_key)
        )
        best = argmax(round_score(F.col("score")), "sense_no", "score").alias("best")
        return (
            scores.groupBy(*vector_key)
            .agg(best)
            .select(*vector_key, "best.sense_no", "best.score")
        )

    def _search(self, hits: DataFrame, vector_key: Sequence[str]) -> DataFrame:
        """Return exact scores for each vector's candidate senses, which include its best sense."""
        candidate_key = [*vector_key, "sense_no"]
        rare_hits = hits.filter("sense_no IS NOT NULL")
        frequent_hits = hits.filter("sense_no IS NULL").selectExpr(
            *vector_key, _POSTING_KEY_SQL, "weight"
        )
        rare_candidates = materialize(rare_hits.select(*candidate_key).distinct())
        remaining_hits = hub_join(
            hub_join(rare_candidates, frequent_hits, vector_key),
            self._common,
            ["key", "sense_no"],
        )
        scores = materialize(
            _sum_scores(union_by_name([rare_hits, remaining_hits]), vector_key)
        )

        frontier = frequent_hits.withColumn("parent", F.lit(0).cast("bigint"))
        for level in reversed(range(self._levels)):
            branches = self._branches.filter(F.col("level") == level)
            branch_scores = materialize(
                hub_join(frontier, branches, ["key", "parent"])
                .groupBy(*candidate_key, "branch")
                .agg(
                    F.expr("sum(weight * value) AS score"),
                    F.expr("sum(greatest(weight * highest, weight * lowest)) AS bound"),
                )
            )
            tree_candidates = branch_scores.join(
                rare_candidates, candidate_key, "left_anti"
            )
            scores = scores.union(tree_candidates.select(*candidate_key, "score"))
            best = argmax(round_score(F.col("score")), "sense_no").alias("best")
            unpruned_branches = branch_scores.join(
                scores.groupBy(*vector_key).agg(best), list(vector_key)
            ).filter(F.struct(-round_score(F.col("bound")), "sense_no") < F.col("best"))
            parents = unpruned_branches.selectExpr(*vector_key, "branch AS parent")
            frontier = hub_join(frequent_hits, parents, vector_key)
        return scores


def _sum_scores(hits: DataFrame, vector_key: Sequence[str]) -> DataFrame:
    return hits.groupBy(*vector_key, "sense_no").agg(
        F.expr("sum(weight * value) AS score")
    )


def _build_bounds_tree(common: DataFrame) -> tuple[int, DataFrame]:
    """Return the number of tree levels and one row per branch and frequent token in that branch.

    Each row has the token's ``highest`` and ``lowest`` value in the branch, and its ``value`` in
    the branch's smallest ``sense_no``. Senses with the same tokens and similar values are adjacent.
    """
    senses = common.groupBy(*SENSE_KEY).agg(
        F.bit_xor(F.xxhash64("token")).alias("tokens"), F.sum("value").alias("total")
    )
    leaves = number_rows(senses, ["word", "tokens", "total", "sense_no"], "leaf")
    max_senses_per_word = leaves.groupBy("word").count().agg(F.max("count")).first()[0]
    num_levels = math.ceil(math.log2(max_senses_per_word) / _BRANCH_BITS)

    paths = leaves.selectExpr(
        *SENSE_KEY, "leaf", f"explode(sequence(0, {num_levels - 1})) AS level"
    )
    paths = paths.selectExpr(
        *SENSE_KEY, "level", f"shiftright(leaf, {_BRANCH_BITS} * level) AS branch"
    )
    paths = with_group_aggregates(
        paths, ["word", "level", "branch"], first=F.min("sense_no"), senses=F.count("*")
    )
    zero_if_token_missing = F.when(F.count("*") < F.col("senses"), 0.0)
    branches = (
        hub_join(common, paths, SENSE_KEY)
        .groupBy("key", "level", "branch", "first", "senses")
        .agg(
            F.greatest(F.max("value"), zero_if_token_missing).alias("highest"),
            F.least(F.min("value"), zero_if_token_missing).alias("lowest"),
            sum_or_zero(F.expr("IF(sense_no = first, value, NULL)")).alias("value"),
        )
    )
    parent_expr = (
        f"IF(level = {num_levels - 1}, 0, shiftright(branch, {_BRANCH_BITS})) AS parent"
    )
    return num_levels, materialize(
        branches.selectExpr("*", "first AS sense_no", parent_expr)
    )
