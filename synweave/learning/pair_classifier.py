"""Classify word pairs as synonyms using logistic regression on local graph features."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import is_finite
from synweave.operators.edges import (
    link_degrees,
    to_undirected_links,
    with_sorted_endpoints,
)
from synweave.operators.joins import hub_join
from synweave.operators.neighbourhoods import common_neighbours, neighbour_sets
from synweave.scratch import materialize, materialize_result

_WORD_COLUMNS = ("word_a", "word_b")

# Every feature is symmetric in the two words and defaults to 0 when the graph has no data for it.
FEATURES = {
    "linked": "int(directions > 0)",
    "mutual": "int(directions = 2)",
    "strength": "signum(weight) * log1p(abs(weight))",
    "smaller_degree": "log1p(least(a_degree, b_degree))",
    "larger_degree": "log1p(greatest(a_degree, b_degree))",
    "linked_to_hub": "int(directions > 0) * log1p(greatest(a_degree, b_degree))",
    "shared_neighbours": "log1p(shared)",
    "shared_rare_neighbours": "sqrt(allocation)",
    "jaccard": "shared / greatest(a_degree + b_degree - shared, 1)",
    "containment": "shared / greatest(least(a_degree, b_degree), 1)",
}


@materialize_result
def with_pair_features(pairs: DataFrame, word_edges: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to rows with ``word_a`` and ``word_b``, which may be null or unknown."""
    links = materialize(
        with_sorted_endpoints(word_edges.filter(F.col("src") != F.col("dst")))
        .groupBy("a", "b")
        .agg(
            F.expr("int(bool_or(src < dst)) + int(bool_or(src > dst)) AS directions"),
            F.max(F.when(is_finite("weight"), F.col("weight"))).alias("weight"),
        )
    )
    candidates = materialize(to_undirected_links(pairs, _WORD_COLUMNS))
    words = candidates.select(F.explode(F.array("a", "b")).alias("word")).distinct()
    shared_neighbours = common_neighbours(
        candidates, neighbour_sets(links.select("a", "b"), words)
    )
    overlaps = shared_neighbours.groupBy("a", "b").agg(
        F.count("*").alias("shared"), F.sum(1 / F.col("frequency")).alias("allocation")
    )
    stats = candidates.join(links, ["a", "b"], "left").join(
        overlaps, ["a", "b"], "left"
    )
    for side in "ab":
        stats = hub_join(
            stats, link_degrees(links).toDF(side, f"{side}_degree"), [side], "left"
        )

    enriched = hub_join(
        with_sorted_endpoints(pairs, _WORD_COLUMNS), stats, ["a", "b"], "left"
    )
    return enriched.fillna(0, stats.drop("a", "b").columns).selectExpr(
        *pairs.columns,
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )


@dataclass(frozen=True)
class PairClassifier:
    """A fitted synonym classifier that takes the output of ``with_pair_features``."""

    model: PipelineModel

    @classmethod
    def fit(cls, features: DataFrame) -> "PairClassifier":
        """Train on the rows with a non-null ``is_synonym`` label."""
        examples = features.dropna(subset=["is_synonym"]).selectExpr(
            "double(is_synonym) AS label", *FEATURES
        )
        # Add one all-zero example per class so the fit is well defined when a class is missing.
        pseudo_examples = features.sparkSession.range(0, 2, 1, 1).selectExpr(
            "double(id) AS label", *(f"0D AS {name}" for name in FEATURES)
        )
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-3, maxIter=30),
        ]
        return cls(Pipeline(stages=stages).fit(examples.union(pseudo_examples)))

    @classmethod
    def load(cls, path: str) -> "PairClassifier":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the features with ``score``, the probability that the words are synonyms."""
        score = F.round(vector_to_array(F.col("probability"))[1], 6).alias("score")
        return self.model.transform(features).select(
            *features.drop(*FEATURES).columns, score
        )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` on the labelled rows, or None if either class is missing."""
    labelled = scored.dropna(subset=["is_synonym"]).selectExpr(
        "double(is_synonym) AS label", "score"
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
