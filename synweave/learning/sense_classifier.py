"""Word sense disambiguation with one naive Bayes model per word, all fitted in a single job.

The model is stored as two tables, so it scales with the vocabulary and need not fit in memory.
Tokens are modelled as a mixture of a per-sense and a background distribution. Tokens never seen
with a sense therefore contribute equally for all senses, and only matching tokens need joining.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.functions.scores import sum_or_zero
from synweave.operators.contexts import SENSE_KEY
from synweave.operators.joins import hub_join, union_by_name, with_group_aggregates
from synweave.operators.matching import SenseIndex
from synweave.scratch import materialize
from synweave.sources.tables import write_table

# Mixture weight: the fraction of a usage's tokens assumed to come from its sense's distribution.
TOPICAL_SHARE = 0.3

# Pseudo-count: an inventory context counts as this many annotated usages.
INVENTORY_USAGES = 1.0


@dataclass(frozen=True)
class SenseClassifier:
    """A fitted naive Bayes word sense classifier.

    Attributes:
        senses: ``(word, sense_no, log_prior)``.
        cues: ``(word, sense_no, token, log_odds)``, each token's contribution to a sense's score.
    """

    senses: DataFrame
    cues: DataFrame

    @classmethod
    def fit(cls, usages: DataFrame, contexts: DataFrame) -> "SenseClassifier":
        """Train on distinct usages with a ``tagged_sense`` and on their words' contexts."""
        annotated = materialize(
            usages.selectExpr("word", "tagged_sense AS sense_no", "tokens").dropna(
                subset=SENSE_KEY
            )
        )
        inventory = materialize(
            hub_join(
                contexts, annotated.select("word").distinct(), ["word"], "left_semi"
            )
        )

        def sum_counts(usage_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
            sources = ((usage_rows, 1.0), (inventory_rows, INVENTORY_USAGES))
            weighted = union_by_name(
                df.withColumn("n", F.lit(weight)) for df, weight in sources
            )
            return weighted.groupBy(*usage_rows.columns).agg(F.sum("n").alias("n"))

        senses = sum_counts(
            annotated.select(*SENSE_KEY), inventory.select(*SENSE_KEY).distinct()
        )
        token_counts = materialize(
            sum_counts(
                _distinct_tokens(annotated, *SENSE_KEY),
                inventory.filter("weight > 0").selectExpr(
                    *SENSE_KEY, "neighbour AS token"
                ),
            )
        )
        total_count = token_counts.agg(sum_or_zero("n")).first()[0]
        background_counts = token_counts.groupBy("token").agg(
            F.sum("n").alias("of_token")
        )
        stats = with_group_aggregates(token_counts, SENSE_KEY, in_sense=F.sum("n"))
        stats = hub_join(stats, background_counts, ["token"])
        p_sense = TOPICAL_SHARE * F.col("n") / F.col("in_sense")
        p_background = (1 - TOPICAL_SHARE) * F.col("of_token") / total_count
        cues = stats.select(
            *SENSE_KEY, "token", F.log1p(p_sense / p_background).alias("log_odds")
        )
        priors = senses.select(*SENSE_KEY, F.log("n").alias("log_prior"))
        return cls(materialize(priors), materialize(cues))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SenseClassifier":
        return cls(
            spark.read.parquet(f"{path}/senses"), spark.read.parquet(f"{path}/cues")
        )

    def save(self, path: str) -> None:
        write_table(self.senses, f"{path}/senses")
        write_table(self.cues, f"{path}/cues")

    def tag(self, usages: DataFrame) -> DataFrame:
        """Add the most likely ``sense_no`` to distinct usages; null for words not trained on."""
        # Treat the prior as a bias term: the weight of a null token that is added to every usage.
        cues = self.cues.withColumnRenamed("log_odds", "value")
        index = SenseIndex(
            union_by_name([cues, self.senses.withColumnRenamed("log_prior", "value")])
        )
        tokens = _distinct_tokens(usages, "usage_id", "word")
        vectors = union_by_name([tokens, usages.select("usage_id", "word")])
        best = index.best_senses(
            index.hits(vectors.withColumn("weight", F.lit(1.0))), ["usage_id"]
        )
        return usages.join(best.drop("score"), "usage_id", "left")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy over annotated usages with a prediction, or None if there are none."""
    return predictions.agg(F.expr("avg(int(sense_no = tagged_sense))")).first()[0]


def _distinct_tokens(usages: DataFrame, *columns: str) -> DataFrame:
    tokens = usages.select(
        *columns, F.explode(F.array_distinct("tokens")).alias("token")
    )
    return tokens.filter(F.col("token") != F.col("word"))
