"""Operators on word usages ``(usage_id, word, tokens)``, where tokens are the surrounding words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synweave.functions.scores import round_score
from synweave.operators.contexts import CONTEXT_NORM_SQL, SENSE_KEY
from synweave.operators.edges import to_bidirectional_edges, with_sorted_endpoints
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.operators.matching import SenseIndex
from synweave.scratch import materialize


def deduplicate_usages(usages: DataFrame) -> DataFrame:
    """Deduplicate on ``usage_id``. Rows with the same id are assumed to be identical."""
    return usages.dropDuplicates(["usage_id"])


def build_cooccurrence_graph(usages: DataFrame, min_count: int) -> DataFrame:
    """Build a symmetric graph of distinct words that are adjacent at least ``min_count`` times."""
    bigrams = usages.filter(F.size("tokens") > 1).selectExpr(
        "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (src, dst)"
    )
    valid_bigrams = bigrams.filter("src != dst AND src != '' AND dst != ''")
    edges = (
        with_sorted_endpoints(valid_bigrams)
        .groupBy("a", "b")
        .agg(F.count("*").alias("weight"))
    )
    return to_bidirectional_edges(edges.filter(F.col("weight") >= min_count))


def token_counts(usages: DataFrame) -> DataFrame:
    """Return count vectors ``(usage_id, word, token, count)``; a usage's own word has count 1."""
    word = F.col("word")
    tokens = F.array_append(F.array_remove(F.coalesce("tokens", F.array()), word), word)
    mentions = usages.select(
        "usage_id", "word", F.explode(tokens).alias("token")
    ).dropna()
    return mentions.groupBy("usage_id", "word", "token").count()


def build_sense_index(contexts: DataFrame) -> SenseIndex:
    """Normalize the context vectors to unit length and index them for ``tag_usages``."""
    with_norms = with_group_aggregates(
        contexts, SENSE_KEY, length=F.expr(CONTEXT_NORM_SQL)
    )
    postings = with_norms.filter("length > 0 AND weight != 0").selectExpr(
        "word", "neighbour AS token", "sense_no", "weight / length AS value"
    )
    return SenseIndex(materialize(postings))


def tag_usages(usages: DataFrame, index: SenseIndex) -> DataFrame:
    """Tag deduplicated usages with the ``sense_no`` of highest positive ``cosine``, or null."""
    # Each usage comes from a single row, so its tokens fit in one window partition.
    norm = F.sqrt(F.sum(F.col("count") ** 2).over(Window.partitionBy("usage_id")))
    vectors = token_counts(usages).withColumn("weight", F.col("count") / norm)
    best_senses = index.best_senses(index.hits(vectors), ["usage_id"])
    tags = best_senses.filter(round_score(F.col("score")) > 0).withColumnRenamed(
        "score", "cosine"
    )
    return usages.join(tags, "usage_id", "left")


def tagging_accuracy(usages: DataFrame, contexts: DataFrame) -> DataFrame:
    """Evaluate ``tag_usages`` and a first-sense baseline against ``tagged_sense``, per word."""
    annotated = usages.dropna(subset=["word", "tagged_sense"])
    first_senses = contexts.groupBy("word").agg(F.min("sense_no").alias("first_sense"))
    tagged = hub_join(
        tag_usages(annotated, build_sense_index(contexts)),
        first_senses,
        ["word"],
        "left",
    )
    scores = tagged.groupBy("word").agg(
        F.count("*").alias("tagged"),
        F.count("sense_no").alias("answered"),
        F.expr("count_if(tagged_sense = sense_no) AS correct"),
        F.expr("count_if(tagged_sense = first_sense) AS baseline_correct"),
    )
    return scores.withColumn("accuracy", F.col("correct") / F.col("tagged"))
