"""Fit models on the ``train`` fold and save them. Evaluation metrics on the ``test`` fold are
logged and written to the ``quality`` table alongside the model.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.learning.node_vectors import embed_nodes
from synweave.learning.pair_classifier import (
    PairClassifier,
    area_under_roc,
    with_pair_features,
)
from synweave.learning.sense_classifier import SenseClassifier, accuracy
from synweave.operators.edges import to_undirected_links
from synweave.queries import inputs
from synweave.scratch import materialize
from synweave.sources.tables import read_table, write_report, write_table

log = logging.getLogger(__name__)


def synonym_pair_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier and score each row of ``judged_pairs`` with its synonym probability."""
    pairs = read_table(spark, data_dir, "judged_pairs")
    features = with_pair_features(pairs, read_table(spark, data_dir, "word_edges"))
    classifier = PairClassifier.fit(features.filter(F.col("fold") == "train"))
    output_path = inputs.resolve_output_dir(spark, output_dir, "pair-classifier")
    classifier.save(f"{output_path}/model")

    scored = classifier.score(features)
    _write_quality_report(
        spark,
        output_path,
        "area_under_roc",
        area_under_roc(scored.filter(F.col("fold") == "test")),
    )
    return scored.select("pair_id", "fold", "score")


def usage_sense_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier and predict each usage's sense; ``trained`` flags words it was fit on."""
    usages = materialize(inputs.read_usages(spark, data_dir))
    train_usages = usages.filter(F.col("fold") == "train")
    classifier = SenseClassifier.fit(
        train_usages, inputs.read_contexts(spark, data_dir)
    )
    output_path = inputs.resolve_output_dir(spark, output_dir, "sense-classifier")
    classifier.save(f"{output_path}/model")

    tagged = materialize(classifier.tag(usages).drop("tokens"))
    _write_quality_report(
        spark, output_path, "accuracy", accuracy(tagged.filter(F.col("fold") == "test"))
    )
    return tagged.selectExpr(
        "usage_id", "word", "sense_no IS NOT NULL AS trained", "sense_no"
    )


def sense_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 32-dimensional embedding per sense graph node; related senses get similar vectors."""
    positive_edges = inputs.read_sense_edges(spark, data_dir).filter(
        F.col("weight") > 0
    )
    embeddings = embed_nodes(to_undirected_links(positive_edges, ("u", "v")))
    return write_table(
        embeddings, inputs.resolve_output_dir(spark, output_dir, "vectors")
    )


def _write_quality_report(
    spark: SparkSession, output_path: str, metric: str, value: float | None
) -> None:
    log.info("%s on the test fold: %s", metric, value)
    write_report(
        spark, f"{output_path}/quality", **{metric: F.lit(value).cast("double")}
    )
