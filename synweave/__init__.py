"""Word sense and synset induction from synonym graphs on Apache Spark."""

from synweave.plans.clustering import (
    cluster_graph,
    cluster_words,
    run_clustering,
    settle_graph,
)
from synweave.plans.comparison import compare_methods
from synweave.settings import InductionSettings

__all__ = [
    "InductionSettings",
    "cluster_graph",
    "cluster_words",
    "compare_methods",
    "run_clustering",
    "settle_graph",
]
