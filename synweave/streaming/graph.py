"""Streaming jobs that build a word graph from incoming edge files or a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.operators.changes import PAIR
from synweave.plans.stores import EdgeStore
from synweave.sources.edge_files import LINE_SCHEMA, malformed_lines, parse_valid_edges
from synweave.sources.stored import KeyedTable, ResultStore
from synweave.sources.tables import SCHEMAS
from synweave.streaming.job import StreamJob, add_to_totals


class EdgeTotals(StreamJob):
    """Maintains running totals of ``lines`` and ``weight`` per directed pair across edge files."""

    feed_format = "text"
    feed_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "src STRING, dst STRING, lines BIGINT, weight DOUBLE"
        self._totals = KeyedTable(spark, f"{folder}/totals", schema, PAIR)
        self.quarantine = ResultStore(spark, f"{folder}/quarantine")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.save(str(version), malformed_lines(batch_df))
        batch_totals_df = (
            parse_valid_edges(batch_df)
            .groupBy(*PAIR)
            .agg(F.count("*").alias("lines"), F.sum("weight").alias("weight"))
        )
        add_to_totals(self._totals, version, batch_totals_df)

    def result(self) -> DataFrame:
        return self._totals.read().withColumn("weight", F.round("weight", 6))


class LiveEdges(StreamJob):
    """Maintains the current graph from upserts and deletes that may be late or duplicated."""

    feed_schema = SCHEMAS["edge_changes"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.graph = EdgeStore(spark, f"{folder}/graph")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.graph.merge(batch_df, version)

    def result(self) -> DataFrame:
        return self.graph.edges()
