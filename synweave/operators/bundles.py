"""Store ego graphs as one row per word so they can be clustered without a shuffle.

A *non-hub* word is one that kept its hash as its id in ``triangles.with_hashed_ids``. It has few
neighbours, and its *bundle* holds its entire ego graph. The ego graph of any other word is split
across many small rows without entries, and is processed with joins instead.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.in_cell import build_partition_bundles, build_ego_edge_messages
from synweave.operators.in_task import link_senses_in_partition, induce_bundle_senses
from synweave.operators.joins import union_by_name
from synweave.operators.triangles import (
    FIRST_LOOKUP_ID,
    route_adjacency_lists_to_cells,
    is_hashed,
)
from synweave.operators.turn_voting import TurnOrder
from synweave.operators.voting import MIN_PARTITION_EDGES
from synweave.settings import InductionSettings

# Approximate number of entries per task when processing bundles or contexts.
PARTITION_ENTRIES = 60_000

# A task gets fewer bundles if their ego graphs could otherwise exceed this many edges.
PARTITION_EGO_EDGES = 2_000_000

_EDGE_SCHEMA = "u BIGINT, v BIGINT, via BIGINT, weight DOUBLE, copies BIGINT"
_PARCEL_SCHEMA = (
    "part INT, graph ARRAY<BIGINT>, u ARRAY<BIGINT>, v ARRAY<BIGINT>, via ARRAY<BIGINT>, "
    "weight ARRAY<DOUBLE>, copies ARRAY<BIGINT>"
)

# Helper columns on induced senses, used with their source bundles only to speed up linking.
BUNDLED_COLUMNS = ["graph", "member", "back", "vias", "probe_weights"]


def bundle_ego_graphs(pairs: DataFrame) -> DataFrame:
    """Build ``(graph, word, entries, edges)`` from materialized, numbered pairs with hashed ids.

    Both arrays are sorted. In each entry, ``member`` is the neighbour's id and ``back`` is the id
    of the reverse entry, if there is one. The cells that find the triangles emit edges as arrays,
    which avoids shuffling one row per edge.
    """
    degrees = pairs.groupBy("src").count()
    max_edges_sql = f"sum(IF({is_hashed('src')}, count * count, 0))"
    entry_count, max_edges = degrees.selectExpr("sum(count)", max_edges_sql).first()
    partitions = max(
        _partitions(pairs, entry_count or 0),
        math.ceil((max_edges or 0) / PARTITION_EGO_EDGES),
    )

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_ego_edge_messages(batches, partitions, FIRST_LOOKUP_ID)

    messages = route_adjacency_lists_to_cells(
        pairs, ["node", "vote", "copies"]
    ).mapInArrow(build_messages, _PARCEL_SCHEMA)
    word_cols = "src_word AS word", "dst_word AS neighbour"
    outgoing = pairs.selectExpr(
        "src AS graph", "dst AS member", "node", *word_cols, "weight"
    )
    incoming = pairs.selectExpr("dst AS graph", "src AS member", "node")
    non_hubs = union_by_name([outgoing, incoming]).filter(is_hashed("graph"))
    non_hubs = non_hubs.selectExpr("*", f"int(graph % {partitions}) AS part")

    word_type, neighbour_type = (
        non_hubs.schema[name].dataType.simpleString() for name in ("word", "neighbour")
    )
    entry_schema = f"node BIGINT, neighbour {neighbour_type}, weight DOUBLE, member BIGINT, back BIGINT"
    array_fields = (
        f"entries ARRAY<STRUCT<{entry_schema}>>, edges ARRAY<STRUCT<{_EDGE_SCHEMA}>>"
    )
    grouped = [
        df.repartitionById(partitions, "part").groupBy("part")
        for df in (non_hubs, messages)
    ]
    cogrouped = grouped[0].cogroup(grouped[1])
    return cogrouped.applyInArrow(
        build_partition_bundles, f"graph BIGINT, word {word_type}, {array_fields}"
    )


def cluster_bundles(
    bundles: DataFrame, settings: InductionSettings, order: TurnOrder
) -> DataFrame:
    """Induce senses for non-hub words, as in ``senses.induce_senses``.

    Each entry also gets the overlap between its sense's probe and its neighbour: the neighbour's
    matching entries in ``vias``, and the weights of their words in ``probe_weights``. Unlike the
    normalized probe values, these raw weights repeat, so they compress well.
    """
    induction_args = (
        settings.local_steps,
        settings.local_weighting,
        settings.split_unattached,
    )

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from induce_bundle_senses(batch, *induction_args)

    non_hubs = bundles.filter(is_hashed("graph"))
    output_template = non_hubs.selectExpr(
        "graph",
        "word",
        "inline(entries)",
        "0L AS sense",
        "entries[0].neighbour AS first_member",
        "0D AS context_length",
        "0D AS probe_length",
        "TRUE AS unattached",
        "CAST(NULL AS ARRAY<BIGINT>) AS vias",
        "CAST(NULL AS ARRAY<DOUBLE>) AS probe_weights",
    )
    order_keys = F.transform("entries.node", lambda node: order(node))
    return non_hubs.withColumn("turns", order_keys).mapInArrow(
        cluster_batches, output_template.schema.toNullable()
    )


def link_non_hub_words(senses: DataFrame) -> DataFrame:
    """Link the ``cluster_bundles`` entries between two non-hub words, as in ``senses.link_senses``.

    Each entry is shuffled as a single row to the partition that holds its neighbour's contexts,
    where the best sense is selected.
    """
    partitions = _partitions(senses, senses.count())
    non_hubs = senses.filter(is_hashed("graph"))
    probe_cols = "vias", "probe_weights", "probe_length"
    queries = non_hubs.filter(f"{is_hashed('member')} AND size(vias) > 0").selectExpr(
        f"int(member % {partitions}) AS pack", "node", "sense", "weight", *probe_cols
    )
    term_sql = "coalesce(try_divide(weight, context_length), 0) AS term"
    contexts = non_hubs.selectExpr(
        f"int(graph % {partitions}) AS pack", "node", "sense", term_sql
    )
    grouped = [
        df.repartitionById(partitions, "pack").groupBy("pack")
        for df in (queries, contexts)
    ]
    schema = "u BIGINT, v BIGINT, weight DOUBLE, entry BIGINT"
    return grouped[0].cogroup(grouped[1]).applyInArrow(link_senses_in_partition, schema)


def _partitions(df: DataFrame, entry_count: int) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, 1 + entry_count // MIN_PARTITION_EDGES)
    return max(min_partitions, math.ceil(entry_count / PARTITION_ENTRIES))
