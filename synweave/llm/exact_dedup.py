"""Exact deduplication using collision-free block IDs instead of content hashes.

Texts are split into fixed-size blocks. The blocks are sorted and each distinct block gets a unique
integer ID (the ``name`` column). Adjacent IDs are then paired and the pairs get IDs in the same
way, level by level, until a single ID identifies the whole text. Hashing only assigns blocks to
sort buckets. The algorithm uses only built-in Spark functions and shuffles the text once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synweave.llm.columns import let, null_to_empty, row_key, unique_column_name
from synweave.operators.joins import union_by_name, with_group_aggregates
from synweave.scratch import materialize_and_measure, materialize_result

BLOCK_BYTES = 1024

# Blocks that occur at most this many times are never treated as skewed keys.
MIN_CROWD = 100


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, grouping by whitespace-normalised text.

    ``keep_id`` is the group's minimum ``doc_id``, and ``kept`` is true for every row in the group
    with that ID. Null IDs are ignored unless the whole group has null IDs. Null and empty texts
    form one group, text length is unlimited, and duplicate rows are each counted. Existing columns
    with these three names are overwritten; others are preserved. Empty input gives empty output.
    """
    key_col = unique_column_name(docs, "row")
    result_col = unique_column_name(docs, "verdict")
    groups = with_group_aggregates(
        compute_text_identities(docs, block_bytes),
        ["level", "name"],
        keep_id=F.min("row.doc_id"),
        group_size=F.sum("copies"),
    )
    results = groups.selectExpr(
        "row", "(keep_id, group_size, row.doc_id <=> keep_id AS kept)"
    )
    marked = docs.withColumn(key_col, row_key()).join(
        results.toDF(key_col, result_col), key_col
    )
    new_columns = {
        name: F.col(result_col)[name] for name in ("keep_id", "group_size", "kept")
    }
    return marked.withColumns(new_columns).drop(key_col, result_col)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one unmodified row per group, from those ``mark_exact_duplicates`` marks as kept."""
    key_col = unique_column_name(docs, "row")
    groups = compute_text_identities(docs, block_bytes).groupBy("level", "name")
    min_keys = groups.agg(F.min("row").alias(key_col)).select(key_col)
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        min_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


@materialize_result
def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(row, copies, level, name)`` per ``columns.row_key``; ``copies`` is its row count.

    Two rows share ``level`` and ``name`` if and only if their normalised texts are equal.
    """
    if block_bytes < 1:
        raise ValueError(f"a block must have at least one byte, not {block_bytes}")
    num_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(docs, block_bytes)
    symbols = blocks.withColumn("crowded", _is_heavy_hitter(blocks, 2 * num_salts))
    results = []
    while True:
        symbol_ids, max_index = _assign_symbol_names(symbols, num_salts)
        resolved = symbol_ids.filter("last = 0").select("row", "copies", "name")
        results.append(resolved.withColumn("level", F.lit(len(results))))
        if not max_index:
            break
        symbols = _pair_symbols(symbol_ids.filter("last > 0"))

    results[0] = (
        results[0].groupBy("row", "level", "name").agg(F.expr("sum(copies) AS copies"))
    )
    return (
        union_by_name(results)
        .select("row", "copies", "level", "name")
        .hint("rebalance", "row")
    )


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Split texts into byte blocks ``(row, copies, place, last, value)``, at least one per text."""

    def split_blocks(data: Column) -> Column:
        last_index = F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / size).cast(
            "int"
        )
        return F.transform(
            F.sequence(F.lit(0), last_index),
            lambda index: F.struct(
                index.alias("place"),
                last_index.alias("last"),
                F.substring(data, index * size + 1, size).alias("value"),
            ),
        )

    keyed_docs = docs.select(row_key().alias("row"), "text")
    blocks = F.inline(let(normalise_whitespace("text").cast("binary"), split_blocks))
    return keyed_docs.select("row", F.lit(1).cast("long").alias("copies"), blocks)


def _is_heavy_hitter(blocks: DataFrame, top_k: int) -> Column:
    """Flag the ``top_k`` most frequent blocks. Lower ranks hold at most 1/top_k of rows each."""
    counts = blocks.groupBy(F.xxhash64("value").alias("route")).count()
    hot_keys = (
        counts.filter(F.col("count") > MIN_CROWD)
        .orderBy(F.desc("count"), "route")
        .take(top_k)
    )
    hash_literals = ", ".join(f"{hot_key.route}L" for hot_key in hot_keys)
    return F.expr(f"xxhash64(value) IN ({hash_literals})") if hot_keys else F.lit(False)


def _assign_symbol_names(symbols: DataFrame, num_salts: int) -> tuple[DataFrame, int]:
    """Return the symbols with an ID (``name``) per distinct ``value``, and the maximum ``last``.

    An ID combines a bucket with a rank in that bucket. Skewed (``crowded``) values are salted
    across buckets, then one row per bucket is shuffled by value to find the value's minimum ID.
    """
    salt = f"IF(crowded, pmod(xxhash64(row, place), {num_salts}), 0)"
    window = "OVER (PARTITION BY bucket ORDER BY value)"
    bucketed = symbols.selectExpr(
        "*", f"pmod(xxhash64(value, {salt}), 1 << 20) AS bucket"
    )
    ranked = bucketed.selectExpr(
        *symbols.drop("value").columns,
        f"shiftleft(bucket, 32) + dense_rank() {window} AS name",
        f"IF(crowded AND rank() {window} = row_number() {window}, value, NULL) AS value",
    )
    stored, (max_index, has_skew) = materialize_and_measure(
        ranked, "max(last)", "bool_or(crowded)"
    )
    ids = stored.drop("value")
    if has_skew:
        canonical_id = F.min("name").over(Window.partitionBy("value")).alias("agreed")
        id_map = stored.filter("value IS NOT NULL").select("name", canonical_id)
        remapped = (
            ids.filter("crowded")
            .join(id_map, "name")
            .withColumn("name", F.col("agreed"))
        )
        ids = ids.filter("NOT crowded").unionByName(remapped.drop("agreed"))
    return ids, max_index


def _pair_symbols(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs into next-level symbols. A pair can only be skewed if both IDs are."""
    flagged = symbol_ids.selectExpr(
        "*", "place % 2 = 0 AS is_left", "place = 0 AS is_first"
    )
    return flagged.groupBy(
        "row", F.expr("place >> 1 AS place"), F.expr("last >> 1 AS last")
    ).agg(
        F.expr("sum(IF(is_first, copies, 0)) AS copies"),
        F.expr("bool_and(crowded) AS crowded"),
        F.expr(
            "struct(max(IF(is_left, name, NULL)), max(IF(is_left, NULL, name))) AS value"
        ),
    )
