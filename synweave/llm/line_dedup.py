"""Line-level deduplication across documents, for notices, signatures and copied passages.

Uses only built-in Spark functions. Duplicate detection shuffles only line hashes and positions;
each text is shuffled once, to join it with the line positions to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.llm.columns import (
    hash128,
    let,
    null_to_empty,
    row_key,
    unique_column_name,
)
from synweave.operators.joins import hub_join
from synweave.scratch import materialize, materialize_result

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that appears in at least ``min_documents`` documents is dropped from
    all of them. With ``keep_first``, it is kept in the document with the smallest ``doc_id``.

    Every row is returned, even if its text becomes empty. A null text counts as one empty line and
    stays null. There is no limit on text length. Rows that share an ID, including duplicate rows,
    count as one document. So do all rows with a null ID, which is never considered the smallest.
    Existing columns are preserved unless they share a name with an output column. Empty input
    returns an empty DataFrame.
    """
    key_col = unique_column_name(docs, "row")
    dropped_col = unique_column_name(docs, "dropped")
    drop_positions = _find_positions_to_drop(
        docs, min_chars, min_documents, keep_first
    ).toDF(key_col, dropped_col)

    def rebuild_text(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    is_unchanged = F.col(dropped_col).isNull()
    output_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.when(is_unchanged, 0)
        .otherwise(F.size(dropped_col))
        .cast("long"),
    }
    joined = docs.withColumn(key_col, row_key()).join(drop_positions, key_col, "left")
    return joined.withColumns(output_columns).drop(key_col, dropped_col)


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


@materialize_result
def _find_positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return ``(row, positions)`` for each row that has lines to drop."""
    lines = docs.select(row_key().alias("row"), "text").select(
        "row", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    normalized = lines.filter(F.length(trimmed) >= min_chars).select(
        "row",
        "position",
        F.translate(trimmed, ascii_uppercase, ascii_lowercase).alias("key"),
    )
    hashed = materialize(
        normalized.withColumn("key", hash128("key")).select("row", "position", "key.*")
    )

    line_doc_pairs = hashed.select("high", "low", "row.doc_id").distinct()
    duplicate_hashes = (
        line_doc_pairs.groupBy("high", "low")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = hub_join(hashed, duplicate_hashes, ["high", "low"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~F.col("row.doc_id").eqNullSafe(F.col("first_id"))
        )
    return lines_to_drop.groupBy("row").agg(
        F.collect_set("position").alias("positions")
    )
