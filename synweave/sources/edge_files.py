"""Read and write edge files: text lines of the form ``word TAB synonym TAB weight``.

Fields are never quoted, escaped or trimmed, so the files are read as text rather than CSV.
Only a byte order mark at the very start of a file is stripped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.functions.scores import is_finite
from synweave.scratch import new_scratch_path
from synweave.sources.tables import (
    prepare_text_lines,
    read_partitioned_text,
    write_partitioned_text,
    write_table,
)

log = logging.getLogger(__name__)

LINE_SCHEMA = "line STRING"
TOO_SHORT = "too_short"
BAD_WEIGHT = "bad_weight"

# Weight format: digits with an optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


class MalformedLinesError(ValueError):
    """Raised in strict mode when an edge file contains malformed lines."""


@dataclass(frozen=True)
class LoadedEdges:
    """The parsed edges and the number of malformed lines that were quarantined."""

    edges: DataFrame
    malformed_lines: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line`` rows from a file, or recursively from all files under a directory."""
    return spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)


def read_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(dict_name, line)`` rows from ``<path>/dict_name=<URL-encoded name>`` partitions."""
    lines = read_partitioned_text(spark, path, "dict_name STRING")
    decoded_name = F.coalesce(F.try_url_decode("dict_name"), "dict_name", F.lit(""))
    return lines.select(decoded_name.alias("dict_name"), "line")


def write_dictionaries(lines: DataFrame, path: str) -> None:
    """Write ``(dict_name, line)`` rows in the layout that ``read_dictionaries`` expects."""
    encoded = lines.select(F.url_encode("dict_name").alias("dict_name"), "line")
    write_partitioned_text(encoded, path, "dict_name")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst``, ``weight``, ``field_count`` and, for a malformed line, ``reason``."""
    # The explode blocks predicate pushdown, which would split the line again for each reference.
    with_fields = lines.withColumn("fields", F.explode(F.array(F.split("line", "\t"))))
    raw_weight = F.get("fields", 2)
    weight = F.when(raw_weight.rlike(_DECIMAL_NUMBER), raw_weight.try_cast("double"))
    reason = (
        F.when(raw_weight.isNull(), TOO_SHORT)
        .when(is_finite(weight), None)
        .otherwise(BAD_WEIGHT)
    )
    return with_fields.select(
        *lines.columns,
        F.get("fields", 0).alias("src"),
        F.get("fields", 1).alias("dst"),
        weight.alias("weight"),
        F.size("fields").alias("field_count"),
        reason.alias("reason"),
    )


def parse_valid_edges(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines, with ``line`` replaced by ``src``, ``dst`` and ``weight``."""
    parsed = parse_lines(lines)
    return parsed.filter(F.col("reason").isNull()).drop("line", "field_count", "reason")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its rejection ``reason``."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def load_edges(
    lines: DataFrame, quarantine_dir: str, strict: bool = False
) -> LoadedEdges:
    """Parse lines into edges, writing malformed lines to a table at ``quarantine_dir``.

    Raises:
        MalformedLinesError: If ``strict`` is set and any line is malformed.
    """
    malformed_count = write_table(malformed_lines(lines), quarantine_dir).count()
    if malformed_count:
        message = f"{malformed_count} malformed lines, set aside in {quarantine_dir}"
        if strict:
            raise MalformedLinesError(message)
        log.warning(message)
    return LoadedEdges(parse_valid_edges(lines), malformed_count)


def load_edge_files(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> LoadedEdges:
    """Run ``load_edges`` on files. ``quarantine_dir`` defaults to a new scratch path."""
    quarantine_dir = quarantine_dir or new_scratch_path(spark, "malformed-lines")
    return load_edges(read_lines(spark, path), quarantine_dir, strict)


def write_edge_file(edges: DataFrame, path: str) -> int:
    """Write ``(src, dst, weight)`` rows to a new directory of edge files.

    The format can't represent a word containing a tab or a line break. Edges with such a word
    are quarantined in the table ``<path>-unwritable``, and their count is returned.
    """
    has_delimiter = F.concat("src", "dst").rlike(r"[\t\r\n]")
    line = F.concat_ws("\t", "src", "dst", "weight").alias("line")
    prepare_text_lines(edges.filter(~has_delimiter).select(line)).write.text(path)
    unwritable = edges.filter(has_delimiter)
    count = unwritable.count()
    if count:
        write_table(unwritable, f"{path}-unwritable")
        log.warning(
            "%d edges don't fit on a line, set aside in %s-unwritable", count, path
        )
    return count
