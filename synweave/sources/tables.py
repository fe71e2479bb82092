"""Schemas of the Parquet tables in a lexicon folder, and basic I/O helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "edge_lines": "line_id BIGINT, dict_name STRING, line STRING",
    "word_edges": "src STRING, dst STRING, weight DOUBLE",
    "edge_changes": (
        "change_id BIGINT, changed_at TIMESTAMP, logged_at TIMESTAMP, op STRING, "
        "src STRING, dst STRING, weight DOUBLE"
    ),
    "vocabulary": "word_id BIGINT, word STRING",
    "sense_contexts": "word STRING, sense_no INT, neighbour STRING, weight DOUBLE",
    "word_usages": (
        "usage_id BIGINT, seen_at TIMESTAMP, word STRING, tokens ARRAY<STRING>, "
        "tagged_sense INT, fold STRING"
    ),
    "sense_links": "u BIGINT, v BIGINT, weight DOUBLE",
    "start_classes": "v BIGINT, cls BIGINT",
    "thesaurus": "synset_id BIGINT, edition INT, size INT, words STRING",
    "judged_pairs": "pair_id BIGINT, word_a STRING, word_b STRING, is_synonym BOOLEAN, fold STRING",
}
SCHEMAS["edge_patch"] = SCHEMAS["edge_changes"]

_BYTE_ORDER_MARK = "\ufeff"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_partitioned_text(
    spark: SparkSession, path: str, partition_ddl: str
) -> DataFrame:
    """Read text files in ``<column>=<value>`` folders as ``line`` rows with the partition column.

    ``partition_ddl`` gives that column's name and type, such as ``"edition INT"``.
    """
    schema = f"{partition_ddl}, line STRING"
    if not spark.read.text(path).inputFiles():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(path)


def prepare_text_lines(lines_df: DataFrame) -> DataFrame:
    """Escape ``line`` rows so they round-trip through text files. Write the result directly."""
    # The low 33 bits of this ID are the row index within the partition.
    return lines_df.select(
        _escape_leading_bom(is_first=F.monotonically_increasing_id() % (1 << 33) == 0)
    )


def write_partitioned_text(
    lines_df: DataFrame, path: str, partition_column: str
) -> None:
    """Write ``line`` rows so that ``read_partitioned_text`` reads them back unchanged."""
    starts_with_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    plain_df = lines_df.filter(~starts_with_bom).select(partition_column, "line")
    plain_df.write.partitionBy(partition_column).text(path)

    # The rare BOM-prefixed lines go to one file per partition, so that its first line is known.
    is_first = (
        F.row_number().over(Window.partitionBy(partition_column).orderBy("line")) == 1
    )
    bom_df = lines_df.filter(starts_with_bom).select(
        partition_column, _escape_leading_bom(is_first)
    )
    bom_df.write.mode("append").partitionBy(partition_column).text(path)


def write_report(spark: SparkSession, path: str, **metrics: object) -> DataFrame:
    """Write metrics, given as values or literal columns, to a new single-row table."""
    single_row_df = spark.range(0, 1, 1, 1)
    return write_table(
        single_row_df.select(*(F.lit(x).alias(name) for name, x in metrics.items())),
        path,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a scan of it. Fails if the path already exists."""
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def require_columns(df: DataFrame, input_name: str, columns: Sequence[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{input_name} must have the columns {list(columns)}, but lack {missing}"
        )


def _escape_leading_bom(is_first: Column) -> Column:
    """Double a leading BOM on the first line, since readers strip U+FEFF at the start of a file."""
    extra_bom = F.when(
        is_first & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    return F.concat_ws("", extra_bom, "line").alias("line")
