"""Intermediate results, materialized to shared storage so that they survive executor loss.

The scratch directory is set by ``spark.checkpoint.dir``. Only tables that this module wrote in the
running application are ever deleted from it.
"""

import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from synweave.folders import resolve_hadoop_path

_Arguments = ParamSpec("_Arguments")

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)
_local_folder: str | None = None

# Parquet only uses delta encoding for columns that are not dictionary-encoded.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
}


class NoScratchDirError(RuntimeError):
    """Raised when no directory is configured for intermediate results."""


def set_local_scratch_dir(path: str | None) -> None:
    """Choose the folder for local sessions that set no ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = path


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, also making it the checkpoint directory if unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir and sc.master.partition("[")[0] == "local":
        scratch_dir = _local_folder
    if not scratch_dir:
        raise NoScratchDirError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics. It exists until it is released, its ``scratch_scope`` ends or the application exits.
    ``spark`` is the session that reads it back and defaults to the session of ``rows``.

    A ``compact`` table delta-encodes ascending values. The planner underestimates its size, so
    avoid ``compact`` for narrow tables that might be broadcast as a result.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**_COMPACT_PARQUET_OPTIONS if compact else {}).parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)

    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return _add_to_scope(table)


def materialize_and_measure(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return the table with the values of the SQL ``aggregates``."""
    # An Observation would save a job, but makes the session unusable for MLlib models in Spark 4.1.
    table = materialize(rows)
    return table, list(table.selectExpr(*aggregates).collect()[0])


def release(table: DataFrame) -> None:
    """Delete a table created by ``materialize``. This is a no-op for any other DataFrame."""
    if path := _table_paths.pop(table, None):
        file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection, since Spark keeps finished jobs' shuffle files until it runs."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            release(table)


def materialize_result(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator to materialize its result and release its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            result = operator(*args, **kwargs)
            if result not in _scope.get():
                result = materialize(result)
            _scope.get().remove(result)
        return _add_to_scope(result)

    return wrapper


def _add_to_scope(table: DataFrame) -> DataFrame:
    if (scope := _scope.get()) is not None:
        scope.append(table)
    return table
