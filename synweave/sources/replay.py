"""Replay archived tables as source files, for backfills and reruns."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.scratch import new_scratch_path
from synweave.sources.tables import prepare_text_lines


def restore_text_files(lines: DataFrame) -> str:
    """Write archived ``line`` rows to a new directory of text files, and return its path."""
    path = new_scratch_path(lines.sparkSession, "edge-files")
    prepare_text_lines(lines).write.text(path)
    return path


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive batches of roughly equal size.

    ``order_col`` is a non-null numeric column that gives the arrival order of the rows.
    """
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.agg(F.percentile_approx(order_col, percentiles)).first()[0] or []
    for lower_bound, upper_bound in pairwise([None, *boundaries[:-1], None]):
        batch = df if lower_bound is None else df.filter(order_col > lower_bound)
        yield batch if upper_bound is None else batch.filter(order_col <= upper_bound)
