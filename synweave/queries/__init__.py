"""Predefined queries over a lexicon directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables declared in ``synweave.sources.tables``. Queries that also
write files take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The companion ``<topic>_sql`` modules provide DuckDB SQL reference
implementations for small datasets, which the tests compare with the Spark results.
"""
