"""Spark session setup with recommended settings, and concurrent job submission."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on high-degree words rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Label propagation checkpoints at every iteration; clean up checkpoints no longer in use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs rerun the same few plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "synweave", **settings: str) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding those recommended."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll((RECOMMENDED_SETTINGS | settings).items())
    )
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )


def get_submitted_settings() -> dict[str, str]:
    """Return the values passed to ``spark-submit`` for any of the recommended settings."""
    submitted = {
        key: SparkContext.getSystemProperty(key) for key in RECOMMENDED_SETTINGS
    }
    return {key: value for key, value in submitted.items() if value is not None}


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that runs ``job(*args)`` in a background thread.

    On exit, wait for all jobs to finish and raise the first error in submission order.
    """
    futures = []

    def submit(job: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()
