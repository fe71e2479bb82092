import os

import pytest

from synweave.session import build_session
from synweave.sources.tables import SCHEMAS
from tests.awkward_lexicon import make_edge_case_tables
from tests.support import write_rows

# JVM options tuned for many short jobs rather than long-running ones.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=400m -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "synweave-tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # On a few hundred rows, preparing a plan takes longer than running it.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.synweave.stored.buckets": "2",
            # Far from UTC, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins so that small tables shuffle like large ones."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def small_lexicon():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_lexicon():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def make_lexicon(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a lexicon folder; other tables are empty."""

    def write_lexicon(**tables):
        folder = tmp_path_factory.mktemp("lexicon")
        for name, schema in SCHEMAS.items():
            write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
        return str(folder)

    return write_lexicon


@pytest.fixture(scope="session")
def awkward_lexicon(make_lexicon):
    return make_lexicon(**make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_lexicon(make_lexicon):
    return make_lexicon()


@pytest.fixture(scope="session")
def frame(spark, tmp_path_factory):
    """Return a factory for DataFrames backed by a Parquet file, like production inputs."""

    def make_df(rows, schema):
        path = tmp_path_factory.mktemp("frame") / "rows.parquet"
        write_rows(path, SCHEMAS.get(schema, schema), rows)
        return spark.read.schema(SCHEMAS.get(schema, schema)).parquet(str(path))

    return make_df
