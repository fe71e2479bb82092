"""Streaming jobs that monitor a change feed for degree growth and missing reverse edges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synweave.functions.time import MICROS_PER_SECOND, epoch_period_index, utc_day
from synweave.operators.changes import PAIR, change_order, valid_changes
from synweave.operators.joins import hub_join, union_by_name
from synweave.scratch import materialize
from synweave.sources.stored import KeyedTable
from synweave.sources.tables import SCHEMAS
from synweave.streaming.job import StreamJob


class DailyDegrees(StreamJob):
    """Tracks ``changes`` and end-of-day ``out_degree`` for each word and UTC day with a change.

    A late change corrects its own day and all later days. Only the affected pairs are recomputed:
    their previous contribution to each day is retracted and their new contribution is added.
    """

    feed_schema = SCHEMAS["edge_changes"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edits = KeyedTable(
            spark,
            f"{folder}/edits",
            "src STRING, dst STRING, change_id BIGINT, changed_at TIMESTAMP, op STRING",
            [*PAIR, "change_id"],
            lookup=PAIR,
        )
        self._days = KeyedTable(
            spark,
            f"{folder}/days",
            "word STRING, day DATE, changes BIGINT, growth BIGINT, out_degree BIGINT",
            ["word", "day"],
            lookup=["word"],
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        changes_df = materialize(valid_changes(batch_df).drop("weight").distinct())
        pairs_df = changes_df.select(*PAIR).distinct()
        history_df = materialize(self._edits.read(before=version, matching=pairs_df))
        self._edits.commit(
            version, changes_df.join(history_df, "change_id", "left_anti")
        )

        words_df = changes_df.select(F.col("src").alias("word")).distinct()
        contributions = [
            self._days.read(before=version, matching=words_df),
            _compute_daily_degree_deltas(history_df, sign=-1),
            _compute_daily_degree_deltas(
                history_df.unionByName(self._edits.upserts(version)), sign=1
            ),
        ]
        was_stored = F.col("out_degree").isNotNull()
        metrics = F.struct("changes", "growth", "out_degree")
        daily_df = (
            union_by_name(contributions)
            .groupBy("word", "day")
            .agg(
                F.sum("changes").alias("changes"),
                F.sum("growth").alias("growth"),
                F.max(F.when(was_stored, metrics)).alias("stored"),
            )
        )
        out_degree = F.sum("growth").over(Window.partitionBy("word").orderBy("day"))
        daily_df = daily_df.withColumn("out_degree", out_degree)
        self._days.commit(
            version, daily_df.filter(~F.col("stored").eqNullSafe(metrics))
        )

    def result(self) -> DataFrame:
        return self._days.read().drop("growth")


def _compute_daily_degree_deltas(changes_df: DataFrame, sign: int) -> DataFrame:
    """Compute the change count and source out-degree delta per pair and day, times ``sign``.

    The windows here and in ``DailyDegrees`` hold one row per day, even for a hot pair or word.
    """
    daily_df = changes_df.groupBy(*PAIR, utc_day("changed_at").alias("day")).agg(
        F.count("*").alias("changes"),
        F.max_by(F.expr("int(op = 'upsert')"), change_order()).alias("live"),
    )
    was_live = F.lag("live", 1, 0).over(Window.partitionBy(*PAIR).orderBy("day"))
    return daily_df.select(
        F.col("src").alias("word"),
        "day",
        (sign * F.col("changes")).alias("changes"),
        (sign * (F.col("live") - was_live)).alias("growth"),
    )


class MissingReverseAlerts(StreamJob):
    """Flags changes whose reverse edge has no change with the same ``op`` within ``seconds``.

    An alert is retracted when the reverse change arrives, however late. Time is divided into
    tumbling windows of ``seconds``, and only each pair's first and last change per window is kept:
    a match exists if and only if one of those is in range, in the same window or an adjacent one.
    """

    feed_schema = SCHEMAS["edge_changes"]
    _KIND = (*PAIR, "op")

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 3600):
        super().__init__(spark, folder)
        self._seconds = seconds
        self._periods = KeyedTable(
            spark,
            f"{folder}/periods",
            "src STRING, dst STRING, op STRING, period BIGINT, first TIMESTAMP, last TIMESTAMP",
            [*self._KIND, "period"],
            lookup=PAIR,
        )
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "change_id BIGINT, src STRING, dst STRING, op STRING, changed_at TIMESTAMP",
            [*self._KIND, "change_id"],
            lookup=PAIR,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        changes_df = materialize(valid_changes(batch_df).drop("weight").distinct())
        lookup_df = changes_df.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "op"
        ).distinct()
        stored_df = materialize(self._periods.read(before=version, matching=lookup_df))
        period = epoch_period_index("changed_at", self._seconds)
        period_keys = self._periods.keys

        new_bounds_df = changes_df.withColumns(
            {
                "period": period,
                "first": F.col("changed_at"),
                "last": F.col("changed_at"),
            }
        )
        merged_bounds_df = (
            union_by_name([new_bounds_df, stored_df])
            .groupBy(*period_keys)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.count("change_id").alias("arrivals"),
            )
        )
        self._periods.commit(version, merged_bounds_df.filter(F.col("arrivals") > 0))

        reverse_df = stored_df.union(self._periods.upserts(version)).selectExpr(
            "dst AS src",
            "src AS dst",
            "op",
            "explode(sequence(period - 1, period + 1)) AS period",
            "first",
            "last",
        )
        open_alerts_df = self._alerts.read(before=version, matching=lookup_df)
        candidates_df = union_by_name(
            [changes_df, open_alerts_df.withColumn("is_open", F.lit(True))]
        )
        changed_at_micros = F.unix_micros("changed_at")
        time_diffs = (
            F.abs(F.unix_micros(bound) - changed_at_micros)
            for bound in ("first", "last")
        )
        is_in_range = F.least(*time_diffs) <= self._seconds * MICROS_PER_SECOND
        status_df = (
            hub_join(
                candidates_df.withColumn("period", period),
                reverse_df,
                period_keys,
                "left",
            )
            .groupBy(*changes_df.columns)
            .agg(
                (F.count_if(is_in_range) > 0).alias("is_mirrored"),
                (F.count("is_open") > 0).alias("is_open"),
            )
        )
        alert_updates_df = status_df.filter("is_mirrored = is_open")
        self._alerts.commit(version, alert_updates_df, delete_if=F.col("is_mirrored"))

    def result(self) -> DataFrame:
        return self._alerts.read()
