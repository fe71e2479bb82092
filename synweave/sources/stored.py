"""Crash-safe Parquet tables that persist state between job runs.

Files are never overwritten, renamed or deleted, so the tables also work on object stores and
readers are isolated from writers. Each folder supports only one writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from synweave.folders import create_marker, get_directory_size, list_names
from synweave.operators.joins import hub_join
from synweave.sources.buckets import BucketTree, page_filter, slot

BUCKETS_SETTING = "spark.synweave.stored.buckets"

# Buckets above this size are split at their next compaction. One task writes this much as a single
# file; if a bucket spanned several files, a key lookup would read a page from each.
BUCKET_BYTES = 32 << 20

# Maximum number of rows per bucket for an initial bulk load.
BUCKET_ROWS = 750_000

# A lookup of up to ``PAGED_KEYS`` keys reads only their Parquet pages, of ``PAGE_ROWS`` rows each.
# With more keys, page pruning costs more than it saves, so their buckets are scanned in full.
PAGE_ROWS = 1000
PAGED_KEYS = 256

_COMMIT_MARKER_DIR = "_finished"
_BUCKET_COLUMN = "bucket"


def _get_marker_path(attempt: str) -> str:
    folder, _, name = attempt.rpartition("/")
    return f"{folder}/{_COMMIT_MARKER_DIR}/{name}"


class ResultStore:
    """A folder of named results, each committed atomically.

    Each write attempt uses its own folder and becomes visible only once its commit marker exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def paths(self) -> dict[str, str]:
        """Return the path of each committed result, in ascending name order."""
        attempts = list_names(self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}")
        return {
            attempt.rpartition(".")[0]: f"{self.folder}/{attempt}"
            for attempt in attempts
        }

    def save(
        self, name: str, df: DataFrame, split_by: str | None = None, **options: int
    ) -> None:
        """Save ``df`` under ``name``, unless a result with that name is already committed."""
        if name not in self.paths():
            attempt = f"{self.folder}/{name}.{uuid.uuid4().hex}"
            df.write.options(**options).parquet(attempt, partitionBy=split_by)
            create_marker(self.spark, _get_marker_path(attempt))

    def load_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the named result, calling ``build`` only if it has not been committed yet."""
        reader = self.spark.read
        if name not in self.paths():
            df = build()
            self.save(name, df)
            reader = reader.schema(df.schema)
        return reader.parquet(self.paths()[name])

    def load_all(self) -> DataFrame:
        """Load the union of all committed results."""
        return self.spark.read.parquet(*self.paths().values())


class KeyedTable:
    """A versioned table with one row per non-null key, supporting upserts and deletes.

    Each version stores only the rows it changes. Commits are idempotent per version, so a
    micro-batch can be replayed safely.

    Rows are bucketed by a hash of the ``lookup`` columns (all ``keys`` by default), and each file
    is sorted by that hash, so a lookup reads only the buckets and pages of its keys. A bucket that
    accumulates more than ``snapshot_every`` versions or ``BUCKET_BYTES`` of changes is compacted
    independently into a snapshot, and is split if it exceeds that size. The initial bucket count
    defaults to ``BUCKETS_SETTING``, falling back to one bucket per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        lookup: Sequence[str] | None = None,
        snapshot_every: int = 16,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._lookup = list(lookup or keys)
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self._stored_schema = (
            f"{schema}, _version BIGINT, _deleted BOOLEAN, _slot BIGINT"
        )
        self._changes = ResultStore(spark, f"{folder}/changes")
        self._snapshots = ResultStore(spark, f"{folder}/snapshots")
        self._snapshot_every = snapshot_every
        self._tree = BucketTree(
            _get_or_init_bucket_count(spark, f"{folder}/buckets", buckets)
        )
        self._buckets_in = cache(partial(_list_buckets, spark))
        self._bytes_in = cache(partial(get_directory_size, spark))

    def next_version(self) -> int:
        return max(self._versions(self._changes), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was before version ``before`` was committed.

        ``matching`` holds the lookup columns and optionally other keys, and should be materialized.
        If given, only rows that match one of its rows are returned, and only their buckets are read.
        """
        layers = self._layers(before)
        if matching is None or not layers:
            return self._live(self._merged(layers.values()))
        buckets, page_predicate = self._located(matching, layers)

        def filter_matching(df: DataFrame) -> DataFrame:
            return hub_join(
                df.filter(page_predicate), matching, matching.columns, "left_semi"
            )

        return self._live(
            self._merged([layers[n] for n in layers if n in buckets], filter_matching)
        )

    def upserts(self, version: int | None = None) -> DataFrame:
        """Return the change feed: the rows upserted by ``version``, or by all versions."""
        versions = self._versions(self._changes).items()
        return self._live(
            self._scan([path for n, path in versions if version in (None, n)])
        )

    def commit(
        self, version: int, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Atomically upsert ``df`` (one row per key). Rows matching ``delete_if`` are deletes."""
        self._commit(version, df, delete_if, self._bucket(self._layers(before=version)))

    def fill(self, df: DataFrame, size: int) -> None:
        """Bulk load about ``size`` rows as version 0, into pre-split buckets.

        A regular commit of a very large input would write it a second time to split the buckets.
        """
        num_roots = self._tree.roots
        split_counts = dict.fromkeys(
            range(num_roots), size // (num_roots * BUCKET_ROWS) + 1
        )
        self._commit(
            0, df, None, self._tree.split(self._hash(), self._bucket([]), split_counts)
        )

    def commit_nothing(self, version: int) -> None:
        """Commit an empty version."""
        self.commit(version, self._scan([]))

    def superseded_paths(self) -> list[str]:
        """List the markers and data folders that a retention job may delete, in a safe order.

        They are not needed to read the current rows or replay the latest version. Deleting them
        truncates the change feed.
        """
        last_version = self.next_version() - 1
        layers = self._layers(before=last_version).values()
        referenced_folders = {
            path.rpartition("/")[0] for paths in layers for path in paths
        }
        last_snapshot = max(
            self._versions(self._snapshots, before=last_version), default=0
        )
        folders = [
            path
            for store in (self._changes, self._snapshots)
            for path in self._versions(store, before=last_snapshot).values()
            if path not in referenced_folders
        ]
        return [*map(_get_marker_path, folders), *folders]

    def _commit(
        self, version: int, df: DataFrame, delete_if: Column | None, bucket: Column
    ) -> None:
        versioned_df = df.select(
            *map(self._typed, self._types),
            F.lit(version).cast("bigint").alias("_version"),
            (F.lit(False) if delete_if is None else delete_if).alias("_deleted"),
        )
        self._save(self._changes, version, versioned_df, bucket)
        # Later versions depend on the bucket layout they saw, so only the latest may split buckets.
        if version + 1 == self.next_version():
            self._compact(version)

    def _typed(self, name: str) -> Column:
        return F.col(name).cast(self._types[name])

    def _hash(self) -> Column:
        return F.xxhash64(*map(self._typed, self._lookup))

    def _bucket(self, active_buckets: Collection[int]) -> Column:
        return self._tree.route(self._hash(), active_buckets)

    def _placed(self, df: DataFrame, bucket: Column) -> DataFrame:
        return df.withColumns(
            {_BUCKET_COLUMN: bucket, "_slot": slot(self._hash(), bucket)}
        )

    def _located(
        self, matching: DataFrame, active_buckets: Collection[int]
    ) -> tuple[set[int], str]:
        """Return the buckets that hold the matching rows, and a predicate for page pruning."""
        locations_df = self._placed(matching, self._bucket(active_buckets)).select(
            _BUCKET_COLUMN, "_slot"
        )
        locations = locations_df.distinct().limit(PAGED_KEYS + 1).collect()
        buckets = {bucket for bucket, _ in locations}
        if len(locations) <= PAGED_KEYS:
            # Files that predate the sorted layout have no slots.
            slots = sorted(row["_slot"] for row in locations)
            return buckets, f"_slot IS NULL OR {page_filter('_slot', slots)}"
        if not buckets.issuperset(active_buckets):
            buckets = set(locations_df.agg(F.collect_set(_BUCKET_COLUMN)).first()[0])
        return buckets, "TRUE"

    def _compact(self, version: int) -> None:
        """Snapshot this version's buckets that are due for compaction, splitting them as needed."""
        layers = self._layers(before=version + 1)
        changed_buckets = self._buckets_in(self._versions(self._changes)[version])
        to_compact = {
            n: layers[n]
            for n in changed_buckets
            if n in layers and self._is_due(layers[n])
        }
        if not to_compact:
            return
        split_counts = {
            n: sum(map(self._bytes_in, paths)) // BUCKET_BYTES + 1
            for n, paths in to_compact.items()
        }
        bucket = self._tree.split(self._hash(), self._bucket(layers), split_counts)
        # Keep this version's tombstones; otherwise a bucket they emptied would get no snapshot.
        merged_df = self._merged(to_compact.values()).filter(
            f"NOT _deleted OR _version = {version}"
        )
        self._save(self._snapshots, version, merged_df, bucket)

    def _is_due(self, paths: Sequence[str]) -> bool:
        """Return whether a bucket needs compaction.

        Only changes count towards the size, or a hot key would be rewritten by every version.
        """
        change_paths = (path for path in paths if path.startswith(self._changes.folder))
        return (
            len(paths) > self._snapshot_every
            or sum(map(self._bytes_in, change_paths)) > BUCKET_BYTES
        )

    def _save(
        self, store: ResultStore, version: int, df: DataFrame, bucket: Column
    ) -> None:
        bucketed_df = self._placed(df, bucket).hint("rebalance", _BUCKET_COLUMN)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, "_slot")
        store.save(
            str(version),
            sorted_df,
            _BUCKET_COLUMN,
            **{"parquet.page.row.count.limit": PAGE_ROWS},
        )

    def _layers(self, before: int | None = None) -> dict[int, list[str]]:
        """Return each bucket's paths to merge, oldest first: its last snapshot and later changes."""
        commits = [
            (version, store is self._snapshots, path)
            for store in (self._changes, self._snapshots)
            for version, path in self._versions(store, before).items()
        ]
        layers = defaultdict(list)
        for _, is_snapshot, path in sorted(commits):
            for bucket in self._buckets_in(path):
                if is_snapshot:
                    for superseded_bucket in (*self._tree.ancestors(bucket), bucket):
                        layers.pop(superseded_bucket, None)
                layers[bucket].append(f"{path}/{_BUCKET_COLUMN}={bucket}")
        return dict(layers)

    def _merged(
        self,
        layers: Collection[list[str]],
        wanted: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, including tombstones. Base layers are not aggregated."""

        def scan_layers(layer_slice: slice) -> DataFrame:
            df = self._scan([path for paths in layers for path in paths[layer_slice]])
            return wanted(df) if wanted else df

        df, depth = scan_layers(slice(1)), max(map(len, layers), default=0)
        if depth > 1:
            changes_df = scan_layers(slice(1, None))
            unchanged_df = df.join(changes_df, self.keys, "left_anti")
            if depth > 2:
                latest_row = F.expr("max_by(struct(*), _version) AS row")
                changes_df = (
                    changes_df.groupBy(*self.keys).agg(latest_row).select("row.*")
                )
            df = unchanged_df.unionByName(changes_df)
        return df

    @staticmethod
    def _versions(store: ResultStore, before: int | None = None) -> dict[int, str]:
        version_paths = ((int(name), path) for name, path in store.paths().items())
        return {
            version: path
            for version, path in version_paths
            if before is None or version < before
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").select(*self._types)


def _list_buckets(spark: SparkSession, path: str) -> list[int]:
    name_parts = (
        name.partition(f"{_BUCKET_COLUMN}=") for name in list_names(spark, path)
    )
    return [int(bucket) for _, _, bucket in name_parts if bucket]


def _get_or_init_bucket_count(
    spark: SparkSession, folder: str, wanted: int | None
) -> int:
    """Return the table's root bucket count (before any splits), persisting it on first use."""
    if not (markers := list_names(spark, folder)):
        wanted = wanted or spark.conf.get(BUCKETS_SETTING, None)
        markers = [wanted or spark.sparkContext.defaultParallelism]
        create_marker(spark, f"{folder}/{markers[0]}")
    return int(markers[0])
