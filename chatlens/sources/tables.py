"""Parquet tables that are overwritten in full, appended to by partition, or upserted by key."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlens import schemas
from chatlens.operators.joins import broadcast_if, fits_broadcast, join_lookup
from chatlens.session import MATERIALIZE_SETTINGS, using_settings
from chatlens.sources import folders

BUCKETS_SETTING = "spark.chatlens.keyed.buckets"
N_BUCKETS = 16

_BUCKET, _HASHED = "bucket_of_", "hashed"
_CHANGES = "changes"
_SINCE = "since"
_SNAPSHOT = "snapshot"
_HIDDEN_COLUMNS = "_cleared boolean, _hash bigint, _version string"
_HASH_BITS = 40
_MEASURED_BUCKETS = 4

# Data skipping uses page statistics for small key sets and row group Bloom filters for larger ones.
_PAGE_BYTES = 16 * 2**10
_ROW_GROUP_BYTES = 32 * 2**20
_MAX_PAGE_KEYS, _MAX_ROW_GROUP_KEYS = 500, 100_000
_SKIPPABLE_FILES = {
    "parquet.block.size": _ROW_GROUP_BYTES,
    "parquet.page.row.count.limit": 128,
    "parquet.bloom.filter.enabled#_hash": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#_hash": 10,
    "parquet.enable.dictionary#_hash": False,
}


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_table(spark, f"{data_dir}/{name}.parquet", schemas.INPUT_TABLES[name])


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    folders.overwrite_writer(rows, path).format("parquet").save()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_intermediate(rows: DataFrame, path: str) -> DataFrame:
    """Save an intermediate result with :func:`save_table`, freeing its shuffle files right away."""
    with using_settings(rows.sparkSession, MATERIALIZE_SETTINGS):
        return save_table(rows, path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, via Arrow so that reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame, which the optimizer prunes from any plan that uses it."""
    return create_small_table(spark, [], schema)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table of numbered partitions. A retry overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def parts(self, before: int | None = None) -> list[int]:
        """Return the ids of the completed partitions in ascending order."""
        dir_names = folders.list_completed_subfolders(self.spark, self.path)
        part_ids = sorted(int(name.removeprefix("batch=")) for name in dir_names)
        return [part_id for part_id in part_ids if before is None or part_id < before]

    def write(self, rows: DataFrame, part: int) -> DataFrame:
        """Write one partition and return a DataFrame that reads it back."""
        return save_table(
            rows.select(*schemas.column_names(self.schema)), self._folder(part)
        )

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """Read the given partitions, or all completed partitions by default."""
        paths = [
            self._folder(part) for part in (self.parts() if parts is None else parts)
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_numbered(self, parts: list[int], name: str) -> DataFrame:
        """Read one or more partitions, with the partition id in column ``name``."""
        reader = self.spark.read.schema(f"{self.schema}, batch int").option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, parts)).withColumnRenamed(
            "batch", name
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest completed partition, for tables where each one is a full snapshot."""
        return self.read(self.parts(before)[-1:])

    def _folder(self, part: int) -> str:
        return f"{self.path}/batch={part}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows of a key together.

    An upsert writes only the changed keys to a new version directory, so the table stays readable
    if the write fails midway. Readers resolve each key to the latest version that contains it.

    Keys are hashed into buckets, and each file is sorted by that hash. A key lookup opens only the
    matching buckets and pushes the hashes down to Parquet, which skips the other pages.

    After ``max_changes`` upserts, the newest versions of a bucket are compacted, going back as far
    as their sizes justify. A large table is therefore fully rewritten only once the changes reach
    about half its size.

    ``n_buckets`` defaults to ``spark.chatlens.keyed.buckets`` and applies only at table creation.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    max_changes: int = 8
    n_buckets: int | None = None

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those before version ``before``, optionally for ``keys`` only."""
        n_buckets, live_dirs = self._live_versions(before)
        if keys is None or not live_dirs:
            return self._visible(self._merge(n_buckets, live_dirs))
        keys = keys.select(self.key).distinct()
        hashes = keys.select(self._hash(n_buckets)).limit(_MAX_ROW_GROUP_KEYS + 1)
        hashes = hashes.toArrow()[0].to_pylist()
        key_buckets = {key_hash >> _HASH_BITS for key_hash in hashes}
        if len(hashes) > _MAX_ROW_GROUP_KEYS:
            key_buckets = {
                row[0]
                for row in keys.select(self._bucket(n_buckets)).distinct().collect()
            }
        live_dirs = {
            bucket: live_dirs[bucket] for bucket in key_buckets & live_dirs.keys()
        }
        keys = broadcast_if(fits_broadcast(keys), keys)
        return self._visible(
            self._merge(n_buckets, live_dirs, keys, self._skipping(hashes, live_dirs))
        )

    def replace(
        self,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows of each key, and delete keys found only in ``cleared``.

        Streaming jobs pass the batch id as ``version``, so a replay overwrites the same version.
        """
        if version is None:
            completed_dirs = folders.list_completed_subfolders(self.spark, self.path)
            version = _parse_version(completed_dirs[-1]) + 1 if completed_dirs else 0
        n_buckets, previous_dirs = self._live_versions(version)

        def write_version(rows: DataFrame, kind: str) -> None:
            bucket_col = f"{_BUCKET}{n_buckets}"
            folder = f"{self.path}/_version={version:012d}-{_HASHED}-{kind}"
            bucketed_df = rows.withColumn(bucket_col, self._bucket(n_buckets)).hint(
                "rebalance", bucket_col
            )
            hashed_df = bucketed_df.withColumn("_hash", self._hash(n_buckets))
            writer = folders.overwrite_writer(
                hashed_df.sortWithinPartitions(bucket_col, "_hash"), folder, bucket_col
            )
            writer.format("parquet").options(**_SKIPPABLE_FILES).save()

        changes_df = rows.select(*self._columns(), F.lit(False).alias("_cleared"))
        if cleared is not None:
            tombstones_df = cleared.select(self.key, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        write_version(changes_df, _CHANGES if previous_dirs else _SNAPSHOT)
        _, live_dirs = self._live_versions(version + 1)
        candidate_dirs = {
            bucket: names
            for bucket, names in live_dirs.items()
            if len(names) > self.max_changes + 1
        }
        if not candidate_dirs:
            return
        start_version = self._worth_merging(candidate_dirs)
        dirs_to_compact = {
            bucket: [
                name
                for name in candidate_dirs[bucket]
                if _parse_version(name) >= start_version
            ]
            for bucket in candidate_dirs
        }
        compacted_df = self._merge(
            n_buckets,
            {bucket: names for bucket, names in dirs_to_compact.items() if names},
        )
        if dirs_to_compact == candidate_dirs:
            write_version(
                compacted_df.where(~F.col("_cleared").eqNullSafe(True)), _SNAPSHOT
            )
        else:
            write_version(compacted_df, f"{_SINCE}-{start_version}")

    def _live_versions(self, before: int | None) -> tuple[int, dict[int, list[str]]]:
        """Return the bucket count and, per bucket, the directories not superseded by compaction."""
        n_buckets = self.n_buckets or self.spark.conf.get(
            BUCKETS_SETTING, str(N_BUCKETS)
        )
        completed_dirs = set(folders.list_completed_subfolders(self.spark, self.path))
        live_dirs = {}
        for path in folders.glob_paths(self.spark, self.path, f"*/{_BUCKET}*"):
            version_dir, bucket_dir = path.split("/")
            if version_dir in completed_dirs and (
                before is None or _parse_version(version_dir) < before
            ):
                n_buckets, bucket = map(
                    int, bucket_dir.removeprefix(_BUCKET).split("=")
                )
                first_version = _parse_first_version(version_dir)
                retained_dirs = (
                    name
                    for name in live_dirs.get(bucket, [])
                    if _parse_version(name) < first_version
                )
                live_dirs[bucket] = [*retained_dirs, version_dir]
        return int(n_buckets), live_dirs

    def _stored_bytes(self, live_dirs: dict[int, list[str]]) -> dict[int, float]:
        """Estimate each version's size in bytes across the given buckets by sampling a few."""
        buckets_by_dir = defaultdict(list)
        sizes = Counter()
        for bucket, names in live_dirs.items():
            for name in names:
                buckets_by_dir[name].append(str(bucket))
        for name, buckets in buckets_by_dir.items():
            sampled_buckets = buckets[:_MEASURED_BUCKETS]
            pattern = f"{self.path}/{name}/{_BUCKET}*={{{','.join(sampled_buckets)}}}"
            mean_bytes = folders.size(self.spark, pattern) / len(sampled_buckets)
            sizes[_parse_version(name)] += len(buckets) * mean_bytes
        return sizes

    def _worth_merging(self, candidate_dirs: dict[int, list[str]]) -> int:
        """Return the oldest version to include in a compaction.

        The two newest versions are always included. Older ones are added as long as each is at
        most twice the combined size of all later versions.
        """
        sizes = self._stored_bytes(candidate_dirs)
        latest_version, start_version, *older_versions = sorted(sizes, reverse=True)
        total_bytes = sizes[latest_version] + sizes[start_version]
        for version in older_versions:
            if sizes[version] > 2 * total_bytes:
                break
            start_version = version
            total_bytes = total_bytes + sizes[version]
        return start_version

    def _skipping(
        self, hashes: list[int], live_dirs: dict[int, list[str]]
    ) -> Column | None:
        """Build a data-skipping predicate for the given hashes, or ``None`` if it would not help."""
        # Directories written by earlier releases have no hash column.
        if not all(_HASHED in name for names in live_dirs.values() for name in names):
            return None
        n_bytes = sum(self._stored_bytes(live_dirs).values())
        if len(hashes) <= min(_MAX_PAGE_KEYS, n_bytes / _PAGE_BYTES):
            return F.expr(_build_or_predicate(hashes))
        if len(hashes) <= min(_MAX_ROW_GROUP_KEYS, n_bytes / _ROW_GROUP_BYTES):
            return F.expr(f"_hash IN ({', '.join(map(str, hashes))})")
        return None

    def _merge(
        self,
        n_buckets: int,
        live_dirs: dict[int, list[str]],
        keys: DataFrame | None = None,
        pushdown_filter: Column | None = None,
    ) -> DataFrame:
        """Return the latest version of each key, including ``_cleared`` tombstone rows."""
        partitions = [
            f"{name}/{_BUCKET}{n_buckets}={bucket}"
            for bucket in live_dirs
            for name in live_dirs[bucket]
        ]
        if not partitions:
            return empty_table(self.spark, f"{self.schema}, _cleared boolean")
        reader = self.spark.read.schema(f"{self.schema}, {_HIDDEN_COLUMNS}")
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{p}" for p in partitions)
        )
        if pushdown_filter is not None:
            df = df.where(pushdown_filter)
        if keys is not None:
            df = join_lookup(df, keys, [self.key], "left_semi")
        if len(partitions) > len(live_dirs):
            changes_df = df.where(~F.col("_version").endswith(_SNAPSHOT))
            latest_versions_df = changes_df.groupBy(self.key).agg(
                F.max("_version").alias("_latest")
            )
            df = join_lookup(df, latest_versions_df, [self.key], "left")
            df = df.where(F.col("_version") == F.coalesce("_latest", "_version"))
        return df.select(*self._columns(), "_cleared")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("_cleared").eqNullSafe(True)).select(*self._columns())

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets))

    def _hash(self, n_buckets: int) -> Column:
        """Hash the key with its bucket id in the high bits, so buckets' page ranges never overlap."""
        low_bits = F.shiftrightunsigned(F.xxhash64(self.key), 64 - _HASH_BITS)
        return F.shiftleft(self._bucket(n_buckets), _HASH_BITS) + low_bits

    def _columns(self) -> list[str]:
        return schemas.column_names(self.schema)


def _parse_version(name: str) -> int:
    return int(name.removeprefix("_version=").split("-")[0])


def _parse_first_version(name: str) -> int:
    """Return the earliest version that a version directory covers."""
    if name.endswith(_CHANGES):
        return _parse_version(name)
    return 0 if name.endswith(_SNAPSHOT) else int(name.split("-")[-1])


def _build_or_predicate(hashes: list[int]) -> str:
    """Build a balanced OR tree of equality predicates on ``_hash``.

    Parquet skips pages for equalities but not for an IN list. Balancing keeps the tree shallow.
    """
    if len(hashes) < 2:
        return f"_hash = {hashes[0]}" if hashes else "false"
    mid = len(hashes) // 2
    return (
        f"({_build_or_predicate(hashes[:mid])} OR {_build_or_predicate(hashes[mid:])})"
    )
