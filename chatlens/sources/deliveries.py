"""A directory of delivered files, listed once and read in full, by name, or as byte streams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.arrays import bind
from chatlens.operators.joins import broadcast_if, fits_broadcast
from chatlens.session import task_count, using_settings
from chatlens.sources import folders
from chatlens.sources.lines import HIDDEN_NAME, scan_to_lines, relative_file_name
from chatlens.sources.tables import create_small_table

INLINE_SETTING = "spark.chatlens.files.inlineBytes"
INLINE_BYTES = 32 * 2**20

_MAX_PRUNED_FILES = 100_000
_HASH_BYTES = 8
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "64k"
_RANGE_BYTES, _BUFFER_BYTES = 256 * 2**20, 2**20


@dataclass(frozen=True)
class Delivery:
    """The files under ``path``: Spark's file ``scan``, plus the ``hidden`` entries it skips.

    Files up to ``spark.chatlens.files.inlineBytes`` are loaded inline as a single value. Larger
    files are streamed through PyArrow, so executors need credentials that PyArrow can discover.
    """

    spark: SparkSession
    path: str
    scan: DataFrame
    hidden: list[str]
    chosen: DataFrame | None = None
    chosen_hashes: bytes | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Delivery:
        """Create a delivery by listing a directory or a single file."""
        scan = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        return cls(spark, path, scan, folders.list_hidden_entries(spark, path))

    def only(self, files: DataFrame) -> Delivery:
        """Return a copy that reads only ``files``, a materialized table of ``file_name``."""
        names = files.select("file_name")
        hashes = names.select(_name_hash()).limit(_MAX_PRUNED_FILES + 1).toArrow()[0]
        blob = (
            b"".join(sorted(hashes.to_pylist()))
            if len(hashes) <= _MAX_PRUNED_FILES
            else None
        )
        return replace(
            self, chosen=broadcast_if(fits_broadcast(names), names), chosen_hashes=blob
        )

    def names(self) -> DataFrame:
        """List each visible ``file_name``, selected or not, repeated for each part file."""
        return folders.list_scan_files(self.scan).select(self._name("uri"))

    def stamps(self) -> DataFrame:
        """Return ``n_bytes`` per ``file_name`` and a ``stamp`` hash that changes on any write."""
        stamp = F.xxhash64("path", "length", "modificationTime").alias("stamp")
        # The scan skips both empty and hidden files.
        all_names = self.names().union(self.unread().select("file_name"))
        return (
            self.scan.select(self._name(), "length", stamp)
            .unionByName(all_names, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(F.sum("length").alias("n_bytes"), F.bit_xor("stamp").alias("stamp"))
            .fillna(0)
        )

    def fingerprint(self) -> str:
        """Hash the names, sizes and modification times of all files without opening them."""
        return folders.scan_fingerprint(self.scan, self.hidden)

    def digests(self) -> DataFrame:
        """Compute a content ``digest`` per non-empty ``file_name``, splitting large files."""
        part = F.regexp_extract("path", r"/(part-[^/]*+)\z", 1)
        small_df, large_df = self._by_size(F.lit(True))
        offsets = F.explode(
            F.sequence(F.lit(0), F.col("length") - 1, F.lit(_RANGE_BYTES))
        )
        ranges = large_df.select(
            "file_name", part.alias("part"), offsets.alias("start"), "path"
        )
        range_hashes = ranges.repartition(
            task_count(self.spark), "path", "start"
        ).mapInArrow(
            _hash_ranges, "file_name string, part string, start long, sha256 string"
        )
        return (
            range_hashes.union(
                small_df.select("file_name", part, F.lit(0), F.sha2("content", 256))
            )
            .groupBy("file_name")
            .agg(F.bit_xor(F.xxhash64("part", "start", "sha256")).alias("digest"))
        )

    def contents(self, suffix: str) -> DataFrame:
        """Return ``file_name`` and :func:`open_content` inputs for files ending in ``suffix``."""
        has_suffix = F.col("file_name").endswith(suffix)
        files_df, large_df = self._by_size(has_suffix)
        listed_df = self.among_chosen(self.names().filter(has_suffix))
        empty_files_df = listed_df.subtract(self.scan.select(self._name()))
        for df in (large_df, empty_files_df.withColumn("content", F.lit(b""))):
            files_df = files_df.unionByName(df, allowMissingColumns=True)
        return files_df.select("file_name", "path", "content")

    def lines(self) -> DataFrame:
        """Read every line as ``file_name``, ``raw_line`` and ``line_text``."""
        scan = self.spark.read.text(self.path, recursiveFileLookup=True)
        return self.among_chosen(scan_to_lines(scan, self.path))

    def unread(self) -> DataFrame:
        """Return a quarantine row for each file or directory Spark skips because of its name."""
        rows = [(name, HIDDEN_NAME, None) for name in self.hidden]
        return self.among_chosen(
            create_small_table(self.spark, rows, schemas.QUARANTINE)
        )

    def among_chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``file_name`` is selected.

        Spark pushes the name filter down to the file listing, so other files are never opened.
        """
        if self.chosen_hashes is not None:
            df = df.filter(_file_name_in_hashes(self.chosen_hashes))
        return (
            df
            if self.chosen is None
            else df.join(self.chosen, "file_name", "left_semi")
        )

    def _by_size(self, predicate: Column) -> tuple[DataFrame, DataFrame]:
        size = F.col("file_size")
        limit = inline_bytes(self.spark)
        files = self.scan.select(self._name(), "_metadata.file_size", "*")
        files = self.among_chosen(files.filter(predicate))
        return files.filter(size <= limit), files.filter(size > limit).drop("content")

    def _name(self, uri: str = "_metadata.file_path") -> Column:
        return relative_file_name(self.spark, self.path, uri).alias("file_name")


def small_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Lower the file open cost within a ``with`` block, unless the session already sets it.

    This packs many small files into each task. With Spark's 4 MB default, a task gets only a few.
    """
    open_cost = spark.conf.get(_OPEN_COST_SETTING, None) or _OPEN_COST
    return using_settings(spark, {_OPEN_COST_SETTING: open_cost})


def inline_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a file that is loaded inline rather than streamed."""
    return int(spark.conf.get(INLINE_SETTING, str(INLINE_BYTES)))


def open_content(path: str | None, content: bytes | None) -> pa.NativeFile:
    """Open a seekable stream over ``content``, or ``path`` if that is null. Runs on executors."""
    if content is not None:
        return pa.BufferReader(content)
    file_system, location = fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://"), ":/@")
    )
    return file_system.open_input_file(location)


def _name_hash() -> Column:
    return F.substring(F.unhex(F.sha2("file_name", 256)), 1, _HASH_BYTES)


def _file_name_in_hashes(hashes: bytes) -> Column:
    """Build a predicate that binary-searches the sorted ``hashes`` for the ``file_name`` hash.

    The hashes stay a single binary literal. A list would add per-element overhead to every query
    plan and every task.
    """
    n_hashes = len(hashes) // _HASH_BYTES
    steps = F.lit(
        [2**power for power in reversed(range(max(n_hashes, 1).bit_length()))]
    )

    def search(blob: Column, key: Column) -> Column:
        def hash_at(index: Column) -> Column:
            return F.substring(blob, index * _HASH_BYTES + 1, _HASH_BYTES)

        def advance(index: Column, step: Column) -> Column:
            can_advance = (index + step < n_hashes) & (hash_at(index + step) <= key)
            return F.when(can_advance, index + step).otherwise(index)

        return hash_at(F.aggregate(steps, F.lit(0), advance)) == key

    return bind(
        _name_hash(), lambda key: bind(F.lit(hashes), lambda blob: search(blob, key))
    )


def _hash_ranges(ranges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_range(path: str, start: int) -> str:
        hasher = hashlib.sha256()
        with open_content(path, None) as file:
            for offset in range(
                start, min(start + _RANGE_BYTES, file.size()), _BUFFER_BYTES
            ):
                hasher.update(file.read_at(_BUFFER_BYTES, offset))
        return hasher.hexdigest()

    for batch in ranges:
        digests = map(hash_range, batch["path"].to_pylist(), batch["start"].to_pylist())
        yield batch.drop_columns("path").append_column(
            "sha256", pa.array(digests, pa.string())
        )
