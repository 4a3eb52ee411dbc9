"""Utilities for output directories on any file system that Spark can write to.

Spark writes ``_SUCCESS`` to a directory after all of its data, so that file marks the output as
complete. No other state is needed to resume a job.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
_INPUTS_MARKER = "_INPUTS-"
# Marker and metadata entries that Spark and this library write alongside the data files.
_MARKERS = (
    SUCCESS_MARKER,
    f"{_INPUTS_MARKER}*",
    "_temporary",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
    ".spark-staging-*",
    ".*.crc",
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the output's completion time in epoch milliseconds, or ``None`` if incomplete."""
    markers = _glob(spark, f"{folder}/{SUCCESS_MARKER}")
    return markers[0].getModificationTime() if markers else None


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    return [
        path.split("/")[0] for path in glob_paths(spark, folder, f"*/{SUCCESS_MARKER}")
    ]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files under the paths that match a glob pattern."""
    fs, _ = _resolve_hadoop_path(spark, pattern)
    paths = (status.getPath() for status in _glob(spark, pattern))
    return sum(fs.getContentSummary(path).getLength() for path in paths)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    statuses = _glob(spark, f"{folder}/{pattern}")
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch all paths in a single JVM call; one round trip per path would be far slower.
    joined_paths = _to_scala_seq(spark, paths).mkString("\0")
    n_components = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-n_components:]) for path in joined_paths.split("\0")
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without transferring the list to Python."""
    spark = scan_df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, scan_df._jdf.inputFiles()), encoder
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entries under ``folder`` that Spark skips because they start with ``_`` or ``.``.

    Known marker and metadata entries are excluded.
    """
    hidden_paths, parent_glob = [], ""
    while len(_glob(spark, f"{folder}/{parent_glob}*")):
        hidden_paths += glob_paths(spark, folder, f"{parent_glob}[_.]*")
        parent_glob += "[^_.]*/"

    def is_skipped_data(name: str) -> bool:
        # Spark does read names that look like partition directories (_key=value).
        return not any(fnmatchcase(name, pattern) for pattern in (*_MARKERS, "_*=*"))

    return [path for path in hidden_paths if is_skipped_data(path.split("/")[-1])]


def fingerprint(spark: SparkSession, *paths: str | None) -> str:
    """Hash the names, sizes and modification times of files in ``paths`` without opening them."""
    input_paths = [path for path in paths if path]
    if not input_paths:
        return "none"
    files_df = spark.read.format("binaryFile").load(
        input_paths, recursiveFileLookup=True
    )
    return scan_fingerprint(
        files_df,
        [name for path in input_paths for name in list_hidden_entries(spark, path)],
    )


def scan_fingerprint(files_df: DataFrame, hidden_paths: list[str]) -> str:
    """Compute the :func:`fingerprint` from an existing file listing."""
    files_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(
        F.hex(F.xxhash64(files_hash, F.lit("/".join(hidden_paths))))
    ).first()[0]


def write_input_fingerprint(spark: SparkSession, folder: str, digest: str) -> None:
    """Write a marker file that records the :func:`fingerprint` of a completed output's inputs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_INPUTS_MARKER}{digest}")
    fs.create(hadoop_path).close()


def matches_input_fingerprint(spark: SparkSession, folder: str, digest: str) -> bool:
    """Return whether :func:`write_input_fingerprint` recorded ``digest`` in ``folder``."""
    return exists(spark, f"{folder}/{_INPUTS_MARKER}{digest}")


def overwrite_writer(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites the existing output in ``folder``.

    Raises ``FileExistsError`` if the path contains anything other than Spark output, so a
    mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        n_entries = len(fs.listStatus(hadoop_path))
        output_patterns = ",".join(
            [f"{partition_by}=*" if partition_by else "part-*", *_MARKERS]
        )
        if n_entries > len(_glob(spark, f"{folder}/{{{output_patterns}}}")):
            raise FileExistsError(
                f"{folder} holds files that are not the output of an earlier run"
            )
    writer = df.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static"
    )
    return writer.partitionBy(partition_by) if partition_by else writer


def _to_scala_seq(spark: SparkSession, java_array):
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
