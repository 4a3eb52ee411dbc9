"""Base class for streaming jobs: a landing directory, checkpointing and idempotent output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from chatlens.sources.lines import scan_to_lines
from chatlens.sources.tables import AppendOnlyTable, KeyedTable

BYTES_PER_CORE = 256 * 2**20


class StreamJob(ABC):
    """Reads new files from ``landing`` and incrementally updates the tables in ``folder``.

    Spark reuses the batch id when it replays a micro-batch after a failure. Every job writes its
    output under that id, so a replay overwrites instead of appending and each file takes effect
    exactly once. A micro-batch is limited to ``max_files`` files or, by default, to
    ``BYTES_PER_CORE`` bytes for each core in the cluster.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        max_files: int | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.max_files = max_files

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame to write."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`updates`. Implementations must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Triggers every ``interval`` if given; otherwise processes the available files and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.updates()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self.start().awaitTermination()

    def _landed_rows(self, schema: str) -> DataFrame:
        return self._reader().schema(schema).parquet(self.landing)

    def _landed_lines(self) -> DataFrame:
        return scan_to_lines(self._reader().text(self.landing), self.landing)

    def _appended(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def _keyed(self, name: str, schema: str, key: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.max_files:
            return reader.option("maxFilesPerTrigger", self.max_files)
        n_cores = self.spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", n_cores * BYTES_PER_CORE)
