"""Deterministic row keys and partitioning for tables that may have many duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate within each input partition, adding a unique ``row_key`` and a ``copies`` count.

    The key is a content hash, so it is stable across task retries, which a row counter would not
    guarantee. It includes the partition id, so a row with billions of duplicates does not cause
    skew. The result is partitioned by ``row_key``, so exploding and regrouping its rows needs no
    further shuffle.
    """
    row_json = F.to_json(F.struct(*df.columns, "_partition"))
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("row_key", F.unhex(F.sha2(row_json, 224)))
        .groupBy("row_key")
        .agg(F.first(F.struct(*df.columns)).alias("row"), F.count("*").alias("copies"))
        .select("row_key", "row.*", "copies")
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, then drop ``copies`` and ``row_key``."""
    exploded = df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return exploded.drop("_copy", "copies", "row_key")


def repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition and sort rows by their values alone, independent of input files and cluster size.

    Seeded sampling is reproducible only with a deterministic layout. Duplicates of a row are
    distributed evenly across all partitions.
    """
    total, salt = F.col("_total"), F.col("_share")
    salted = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_total"))
        .withColumn(
            "_share",
            F.explode(F.sequence(F.lit(1), F.least(total, F.lit(n_partitions)))),
        )
        .withColumns(
            {
                "copies": F.floor((total - salt) / n_partitions) + 1,
                "_order": F.xxhash64(*df.columns),
            }
        )
    )
    partition_id = ((F.pmod("_order", F.lit(n_partitions)) + salt) % n_partitions).cast(
        "int"
    )
    partitioned = salted.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("_order")
    return expand_duplicates(partitioned).select(*df.columns)
