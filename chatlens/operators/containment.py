"""Set containment join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.joins import skew_join
from chatlens.session import materialize


def join_supersets(sets: DataFrame, supersets: DataFrame, column: str) -> DataFrame:
    """Join each distinct, non-empty array in ``column`` to the rows that contain all its terms.

    The result has that array and the other columns of ``supersets``. Each set uses its rarest term
    as the join key, and is dropped before the join if any of its terms is absent from
    ``supersets``. A frequent term is therefore probed only by sets that have no rarer term. Both
    inputs should be materialized.
    """
    postings = supersets.withColumn("_term", F.explode(column)).withColumnRenamed(
        column, "_all"
    )
    frequencies = materialize(
        postings.groupBy("_term").agg(F.count("*").alias("_n_rows"))
    )
    terms = sets.select(column, F.explode(column).alias("_term"))
    probes = (
        skew_join(terms, frequencies, ["_term"], "_n_rows")
        .groupBy(column)
        .agg(
            F.min(F.struct("_n_rows", "_term"))["_term"].alias("_term"),
            F.count("*").alias("_n"),
        )
        .filter(F.col("_n") == F.size(column))
    )
    is_subset = F.size(F.array_except(column, "_all")) == 0
    return probes.join(postings, "_term").filter(is_subset).drop("_term", "_n", "_all")
