"""Join helpers with broadcast size checks and data skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 20_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    The scan stops at the row limit, so the check is cheap regardless of table size.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*table.columns)))
    head = table.coalesce(1).limit(MAX_BROADCAST_ROWS + 1)
    n_rows, n_bytes = head.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if(is_small: bool, table: DataFrame) -> DataFrame:
    """Broadcast a lookup table if ``is_small``, as determined by :func:`fits_broadcast`.

    A larger table is materialized for a shuffle join, so that adaptive query execution (AQE) can
    split skewed partitions.
    """
    return F.broadcast(table) if is_small else materialize(table)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    The null-safe condition also gives each side its own exchange, even when the lookup was just
    grouped by the same keys. AQE needs that plan shape to split a hot key across tasks. If the
    lookup turns out to be small at runtime, AQE broadcasts it instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    how: str = "inner",
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table whose ``frequency_col`` is the row count per key.

    The ``hot_keys`` most frequent entries are broadcast, so their rows are never shuffled; with
    words as keys, that covers nearly all rows. Only the long tail uses a shuffle join. Both
    inputs are scanned twice and should be cheap to read.
    """
    hot_lookup = F.broadcast(
        lookup.orderBy(F.desc(frequency_col), *keys).limit(hot_keys)
    )
    joined_tail = df.join(hot_lookup, list(keys), "left_anti").join(
        lookup, list(keys), how
    )
    return df.join(hot_lookup, list(keys)).unionByName(joined_tail)
