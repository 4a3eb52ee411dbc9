"""Deduplication, ordering and sessionization for the at-least-once message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.chat import AGENT, normalize_party
from chatlens.functions.dates import MICROS_PER_MINUTE, time_bucket_start
from chatlens.operators.ordering import number_rows

SESSIONS_SCHEMA = (
    "trans_id string, session_start timestamp, session_end timestamp, n_messages bigint, "
    "n_agent_messages bigint"
)


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select ``msg_id`` and ``columns`` and drop redeliveries, which are exact duplicates."""
    return messages.select("msg_id", *columns).distinct()


def number_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to turns, numbered from 1 per conversation by timestamp and then id."""
    deduplicated = messages.dropna(subset=["trans_id"]).dropDuplicates(
        ["trans_id", "sent_at", "msg_id"]
    )
    order = [F.isnull("sent_at"), "sent_at", "msg_id"]
    return number_rows(deduplicated, "n_before", order, group=["trans_id"]).select(
        "msg_id",
        "trans_id",
        normalize_party(F.col("agent_or_user")).alias("agent_or_user"),
        F.col("speaker").alias("name"),
        "chat",
        (F.col("n_before") + 1).cast("int").alias("turn_id"),
        F.col("n_before").cast("int").alias("reply_to"),
    )


def messages_to_sessions(messages: DataFrame) -> DataFrame:
    """Convert each message with a conversation id and a timestamp to a single-message session."""
    is_agent = normalize_party(F.col("agent_or_user")).eqNullSafe(AGENT)
    return messages.dropna(subset=["trans_id", "sent_at"]).select(
        "trans_id",
        F.col("sent_at").alias("session_start"),
        F.col("sent_at").alias("session_end"),
        F.lit(1).cast("bigint").alias("n_messages"),
        is_agent.cast("bigint").alias("n_agent_messages"),
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge the sessions of a conversation that overlap or are at most ``gap_minutes`` apart.

    Sessions that start in the same ``gap_minutes`` time bucket always merge, so they are
    pre-aggregated before the shuffle. The window therefore processes at most one row per bucket,
    regardless of a conversation's message volume.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_agent_messages").alias("n_agent_messages"),
    ]
    window = Window.partitionBy("trans_id").orderBy("slot")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            "trans_id",
            time_bucket_start(F.col("session_start"), gap_micros).alias("slot"),
        )
        .agg(*aggregates)
        .withColumn(
            "opens",
            F.unix_micros("session_start") - F.unix_micros(previous_end) > gap_micros,
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("trans_id", "session")
        .agg(*aggregates)
        .drop("session")
    )
