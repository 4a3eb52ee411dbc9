"""Chat activity reports by agent, department and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import chat
from chatlens.functions.arrays import bind, neighbours
from chatlens.functions.dates import utc_day
from chatlens.functions.text import normalize_whitespace
from chatlens.operators.turns import split_turns

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def agent_workload(transcripts: DataFrame) -> DataFrame:
    """Count chats, ids, departments, turns and unanswered chats per agent, with median chat length.

    The median is exact. Its aggregation buffer is a histogram of turn counts, which stays small
    even when the data is skewed towards one agent.
    """
    chats = transcripts.withColumn(
        "parties", chat.extract_parties(F.col("chat"))
    ).select(
        "agent",
        "id",
        "department",
        F.array_size("parties").alias("turns"),
        (F.try_element_at("parties", F.lit(-1)) == chat.USER).alias("unanswered"),
    )
    return chats.groupBy("agent").agg(
        F.count("*").alias("n_chats"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("department").alias("n_departments"),
        F.sum("turns").alias("n_turns"),
        F.median("turns").alias("median_turns"),
        F.count_if("unanswered").alias("n_unanswered"),
    )


def agent_handoffs(transcripts: DataFrame) -> DataFrame:
    """Count handoffs, where consecutive named agent turns in a chat have different speakers."""

    def get_agent_name(raw_turn: Column) -> Column:
        return F.when(
            chat.turn_party(raw_turn) == chat.AGENT,
            F.trim(chat.turn_speaker_name(raw_turn)),
        )

    names = F.transform(chat.extract_raw_turns(F.col("chat")), get_agent_name)
    adjacent_pairs = bind(F.filter(names, lambda name: name != ""), neighbours)
    return (
        transcripts.select("id", F.inline(adjacent_pairs).alias("from_name", "to_name"))
        .filter(F.col("from_name") != F.col("to_name"))
        .groupBy("from_name", "to_name")
        .agg(F.count("*").alias("n_handoffs"), F.count_distinct("id").alias("n_ids"))
    )


def canned_replies(turns: DataFrame, min_ids: int = 5) -> DataFrame:
    """Find agent replies that occur in at least ``min_ids`` chats, ignoring case and spacing."""
    text = F.col("chat")
    return (
        turns.filter((F.col("agent_or_user") == chat.AGENT) & ~chat.has_banner(text))
        .groupBy(normalize_whitespace(F.lower(text)).alias("reply"))
        .agg(
            F.count_distinct("trans_id").alias("n_ids"),
            F.count("*").alias("n_uses"),
            F.count_distinct("name").alias("n_speakers"),
        )
        .filter(F.when(F.col("reply") != "", F.col("n_ids") >= min_ids))
    )


def chat_origins(transcripts: DataFrame) -> DataFrame:
    """Compute the chat count, mean turn count and chats with no customer turn, per channel."""
    chats = transcripts.select(
        chat.chat_origin(F.col("chat")).alias("origin"),
        chat.extract_parties(F.col("chat")).alias("parties"),
    )
    return chats.groupBy("origin").agg(
        F.count("*").alias("n_chats"),
        F.avg(F.array_size("parties")).alias("mean_turns"),
        F.count_if(~F.array_contains("parties", chat.USER)).alias("n_silent"),
    )


def daily_volume(transcripts: DataFrame) -> DataFrame:
    """Count chats, turns and agents per department and UTC day, with a rolling 7-day chat total.

    The window runs over daily aggregates, so each window partition has at most one row per day.
    """
    window_7d = (
        Window.partitionBy("department")
        .orderBy(F.unix_date("chat_day"))
        .rangeBetween(-6, 0)
    )
    return (
        transcripts.filter(F.col("chat_date").isNotNull())
        .groupBy("department", utc_day(F.col("chat_date")).alias("chat_day"))
        .agg(
            F.count("*").alias("n_chats"),
            F.sum(chat.count_turns(F.col("chat"))).alias("n_turns"),
            F.count_distinct("agent").alias("n_agents"),
        )
        .withColumn("n_chats_7d", F.sum("n_chats").over(window_7d))
    )


def turn_length_quantiles(
    transcripts: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate turn length quantiles per agent and party, using mergeable sketches."""
    length = F.length("chat").alias("length")
    quantiles = F.percentile_approx(
        "length", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        split_turns(transcripts, "agent")
        .select("agent", "agent_or_user", length)
        .groupBy("agent", "agent_or_user")
        .agg(
            F.count("*").alias("n_turns"),
            F.max("length").alias("max_length"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
