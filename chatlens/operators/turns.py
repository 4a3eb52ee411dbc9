"""Extract agents and speaker turns from transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import chat
from chatlens.functions.arrays import bind, evaluate_once, neighbours


def distinct_agents(transcripts: DataFrame) -> DataFrame:
    """Build the agents table: one ``name`` per distinct ``agent`` value, including null."""
    return transcripts.select(F.col("agent").alias("name")).distinct()


def split_turns(
    transcripts: DataFrame, *carried: str, keep_brackets: bool = False
) -> DataFrame:
    """Build the turns table: one row per speaker marker, with the ``carried`` columns appended.

    ``turn_id`` is the turn's position in the chat, so no shuffle is needed. ``reply_to`` is the id
    of the previous turn regardless of speaker, or 0 for the first turn.
    """
    raw_turn = F.col("raw_turn")
    return transcripts.select(
        F.col("id").alias("trans_id"),
        *carried,
        F.posexplode(chat.extract_raw_turns(F.col("chat"), keep_brackets)).alias(
            "reply_to", "raw_turn"
        ),
    ).select(
        "trans_id",
        chat.turn_party(raw_turn).alias("agent_or_user"),
        chat.turn_speaker_name(raw_turn).alias("name"),
        chat.turn_text(raw_turn).alias("chat"),
        (F.col("reply_to") + 1).alias("turn_id"),
        "reply_to",
        *carried,
    )


def annotatable_turns(turns: DataFrame, *carried: str) -> DataFrame:
    """Return ``doc_id`` and ``chat`` for turns with a ``trans_id``, non-empty text and no banner."""
    text = F.col("chat")
    valid_turns = (
        turns.filter(F.col("trans_id").isNotNull())
        .withColumn("chat", evaluate_once(text))
        .filter((text != "") & ~chat.has_banner(text))
    )
    doc_id = chat.turn_doc_id(F.col("trans_id"), F.col("turn_id"))
    return valid_turns.select(doc_id.alias("doc_id"), "chat", *carried)


def turn_counts(transcripts: DataFrame) -> DataFrame:
    """Return ``n_turns`` per ``trans_id``, omitting transcripts with no turns.

    Speaker markers are counted without splitting the chat.
    """
    return (
        transcripts.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("trans_id"))
        .agg(F.sum(chat.count_turns(F.col("chat"))).alias("n_turns"))
        .filter(F.col("n_turns") > 0)
    )


def longest(conversations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by ``n_turns``, breaking ties by ascending ``trans_id``."""
    return conversations.orderBy(F.desc("n_turns"), "trans_id").limit(n)


def preview(transcripts: DataFrame, n: int = 5) -> DataFrame:
    """Return agent, department and chat of the first ``n`` transcripts by id, deterministically."""
    output_cols = ["agent", "department", "chat"]
    order = [F.asc_nulls_last(column) for column in ["id", *output_cols]]
    return transcripts.orderBy(*order).limit(n).select(*output_cols)


def question_answer_pairs(transcripts: DataFrame) -> DataFrame:
    """Return distinct FAQ candidates: a customer question and the agent turn that follows it."""

    def to_single_line(text: Column) -> Column:
        return F.regexp_replace(text, r"[\t\n\r]", " ")

    turn_pairs = transcripts.filter(F.col("id").isNotNull()).select(
        "id",
        F.posexplode(bind(chat.extract_raw_turns(F.col("chat")), neighbours)).alias(
            "at", "pair"
        ),
    )
    question_turn = F.col("pair.left")
    answer_turn = F.col("pair.right")
    question = chat.turn_text(question_turn)
    answer = chat.turn_text(answer_turn)
    return (
        turn_pairs.filter(chat.turn_party(question_turn) == chat.USER)
        .filter(chat.turn_party(answer_turn) == chat.AGENT)
        .filter(question.contains("?") & (answer != ""))
        .select(
            to_single_line(chat.turn_doc_id(F.col("id"), F.col("at") + 1)).alias(
                "faq_id"
            ),
            to_single_line(question).alias("question"),
            to_single_line(answer).alias("answer"),
        )
        .distinct()
    )
