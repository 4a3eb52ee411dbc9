"""Labels and features for routing chats to a department based on the customer's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import chat
from chatlens.operators.wording import chat_terms


def labeled_chats(transcripts: DataFrame) -> DataFrame:
    """Return chats that have a department and customer text, with the department as ``label``."""
    has_customer_text = chat.extract_chat_text(F.col("chat"), chat.USER).rlike(
        r"[^ \[]"
    )
    valid_chats = transcripts.filter((F.col("department") != "") & has_customer_text)
    return valid_chats.withColumn("label", F.lower("department"))


def routing_features(
    transcripts: DataFrame, stop_words: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and classifier ``features``: hashes of the customer's distinct terms.

    Agent turns are excluded because they are not available at routing time.
    """
    tokenized = chat_terms(transcripts, stop_words, *passthrough_cols, party=chat.USER)
    # Append an empty token so that a chat with no terms still contributes its label to training.
    features = F.transform(
        F.array_append(F.array_distinct("terms"), ""), lambda term: F.xxhash64(term)
    )
    return tokenized.select(*passthrough_cols, features.alias("features"))
