"""Topic modelling queries over case notes and customer messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.chat import USER
from chatlens.functions.dates import utc_week
from chatlens.models import topics
from chatlens.models.sharded_topics import ShardedTopicModel
from chatlens.models.topics import TopicModel
from chatlens.operators.wording import chat_terms
from chatlens.queries import inputs
from chatlens.session import materialize, scratch_folder


def lda_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-topic LDA model and return the topic distribution of each case note."""
    notes = materialize(inputs.note_words(spark, data_dir))
    topic_probs = F.posexplode_outer("mixture").alias("topic", "probability")
    mixtures = (
        TopicModel.fit(notes)
        .mixtures(notes)
        .select("line_id", "id", "n_terms", topic_probs)
    )
    return mixtures.select("line_id", "id", "topic", "n_terms", "probability")


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 2, 5 and 10 topics to the case notes, and save the most coherent model."""
    best_model, report = topics.choose_topic_count(
        materialize(inputs.note_words(spark, data_dir))
    )
    if best_model:
        best_model.save(spark, scratch_folder(spark, "topics"))
    return report


def department_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to customer messages and return topic shares by department and week."""
    week = utc_week(F.col("chat_date")).alias("week_start")
    transcripts = inputs.chats(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    chats = materialize(
        chat_terms(transcripts, stop_words, "department", week, party=USER)
    )
    model = TopicModel.fit(chats, n_topics=10, iterations=30)
    shares = topics.topic_shares(model, chats.dropna(subset=["week_start"]))
    return shares.withColumnRenamed("n_documents", "n_chats")


def full_vocabulary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics over the full case note vocabulary and return each topic's top terms."""
    return ShardedTopicModel.fit(
        materialize(inputs.note_words(spark, data_dir))
    ).top_terms()
