"""Queries for agents, turns and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.operators import activity, messages, turns
from chatlens.operators.annotation import annotate_sentences
from chatlens.plans import faq_gaps, publishing
from chatlens.plans.revisions import RevisedTranscripts
from chatlens.queries import inputs
from chatlens.session import materialize, scratch_folder
from chatlens.sources.database import Database
from chatlens.sources.documents import faq_documents
from chatlens.sources.lines import write_lines
from chatlens.sources.tables import input_table, save_table

MERGE_STEPS = 3


def distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of distinct agents."""
    agents = turns.distinct_agents(input_table(spark, data_dir, "transcripts"))
    return save_table(agents, scratch_folder(spark, "agents"))


def count_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null agents."""
    agents = turns.distinct_agents(input_table(spark, data_dir, "transcripts"))
    return agents.agg(F.count("name").alias("n_agents"))


def preview_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent, department and chat of the first five transcripts, ordered by id."""
    return turns.preview(input_table(spark, data_dir, "transcripts"))


def split_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every transcript into numbered speaker turns and save them."""
    turns_df = turns.split_turns(inputs.chats(spark, data_dir))
    return save_table(turns_df, scratch_folder(spark, "turns"))


def annotatable_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns eligible for annotation, keyed by document id."""
    return turns.annotatable_turns(turns.split_turns(inputs.chats(spark, data_dir)))


def turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turns in each conversation."""
    return turns.turn_counts(input_table(spark, data_dir, "transcripts"))


def longest_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten conversations with the most turns."""
    return turns.longest(turn_counts(spark, data_dir))


def number_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed of individual messages into numbered turns."""
    return messages.number_messages(input_table(spark, data_dir, "chat_messages"))


def question_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract question-answer pairs from the chats and write them as FAQ files."""
    pairs = materialize(turns.question_answer_pairs(inputs.chats(spark, data_dir)))
    write_lines(
        pairs.select(F.concat_ws("\t", *pairs.columns)), scratch_folder(spark, "faqs")
    )
    return pairs


def find_faq_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar customer questions and draft FAQs for those that no existing FAQ covers."""
    return faq_gaps.find_faq_gaps(
        input_table(spark, data_dir, "transcripts"),
        faq_documents(input_table(spark, data_dir, "faq_lines")),
        inputs.stop_words(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        scratch_folder(spark, "faqs"),
    )


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's chat count, median turns per chat and number of unanswered chats."""
    return activity.agent_workload(input_table(spark, data_dir, "transcripts"))


def agent_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conversation handoffs from each agent to each other agent."""
    return activity.agent_handoffs(inputs.chats(spark, data_dir))


def canned_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agent replies that are repeated across many conversations."""
    return activity.canned_replies(turns.split_turns(inputs.chats(spark, data_dir)))


def chat_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat statistics per origin channel."""
    return activity.chat_origins(inputs.chats(spark, data_dir))


def department_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chats, turns and agents per department and day, using current transcript versions."""
    return activity.daily_volume(inputs.current_chats(spark, data_dir))


def approx_turn_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of turn length per agent and party."""
    return activity.turn_length_quantiles(inputs.chats(spark, data_dir))


def upsert_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the transcript batches into a table of current transcripts."""
    store = RevisedTranscripts(spark, scratch_folder(spark, "revisions"))
    store.merge_in_steps(input_table(spark, data_dir, "transcripts"), MERGE_STEPS)
    return store.transcripts.read()


def refresh_changed_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the turns table, splitting only new and changed chats."""
    store = RevisedTranscripts(
        spark, scratch_folder(spark, "revisions"), keep_turns=True
    )
    store.merge_in_steps(input_table(spark, data_dir, "transcripts"), MERGE_STEPS)
    return store.turns.read()


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transcripts, agents and turns to a database and return the published turn totals."""
    database = Database.from_session(spark)
    publishing.publish_chat_tables(inputs.chats(spark, data_dir), database)
    return publishing.published_turn_totals(spark, database)


def publish_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only each batch's changes to a database, then read back the current turns."""
    database = Database.from_session(spark)
    store = publishing.published_revisions(
        spark, scratch_folder(spark, "revisions"), database
    )
    store.merge_in_steps(input_table(spark, data_dir, "transcripts"), MERGE_STEPS)
    return database.read(
        spark, publishing.CURRENT_TURNS, schemas.TURNS, split_by="chat"
    )


def publish_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish locally annotated and imported sentences to a database, then read them back."""
    local_sentences = annotate_sentences(
        turns.annotatable_turns(turns.split_turns(inputs.chats(spark, data_dir))),
        inputs.lexicon(spark, data_dir),
        inputs.gazetteer(spark, data_dir),
    )
    sentences = local_sentences.unionByName(inputs.parsed_sentences(spark, data_dir))
    return publishing.publish_sentences(sentences, Database.from_session(spark))
