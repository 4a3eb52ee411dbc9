"""Input DataFrames shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.messages import deduplicate_messages
from chatlens.operators.terms import content_lemmas, content_words
from chatlens.operators.versions import current_versions
from chatlens.session import ensure_parallelism
from chatlens.sources.documents import adhoc_documents, faq_documents
from chatlens.sources.tables import input_table


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transcript rows, partitioned across the cores for parallel text processing."""
    return ensure_parallelism(input_table(spark, data_dir, "transcripts"))


def current_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each transcript."""
    return current_versions(input_table(spark, data_dir, "transcripts"))


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``msg_id`` and ``chat`` columns of the deduplicated messages."""
    return deduplicate_messages(input_table(spark, data_dir, "chat_messages"), "chat")


def parsed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sentences imported from an external annotator."""
    return input_table(spark, data_dir, "parsed_sentences")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop-word list."""
    return input_table(spark, data_dir, "stopwords")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of part-of-speech tags and lemmas."""
    return input_table(spark, data_dir, "lexicon")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table of entity names and types."""
    return input_table(spark, data_dir, "gazetteer")


def extract_lemmas(
    documents: DataFrame, data_dir: str, key: str = "line_id"
) -> DataFrame:
    """Extract content lemmas from documents, using the stop words and lexicon in ``data_dir``."""
    spark = documents.sparkSession
    return content_lemmas(
        documents, stop_words(spark, data_dir), lexicon(spark, data_dir), key
    )


def note_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case notes with their content lemmas, as input for LSA."""
    return extract_lemmas(
        adhoc_documents(
            ensure_parallelism(input_table(spark, data_dir, "adhoc_lines"))
        ),
        data_dir,
    )


def faq_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FAQs with their content lemmas, as input for LSA."""
    faqs = faq_documents(ensure_parallelism(input_table(spark, data_dir, "faq_lines")))
    return extract_lemmas(faqs.select("line_id", "text"), data_dir)


def note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case notes with their content words, as input for topic modelling."""
    notes = adhoc_documents(
        ensure_parallelism(input_table(spark, data_dir, "adhoc_lines")), strict=True
    )
    return content_words(notes, stop_words(spark, data_dir))
