"""Queries for tokenization, sentence splitting and rule- and dictionary-based tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import annotation, lexicons, table_function, validation
from chatlens.operators.turns import annotatable_turns, split_turns
from chatlens.queries import inputs
from chatlens.session import scratch_folder, ensure_parallelism
from chatlens.sources.tables import save_table


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every message into tokens with their offsets."""
    return annotation.tokenize(inputs.message_texts(spark, data_dir), "chat")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every message into numbered sentences with their offsets."""
    return annotation.split_sentences(inputs.message_texts(spark, data_dir), "chat")


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a part-of-speech (POS) tag to every message token."""
    return _tagged_tokens(spark, data_dir).select(
        "msg_id", "token_index", "token", "pos_tag"
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemma of every message token."""
    return _tagged_tokens(spark, data_dir).select(
        "msg_id", "token_index", "token", "lemma"
    )


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an NER tag to every message token, preferring the longest gazetteer match."""
    texts = inputs.message_texts(spark, data_dir)
    return annotation.tag_entities(texts, "chat", inputs.gazetteer(spark, data_dir))


def annotate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the ten-column table of annotated sentences for all chats."""
    sentences = annotation.annotate_sentences(
        annotatable_turns(split_turns(inputs.chats(spark, data_dir))),
        inputs.lexicon(spark, data_dir),
        inputs.gazetteer(spark, data_dir),
    )
    return save_table(sentences, scratch_folder(spark, "sentences"))


def apply_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract policy and claim codes from the messages with a Python table function."""
    return table_function.apply_table_function(
        inputs.message_texts(spark, data_dir),
        table_function.find_policy_codes,
        inputs=["msg_id", "chat"],
        schema="msg_id bigint, ref_index int, ref_code string, char_offset int",
    )


def validate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the imported sentences, quarantine invalid rows and return the validation report."""
    sentences = ensure_parallelism(inputs.parsed_sentences(spark, data_dir))
    save_table(
        validation.filter_invalid_sentences(sentences),
        scratch_folder(spark, "quarantine"),
    )
    return validation.validation_report(sentences)


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon from the imported sentences and save it for the taggers."""
    lexicon = lexicons.learn_lexicon(inputs.parsed_sentences(spark, data_dir))
    return save_table(lexicon, scratch_folder(spark, "lexicon"))


def learn_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gazetteer from the imported sentences and save it for the entity tagger."""
    gazetteer = lexicons.learn_gazetteer(inputs.parsed_sentences(spark, data_dir))
    return save_table(gazetteer, scratch_folder(spark, "gazetteer"))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words in the chats that are missing from the lexicon."""
    turns = split_turns(inputs.chats(spark, data_dir))
    return lexicons.lexicon_gaps(turns, inputs.lexicon(spark, data_dir))


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon-based POS tags with those of the external annotator."""
    sentences = inputs.parsed_sentences(spark, data_dir)
    return lexicons.tagger_agreement(sentences, inputs.lexicon(spark, data_dir))


def _tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotation.tag_words(
        tokenize_messages(spark, data_dir), inputs.lexicon(spark, data_dir)
    )
