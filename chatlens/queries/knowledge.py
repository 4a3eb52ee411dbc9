"""Queries for knowledge base construction: entities, relations and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models.facts import infer_facts
from chatlens.operators import entities, relations
from chatlens.plans import knowledge_base
from chatlens.queries import inputs
from chatlens.session import scratch_folder, ensure_parallelism
from chatlens.sources.tables import input_table

# Known facts whose subject sorts before this value are held out to evaluate the inferred facts.
FIRST_TRAINING_SUBJECT = "m"


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entity mentions from the imported sentences as token spans."""
    return entities.entity_mentions(inputs.parsed_sentences(spark, data_dir))


def important_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entities per department, ranked by the number of chats mentioning them."""
    mentions = entity_mentions(spark, data_dir)
    return entities.important_entities(mentions, inputs.current_chats(spark, data_dir))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entity pairs that co-occur in a conversation."""
    return entities.entity_cooccurrence(entity_mentions(spark, data_dir))


def entity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by their centrality in the co-occurrence graph."""
    return entities.entity_centrality(entity_mentions(spark, data_dir))


def entity_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each entity name under its most frequent spelling."""
    return entities.spelling_groups(entity_mentions(spark, data_dir))


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the imported dependency parses into one row per head-dependent edge."""
    return relations.dependency_edges(inputs.parsed_sentences(spark, data_dir))


def subject_verb_object_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subject-verb-object triples from the parses and count their occurrences."""
    return relations.subject_verb_object_facts(inputs.parsed_sentences(spark, data_dir))


def relation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entity pairs in each sentence, with the dependency path between them."""
    return relations.relation_candidates(
        ensure_parallelism(inputs.parsed_sentences(spark, data_dir))
    )


def infer_relation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer employment, location and offering relations, each with a probability."""
    return infer_facts(
        inputs.parsed_sentences(spark, data_dir), inputs.gazetteer(spark, data_dir)
    )


def build_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the entities and facts of all chats, and return each entity's most probable fact."""
    known_facts = input_table(spark, data_dir, "known_facts")
    return knowledge_base.build_knowledge_base(
        input_table(spark, data_dir, "transcripts"),
        ensure_parallelism(inputs.parsed_sentences(spark, data_dir)),
        inputs.lexicon(spark, data_dir),
        inputs.gazetteer(spark, data_dir),
        known_facts.filter(F.lower("subject") >= FIRST_TRAINING_SUBJECT),
        scratch_folder(spark, "knowledge"),
    )
