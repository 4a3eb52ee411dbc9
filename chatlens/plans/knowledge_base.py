"""Batch job that builds a knowledge base of entities and facts from chats and annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.models.dependencies import DependencyModel, treebank
from chatlens.models.facts import FACT_COLUMNS, extract_statements, score_statements
from chatlens.operators.annotation import annotate_sentences
from chatlens.operators.entities import NAMED_TYPES, entity_mentions, spelling_groups
from chatlens.operators.joins import join_lookup
from chatlens.operators.turns import annotatable_turns, split_turns
from chatlens.operators.validation import SENTENCE_KEY, filter_valid_sentences
from chatlens.operators.versions import current_versions
from chatlens.session import materialize, scratch_folder
from chatlens.sources.tables import save_intermediate, save_table

# For each entity type, the relation whose most probable object is reported as ``best_object``.
MAIN_RELATIONS = {"PERSON": "works_for", "ORGANIZATION": "located_in"}


def build_knowledge_base(
    transcripts: DataFrame,
    imported_sentences: DataFrame,
    lexicon: DataFrame,
    gazetteer: DataFrame,
    known_facts: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Save ``spellings``, ``mentions``, ``facts``, ``evidence`` and the returned ``entities``.

    Sentences come from the current version of each transcript and from the valid rows of
    ``imported_sentences``, which are also used to train the parser. Spellings connected by
    single-character edits resolve to one entity. ``known_facts`` only provides distant supervision
    for scoring extraction patterns; no fact is copied from it. Every run overwrites all five
    tables.
    """

    def save_output(df: DataFrame, table: str) -> DataFrame:
        return save_table(df, f"{output_folder}/{table}")

    current_transcripts = materialize(current_versions(transcripts))
    chat_sentences = annotate_sentences(
        annotatable_turns(split_turns(current_transcripts)), lexicon, gazetteer
    )
    has_named_entity = F.arrays_overlap("ner_tags", F.lit(list(NAMED_TYPES)))
    parser = DependencyModel.fit(materialize(treebank(imported_sentences)))
    parsed = parser.parse(chat_sentences.filter(has_named_entity))
    sentences = save_intermediate(
        parsed.unionByName(
            filter_valid_sentences(imported_sentences).select(parsed.columns)
        ),
        scratch_folder(transcripts.sparkSession, "sentences"),
    )

    raw_mentions = materialize(
        entity_mentions(sentences).filter(F.col("entity_type").isin(*NAMED_TYPES))
    )
    groups = spelling_groups(raw_mentions).select("entity", "canonical", "n_mentions")
    spellings = save_output(
        groups.toDF("spelling", "entity", "n_mentions"), "spellings"
    )

    def canonicalize(df: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            lookup = spellings.select("spelling", "entity").toDF(column, "canonical")
            df = join_lookup(
                df.withColumn(column, F.lower(column)), lookup, [column], "left"
            )
            df = df.withColumn(column, F.coalesce("canonical", column)).drop(
                "canonical"
            )
        return df

    mentions = save_output(
        canonicalize(raw_mentions.withColumn("entity", F.col("mention")), "entity"),
        "mentions",
    )
    statements = materialize(
        canonicalize(extract_statements(sentences, gazetteer), "subject", "object")
    )
    statements = statements.filter(F.col("subject") != F.col("object"))
    labels = canonicalize(
        known_facts.withColumn("relation", F.lower("relation")), "subject", "object"
    )
    labels = labels.filter((F.col("subject") != "") & (F.col("object") != ""))
    facts = save_output(score_statements(statements, labels), "facts")
    save_output(
        statements.filter(~F.col("denied"))
        .select(*FACT_COLUMNS, *SENTENCE_KEY)
        .distinct(),
        "evidence",
    )
    return save_output(
        _build_entities(mentions, spellings, facts, current_transcripts), "entities"
    )


def _build_entities(
    mentions: DataFrame, spellings: DataFrame, facts: DataFrame, transcripts: DataFrame
) -> DataFrame:
    def argmax(score_col: str, value_col: str) -> Column:
        return F.min(F.struct(-F.col(score_col), value_col))[value_col]

    entity_types = (
        mentions.groupBy("entity", "entity_type")
        .count()
        .groupBy("entity")
        .agg(argmax("count", "entity_type").alias("entity_type"))
    )
    spelling_stats = spellings.groupBy("entity").agg(
        F.count("*").alias("n_spellings"), F.sum("n_mentions").alias("n_mentions")
    )
    chat_dates = transcripts.select(F.col("id").alias("trans_id"), "chat_date")
    chat_stats = (
        join_lookup(
            mentions.select("entity", "trans_id").distinct(),
            chat_dates,
            ["trans_id"],
            "left",
        )
        .groupBy("entity")
        .agg(
            F.count("trans_id").alias("n_chats"),
            F.min("chat_date").alias("first_seen"),
            F.max("chat_date").alias("last_seen"),
        )
    )
    subject_type = F.coalesce(
        *(
            F.when(F.col("relation") == relation, entity_type)
            for entity_type, relation in MAIN_RELATIONS.items()
        )
    )
    top_facts = facts.groupBy(
        F.col("subject").alias("entity"), subject_type.alias("entity_type")
    ).agg(
        argmax("probability", "object").alias("best_object"),
        F.max("probability").alias("probability"),
    )
    entities = entity_types.join(spelling_stats, "entity").join(chat_stats, "entity")
    return entities.join(top_facts, ["entity", "entity_type"], "left")
