"""Queries for latent semantic analysis (LSA), similarity search and clustering."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.chat import USER, normalize_party
from chatlens.models.clusters import cluster_vectors
from chatlens.models.concepts import ConceptModel
from chatlens.models.neighbours import CellSearch, exact_neighbours
from chatlens.models.spectrum import spectrum
from chatlens.operators.copies import collapse_duplicates, expand_duplicates
from chatlens.operators.messages import deduplicate_messages
from chatlens.operators.ordering import top_n_per_group
from chatlens.operators.wording import chat_terms
from chatlens.queries import files, inputs
from chatlens.session import materialize, scratch_folder
from chatlens.sources.documents import drop_empty_documents
from chatlens.sources.tables import input_table

SEARCH_PHRASES = ("roof storm claim", "refund card", "password login")


def lsa_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an LSA model of the case notes, and return all of its factor weights."""
    model, _ = _fit_note_model(spark, data_dir)
    return _save_and_reload(spark, model).factors(spark)


def concept_top_terms_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy concept report for the case notes."""
    model, _ = _fit_note_model(spark, data_dir)
    return model.top_terms_chunked(spark)


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar terms for each term in the case notes."""
    model, _ = _fit_note_model(spark, data_dir)
    return model.related_terms(spark)


def document_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every case note into the LSA space, with one coordinate per concept."""
    model, notes = _fit_note_model(spark, data_dir)
    return model.coordinates(notes)


def concept_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten case notes by coordinate for each of the first ten concepts."""
    model, notes = _fit_note_model(spark, data_dir)
    order_by = [F.round("coordinate", 9).desc(), "line_id"]
    ranked = top_n_per_group(
        model.leading(10).coordinates(notes), ["concept"], order_by, 10
    )
    return ranked.select("concept", "rank", "line_id", "id", "coordinate")


def concept_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES
) -> DataFrame:
    """Find the ten case notes most similar to each phrase in LSA space; no shared term is needed."""
    model, notes = _fit_note_model(spark, data_dir)
    phrases_df = spark.createDataFrame(
        pa.table({"key": range(len(phrases)), "text": phrases})
    )
    query_vectors = model.directions(
        inputs.extract_lemmas(phrases_df, data_dir, "key")
    ).dropna()
    hits = exact_neighbours(query_vectors, _document_unit_vectors(model, notes), 10)
    return notes.join(F.broadcast(hits), F.col("line_id") == F.col("neighbour")).select(
        F.get(F.lit(list(phrases)), F.col("key")).alias("phrase"),
        "rank",
        "line_id",
        "id",
        "cosine",
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each case note."""
    vectors = materialize(_document_unit_vectors(*_fit_note_model(spark, data_dir)))
    return (
        CellSearch()
        .other_neighbours(vectors, 5)
        .select("key", "rank", "neighbour", "cosine")
        .toDF("line_id", "rank", "related_line_id", "cosine")
    )


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the case notes into ten clusters by their LSA vectors."""
    model, notes = _fit_note_model(spark, data_dir)
    return cluster_vectors(
        materialize(model.directions(notes).dropna(subset=["vector"]))
    )


def suggest_faqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the approximate nearest FAQ for each customer question, or null if none matches."""
    faqs = materialize(inputs.faq_lemmas(spark, data_dir))
    model = ConceptModel.fit(faqs)
    is_customer = normalize_party(F.col("agent_or_user")) == USER
    question_messages = input_table(spark, data_dir, "chat_messages").filter(
        is_customer & F.col("chat").contains("?")
    )
    questions = deduplicate_messages(question_messages, "chat").toDF("key", "text")
    query_vectors = model.directions(
        inputs.extract_lemmas(questions, data_dir, "key")
    ).dropna()
    matches = CellSearch().neighbours(
        query_vectors, _document_unit_vectors(model, faqs), 1
    )
    return (
        questions.join(matches, "key", "left")
        .select("key", "neighbour", "cosine")
        .toDF("msg_id", "faq_line_id", "cosine")
    )


def fold_in_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loaded chats with a saved model of the raw transcript files, without refitting."""
    train_df = inputs.extract_lemmas(
        files.read_transcript_documents(spark, data_dir), data_dir
    )
    model = _save_and_reload(spark, ConceptModel.fit(materialize(train_df)))
    chats = input_table(spark, data_dir, "transcripts").withColumnRenamed(
        "chat", "text"
    )
    deduped = collapse_duplicates(
        drop_empty_documents(chats).select("id", "batch_no", "text")
    )
    scored = expand_duplicates(
        model.score(inputs.extract_lemmas(deduped, data_dir, "row_key"))
    )
    has_weight = F.col("explained").isNotNull()
    return scored.withColumns(
        {name: F.when(has_weight, F.col(name)) for name in ("top_concept", "score")}
    )


def full_vocabulary_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top singular values over all chats, to help choose the number of concepts."""
    chats = chat_terms(
        inputs.chats(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return spectrum(materialize(chats))


def _fit_note_model(
    spark: SparkSession, data_dir: str
) -> tuple[ConceptModel, DataFrame]:
    notes = materialize(inputs.note_lemmas(spark, data_dir))
    return ConceptModel.fit(notes), notes


def _document_unit_vectors(model: ConceptModel, documents: DataFrame) -> DataFrame:
    return model.directions(
        documents.select(F.col("line_id").alias("key"), "terms")
    ).dropna()


def _save_and_reload(spark: SparkSession, model: ConceptModel) -> ConceptModel:
    path = scratch_folder(spark, "concepts")
    model.save(spark, path)
    return ConceptModel.load(spark, path)
