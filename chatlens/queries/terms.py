"""Terms, vocabularies and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models import concepts, topics
from chatlens.models.vocabulary import Vocabulary
from chatlens.operators import terms, wording
from chatlens.queries import inputs
from chatlens.session import materialize, scratch_folder
from chatlens.sources import reports


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each case note into an ordered list of content words."""
    return inputs.note_words(spark, data_dir).withColumnRenamed("terms", "words")


def document_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each case note into an ordered list of content lemmas."""
    return inputs.note_lemmas(spark, data_dir)


def filter_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the content lemmas of each imported sentence."""
    lemmas = inputs.parsed_sentences(spark, data_dir).select(
        "doc_id", "sentence_index", "lemmas"
    )
    return terms.filter_lemmas(lemmas, inputs.stop_words(spark, data_dir))


def lemma_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary for concept analysis."""
    return _fit_concept_vocabulary(inputs.note_lemmas(spark, data_dir)).to_frame(spark)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency and TF-IDF for the vocabulary terms in each case note."""
    notes = materialize(inputs.note_lemmas(spark, data_dir))
    return _fit_concept_vocabulary(notes).tfidf(notes)


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic model's vocabulary and compute its training sampling rate."""
    vocabulary = Vocabulary.fit(
        inputs.note_words(spark, data_dir), topics.VOCABULARY_SIZE
    )
    rate = topics.sampling_rate(vocabulary.n_documents)
    return (
        vocabulary.to_frame(spark).drop("idf").withColumn("sampling_rate", F.lit(rate))
    )


def export_document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each case note's dense term counts to CSV, then read back and summarise the output."""
    notes = materialize(inputs.note_words(spark, data_dir))
    folder = scratch_folder(spark, "counts")
    vocabulary = Vocabulary.fit(notes, topics.VOCABULARY_SIZE)
    dense_counts = reports.format_dense_counts(F.col("features"), vocabulary.terms)
    reports.append_csv(
        vocabulary.vectorize(notes).withColumn("features", dense_counts), folder
    )

    exported_df = reports.read_csv(
        spark, folder, "line_id bigint, id string, features string"
    )
    features = F.coalesce("features", F.lit(""))
    return exported_df.select(
        "line_id",
        "id",
        reports.count_entries(features).alias("n_entries"),
        F.length(features).alias("n_chars"),
        reports.drop_zero_counts(features).alias("present"),
    )


def chat_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords of each current chat, ranked by TF-IDF."""
    chats = inputs.current_chats(spark, data_dir)
    return wording.chat_keywords(chats, inputs.stop_words(spark, data_dir))


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates: words with a high document frequency across chats."""
    return wording.stopword_candidates(*_chats_and_stop_words(spark, data_dir))


def department_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each department."""
    return wording.distinctive_terms(*_chats_and_stop_words(spark, data_dir))


def weekly_rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten words by week-over-week growth, to detect emerging issues."""
    return wording.rising_terms(*_chats_and_stop_words(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in the chats."""
    return wording.collocations(*_chats_and_stop_words(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all word occurrences in the chats."""
    return wording.frequent_terms(*_chats_and_stop_words(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct word counts for each department."""
    return wording.vocabulary_growth(*_chats_and_stop_words(spark, data_dir))


def _fit_concept_vocabulary(documents: DataFrame) -> Vocabulary:
    return Vocabulary.fit(documents, concepts.VOCABULARY_SIZE, concepts.MIN_DOC_FREQ)


def _chats_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.chats(spark, data_dir), inputs.stop_words(spark, data_dir)
