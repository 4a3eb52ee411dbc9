"""Batch jobs that fit a topic model and write its topics and per-document topic mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models import topics
from chatlens.models.sharded_topics import ShardedTopicModel
from chatlens.models.topics import TopicModel
from chatlens.operators.terms import content_words
from chatlens.session import materialize
from chatlens.sources import folders, reports
from chatlens.sources.documents import adhoc_documents, read_stop_words
from chatlens.sources.lines import read_lines


def run_topic_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    stop_words_path: str | None = None,
    model_path: str | None = None,
    n_topics: int = topics.N_TOPICS,
    iterations: int = topics.ITERATIONS,
    vocabulary_size: int = topics.VOCABULARY_SIZE,
    seed: int = topics.SEED,
    with_counts: bool = False,
    max_iter: int | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Fit a topic model to id-and-text files, append the results as CSV, and return the top terms.

    ``topics/`` holds each topic's number, terms and weights, and ``documents/`` holds each
    document's id and topic mixture. ``with_counts`` inserts dense term counts between the id and
    the mixture, so that output grows with documents times vocabulary size. ``max_iter`` stops
    training early without changing the fraction of documents sampled per iteration.
    ``n_partitions`` sets the number of training tasks. ``model_path`` must not already contain a
    model.
    """
    if n_topics < 2 or min(iterations, vocabulary_size) < 1:
        raise ValueError("need at least two topics, one iteration and one term")
    if model_path and folders.exists(spark, f"{model_path}/lda"):
        raise FileExistsError(f"{model_path} already holds a topic model")
    documents = _documents(spark, input_path, stop_words_path)
    model = TopicModel.fit(
        documents, n_topics, vocabulary_size, iterations, seed, max_iter, n_partitions
    )
    if model_path:
        model.save(spark, model_path)

    top_terms = model.top_terms(spark)
    reports.append_csv(reports.format_topics(top_terms), f"{output_folder}/topics")
    output_cols = [
        F.col("id"),
        reports.join_list_values(F.col("mixture")).alias("mixture"),
    ]
    if with_counts:
        counts = reports.format_dense_counts(F.col("features"), model.vocabulary.terms)
        output_cols.insert(1, counts.alias("counts"))
    reports.append_csv(
        model.mixtures(documents).select(*output_cols), f"{output_folder}/documents"
    )
    return top_terms


def run_full_topic_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    stop_words_path: str | None = None,
    model_path: str | None = None,
    n_topics: int = 10,
    n_passes: int = 6,
    seed: int = topics.SEED,
) -> DataFrame:
    """Run the topic job with no vocabulary limit, keeping the model distributed on the cluster.

    Appends to ``topics/`` and ``documents/`` like :func:`run_topic_job`, and overwrites any model
    at ``model_path``.
    """
    documents = _documents(spark, input_path, stop_words_path)
    model = ShardedTopicModel.fit(documents, n_topics, n_passes, seed=seed)
    if model_path:
        model.save(model_path)
    top_terms = materialize(model.top_terms())
    mixtures = model.mixtures(documents).withColumn(
        "mixture", reports.join_list_values(F.col("mixture"))
    )
    reports.append_csv(reports.format_topics(top_terms), f"{output_folder}/topics")
    reports.append_csv(mixtures, f"{output_folder}/documents")
    return top_terms


def _documents(
    spark: SparkSession, input_path: str, stop_words_path: str | None
) -> DataFrame:
    texts = adhoc_documents(read_lines(spark, input_path), strict=True).select(
        "id", "text"
    )
    return materialize(content_words(texts, read_stop_words(spark, stop_words_path)))
