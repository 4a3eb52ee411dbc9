"""Batch job that finds customer questions no FAQ covers and drafts FAQ entries for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.operators.annotation import split_sentences
from chatlens.operators.containment import join_supersets
from chatlens.operators.terms import content_lemmas
from chatlens.operators.turns import question_answer_pairs
from chatlens.operators.versions import current_versions
from chatlens.session import materialize
from chatlens.sources.lines import write_lines
from chatlens.sources.tables import save_table

MIN_TERMS = 2


def find_faq_gaps(
    transcripts: DataFrame,
    faqs: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Save and return the ``questions`` in the current chats, and write the ``gaps`` as FAQ files.

    A question occurrence (counted in ``n_asks``) is a customer sentence that ends in a question
    mark, has at least two content lemmas and received an agent reply. Occurrences with the same
    lemma set are grouped into one question, whose ``question_key`` lists those lemmas. Each
    question gets its most frequent wording and the reply with the largest lemma overlap; ties go
    to the text that sorts first.

    ``faqs`` must have a unique ``line_id`` and a ``question``. An FAQ covers a question if it
    contains all of the question's lemmas; a gap is a question with ``n_faqs`` = 0. Every run
    overwrites both outputs.
    """

    def with_lemma_set(
        df: DataFrame, text_col: str, key_col: str, output_col: str
    ) -> DataFrame:
        lemmas = content_lemmas(
            df.withColumn("text", F.col(text_col)), stop_words, lexicon, key_col
        )
        return lemmas.withColumn(
            output_col, F.sort_array(F.array_distinct("terms"))
        ).drop("terms")

    def argmax(score: Column, value_col: str) -> Column:
        return F.min(F.struct(-score, value_col))[value_col]

    sentences = split_sentences(
        question_answer_pairs(current_versions(transcripts)), "question"
    )
    occurrences = sentences.filter(F.col("sentence_text").endswith("?"))
    occurrences = occurrences.withColumn("ask_id", F.struct("faq_id", "sentence_index"))
    occurrences = with_lemma_set(
        occurrences, "sentence_text", "ask_id", "asked"
    ).filter(F.size("asked") >= MIN_TERMS)
    lemma_overlap = F.size(F.array_intersect("asked", "answered")).alias("n_taken_up")
    chat_id = F.regexp_replace("faq_id", r"_\d+\z", "").alias("id")
    occurrences = with_lemma_set(occurrences, "answer", "ask_id", "answered")
    occurrences = materialize(
        occurrences.select("asked", chat_id, "sentence_text", "answer", lemma_overlap)
    )
    top_wordings = (
        occurrences.groupBy("asked", "sentence_text")
        .count()
        .groupBy("asked")
        .agg(F.sum("count"), argmax(F.col("count"), "sentence_text"))
        .toDF("asked", "n_asks", "question")
    )
    chat_counts = occurrences.groupBy("asked").agg(
        F.count_distinct("id").alias("n_chats")
    )
    best_answers = occurrences.groupBy("asked").agg(
        argmax(F.col("n_taken_up"), "answer").alias("answer")
    )
    questions = materialize(
        top_wordings.join(chat_counts, "asked").join(best_answers, "asked")
    )

    faq_lemmas = with_lemma_set(
        faqs.select("line_id", "question"), "question", "line_id", "asked"
    )
    faq_lemmas = faq_lemmas.groupBy("asked").agg(
        F.count("*").alias("n"), F.min("line_id").alias("first")
    )
    coverage = (
        join_supersets(questions, materialize(faq_lemmas), "asked")
        .groupBy("asked")
        .agg(F.sum("n").alias("n_faqs"), F.min("first").alias("faq_line_id"))
    )
    report = questions.join(materialize(coverage), "asked", "left").select(
        F.array_join("asked", " ").alias("question_key"),
        "n_asks",
        "n_chats",
        "question",
        "answer",
        F.coalesce("n_faqs", F.lit(0)).alias("n_faqs"),
        "faq_line_id",
    )
    saved = save_table(report, f"{output_folder}/questions")
    faq_line = F.concat_ws("\t", "question_key", "question", "answer")
    write_lines(saved.filter("n_faqs = 0").select(faq_line), f"{output_folder}/gaps")
    return saved
