"""Batch job that fits a concept model to document files and reports the top concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.models import concepts
from chatlens.models.concepts import ConceptModel
from chatlens.operators.terms import content_lemmas
from chatlens.session import materialize, ensure_parallelism
from chatlens.sources import documents
from chatlens.sources.lines import read_lines
from chatlens.sources.reports import write_concept_report

LAYOUTS = {
    "adhoc": documents.adhoc_documents,
    "transcripts": documents.transcript_documents,
    "faqs": documents.faq_documents,
}


def run_concept_job(
    spark: SparkSession,
    input_path: str,
    report_folder: str,
    layout: str = "adhoc",
    stop_words_path: str | None = None,
    lexicon_path: str | None = None,
    model_path: str | None = None,
    vocabulary_size: int = concepts.VOCABULARY_SIZE,
    rank: int = concepts.RANK,
    n_concepts: int = 10,
    n_terms: int = 10,
    chunked: bool = False,
    solver: str = "gram",
) -> DataFrame:
    """Write a report of the top terms of a corpus's top concepts, and return it as a DataFrame.

    ``layout`` is the input format: ``adhoc`` (id and text), ``transcripts`` or ``faqs``. The
    model is saved if ``model_path`` is given. ``chunked`` selects the legacy report format.
    A vocabulary of more than 5,000 terms requires the ``iterative`` solver.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(LAYOUTS)}"
        )
    if min(vocabulary_size, rank, n_concepts, n_terms) < 1:
        raise ValueError("vocabulary size, rank and report size must be positive")
    texts = LAYOUTS[layout](ensure_parallelism(read_lines(spark, input_path))).select(
        "line_id", "text"
    )
    lemmas = content_lemmas(
        texts,
        documents.read_stop_words(spark, stop_words_path),
        documents.read_lexicon(spark, lexicon_path),
    )
    model = ConceptModel.fit(materialize(lemmas), vocabulary_size, rank, solver=solver)
    if model_path:
        model.save(spark, model_path)
    get_top_terms = model.top_terms_chunked if chunked else model.top_terms
    top_terms = get_top_terms(spark, n_concepts, n_terms).withColumnRenamed(
        "chunk", "concept"
    )
    write_concept_report(top_terms, report_folder)
    return top_terms
