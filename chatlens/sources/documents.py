"""Readers for the documents and word lists used in concept and topic analysis.

Document files are tab-delimited with no quoting or escaping, and trailing tabs are ignored.
Document readers take lines from files, a table or a stream, and preserve ``line_id`` if present,
because ids are not unique and each line is a separate document.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.arrays import evaluate_once
from chatlens.sources.lines import read_lines
from chatlens.sources.tables import empty_table, read_table, create_small_table

# Separates the question from the answer in a FAQ's document text.
FAQ_SEPARATOR = " >>> "


def transcript_documents(lines: DataFrame) -> DataFrame:
    """Parse ``id`` and ``text`` from fields 1 and 5 where both are non-empty. Markers are kept."""
    return drop_empty_documents(_select_fields(lines, id=0, text=4))


def adhoc_documents(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``id`` and ``text`` from fields 1 and 2. ``strict`` drops lines with extra fields."""
    return drop_empty_documents(
        _select_fields(lines, exactly=2 if strict else None, id=0, text=1)
    )


def faq_documents(lines: DataFrame) -> DataFrame:
    """Parse three-field lines into ``id``, ``question``, ``answer`` and the combined ``text``."""
    faqs = _select_fields(lines, exactly=3, id=0, question=1, answer=2)
    return faqs.withColumn("text", faq_text(F.col("question"), F.col("answer")))


def faq_text(question: Column, answer: Column) -> Column:
    """Concatenate a question and its answer with ``FAQ_SEPARATOR``."""
    return F.concat(question, F.lit(FAQ_SEPARATOR), answer)


def drop_empty_documents(documents: DataFrame) -> DataFrame:
    """Drop documents with a null or empty id or text. Whitespace-only text is kept."""
    return documents.filter((F.col("id") != "") & (F.col("text") != ""))


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Read one ``word`` per line verbatim, or use Spark's English list if ``path`` is None."""
    if path is None:
        default_words = StopWordsRemover.loadDefaultStopWords("english")
        return create_small_table(
            spark, [(word,) for word in default_words], "word string"
        )
    return read_lines(spark, path).select(F.col("line_text").alias("word"))


def read_lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a Parquet table of ``word``, ``tag`` and ``lemma``.

    If ``path`` is None, return an empty table, so only word-shape rules apply.
    """
    if path is None:
        return empty_table(spark, schemas.LEXICON)
    return read_table(spark, path, schemas.LEXICON)


def read_gazetteer(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a Parquet table of ``phrase`` and ``tag``.

    If ``path`` is None, return an empty table, so no names are matched.
    """
    if path is None:
        return empty_table(spark, schemas.GAZETTEER)
    return read_table(spark, path, schemas.GAZETTEER)


def _select_fields(
    lines: DataFrame, exactly: int | None = None, **positions: int
) -> DataFrame:
    key_cols = [column for column in lines.columns if column == "line_id"]
    fields = F.split(F.rtrim("line_text", F.lit("\t")), "\t")
    df = lines.select(*key_cols, evaluate_once(fields).alias("fields"))
    if exactly is not None:
        df = df.filter(F.array_size("fields") == exactly)
    return df.select(
        *key_cols, *(F.get("fields", i).alias(name) for name, i in positions.items())
    )
