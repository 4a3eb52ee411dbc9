"""Extract terms from text and compute corpus statistics.

Concept analysis uses lemmas and matches stop words case-sensitively, before lower-casing. Topic
modelling uses lower-cased words and matches stop words case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import text
from chatlens.functions.arrays import collect_in_order, evaluate_once, runs
from chatlens.functions.tokens import guess_lemma, tokens
from chatlens.operators.annotation import deduplicate_lexicon, tag_words
from chatlens.operators.joins import fits_broadcast, skew_join
from chatlens.operators.lookups import lookup_words
from chatlens.operators.stop_list import StopList
from chatlens.session import task_count


def content_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``terms``: its words in order, excluding stop words."""
    tokenized = documents.withColumn("terms", text.words(F.col("text"))).drop("text")
    return StopList.lower_cased(stop_words).drop_from_lists(tokenized, "terms")


def filter_lemmas(
    df: DataFrame, stop_words: DataFrame, case_sensitive: bool = True
) -> DataFrame:
    """Replace the ``lemmas`` column with ``terms``: its lower-cased content lemmas, in order."""

    def lowercase_terms(terms_df: DataFrame) -> DataFrame:
        return terms_df.withColumn("terms", F.transform("terms", F.lower))

    alphabetic_lemmas = F.filter(
        "lemmas", lambda lemma: text.is_alphabetic(lemma, text.MIN_LEMMA_LENGTH)
    )
    candidates = df.withColumn("terms", F.coalesce(alphabetic_lemmas, F.array())).drop(
        "lemmas"
    )
    if case_sensitive:
        return lowercase_terms(
            StopList(stop_words).drop_from_lists(candidates, "terms")
        )
    return StopList.lower_cased(stop_words).drop_from_lists(
        lowercase_terms(candidates), "terms"
    )


def content_lemmas(
    documents: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    key: str = "line_id",
) -> DataFrame:
    """Replace the ``text`` column with ``terms``: its content lemmas, in order.

    ``key`` must be unique. A lexicon small enough to broadcast is applied map-side, without a
    shuffle. A larger one is joined to the exploded tokens, which are then regrouped by ``key``.
    """
    other_cols = [column for column in documents.columns if column != "text"]
    token_array = tokens(text.strip_markup(F.col("text")))
    if fits_broadcast(lexicon):
        entries = deduplicate_lexicon(lexicon).drop("known_tag")
        known_lemmas = lookup_words(F.transform("_tokens", F.lower), entries)[
            "known_lemma"
        ]
        lemmas = F.zip_with(
            "_known",
            "_tokens",
            lambda lemma, token: F.coalesce(lemma, guess_lemma(token)),
        )
        enriched = documents.withColumn("_tokens", token_array).select(
            "*", known_lemmas.alias("_known")
        )
        return filter_lemmas(
            enriched.select(*other_cols, lemmas.alias("lemmas")), stop_words
        )
    token_rows = documents.repartition(task_count(documents.sparkSession), key).select(
        *other_cols, F.posexplode_outer(token_array).alias("at", "token")
    )
    lemmas = StopList(stop_words).blank_out(tag_words(token_rows, lexicon), "lemma")
    term = F.when(
        text.is_alphabetic(F.col("lemma"), text.MIN_LEMMA_LENGTH), F.lower("lemma")
    )
    # Always keep the first row of each document so that documents without terms are not dropped.
    return (
        lemmas.withColumn("term", evaluate_once(term))
        .filter(F.col("term").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
        .groupBy(*other_cols)
        .agg(collect_in_order(F.col("term"), F.col("at")).alias("terms"))
    )


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Compute ``corpus_freq`` and ``doc_freq`` for each ``term`` in the ``terms`` array column.

    An extra row with a null term holds the document count in its ``doc_freq``. Terms are
    deduplicated within each row for ``doc_freq``, so a single shuffle with partial aggregation is
    enough, in both batch and streaming queries.
    """
    distinct_terms = F.array_append(F.array_distinct("terms"), None)
    return (
        explode_labelled(documents, corpus_freq=F.col("terms"), doc_freq=distinct_terms)
        .groupBy("term")
        .agg(*count_labels("corpus_freq", "doc_freq"))
    )


def with_idf(frequencies: DataFrame) -> DataFrame:
    """Add ``idf`` to materialized :func:`term_frequencies` output and drop the null-term row."""
    n_documents = (
        frequencies.filter(F.col("term").isNull()).agg(F.sum("doc_freq")).scalar()
    )
    idf = F.log((n_documents + 1) / (F.col("doc_freq") + 1))
    return frequencies.filter(F.col("term").isNotNull()).withColumn("idf", idf)


def compute_term_weights(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Explode ``terms`` to one row per distinct ``term`` with its ``tf``, joined to ``weights``.

    ``weights`` comes from :func:`with_idf` and may hold any number of terms. Both inputs should
    be materialized.
    """
    other_cols = [column for column in documents.columns if column != "terms"]
    term_counts = documents.select(
        *other_cols, F.inline(runs(F.sort_array("terms")))
    ).select(
        *other_cols,
        F.col("value").alias("term"),
        F.col("length").cast("bigint").alias("tf"),
    )
    return skew_join(term_counts, weights, ["term"], "doc_freq")


def explode_labelled(df: DataFrame, **arrays: Column) -> DataFrame:
    """Explode each named array to rows of ``label`` (the array's name) and ``term``."""
    by_label = F.create_map(
        *(item for label in arrays for item in (F.lit(label), arrays[label]))
    )
    labelled = df.select(F.explode(by_label).alias("label", "entries"))
    return labelled.select("label", F.explode("entries").alias("term"))


def count_labels(*labels: str) -> list[Column]:
    """Return aggregate expressions that count :func:`explode_labelled` rows for each label."""
    return [F.count_if(F.col("label") == label).alias(label) for label in labels]
