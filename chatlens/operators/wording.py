"""Word usage statistics for chats. None of them caps the vocabulary size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import chat, text
from chatlens.functions.arrays import neighbours
from chatlens.functions.dates import utc_week
from chatlens.operators import terms
from chatlens.operators.heavy_hitters import HeavyHitters
from chatlens.operators.joins import join_lookup
from chatlens.operators.ordering import top_n_per_group
from chatlens.operators.stop_list import StopList
from chatlens.session import materialize


def chat_terms(
    transcripts: DataFrame,
    stop_words: DataFrame,
    *keep_cols: str | Column,
    party: str | None = None,
) -> DataFrame:
    """Return ``keep_cols`` and a ``terms`` column with the content words of each chat."""
    chat_text = chat.extract_chat_text(F.col("chat"), party)
    return terms.content_words(
        transcripts.select(*keep_cols, chat_text.alias("text")), stop_words
    )


def chat_keywords(
    transcripts: DataFrame, stop_words: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` words of each chat by TF-IDF. Transcript ids must be unique."""
    chats = materialize(chat_terms(transcripts, stop_words, "id"))
    weights = terms.with_idf(materialize(terms.term_frequencies(chats)))
    scored = terms.compute_term_weights(chats, weights).select(
        "id",
        F.col("term").alias("word"),
        "tf",
        (F.col("tf") * F.col("idf")).alias("score"),
    )
    ranked = top_n_per_group(scored, ["id"], [F.round("score", 9).desc(), "word"], n)
    return ranked.select("id", "rank", "word", "tf", "score")


def stopword_candidates(
    transcripts: DataFrame, stop_words: DataFrame, min_share: float = 0.1
) -> DataFrame:
    """Return words found in at least ``min_share`` of non-empty chats, with counts per party."""
    chats = transcripts.select(
        _extract_party_words(chat.AGENT).alias("by_agent"),
        _extract_party_words(chat.USER).alias("by_user"),
    )
    stop_list = StopList.lower_cased(stop_words)
    chats = stop_list.drop_from_lists(
        stop_list.drop_from_lists(chats, "by_agent"), "by_user"
    )
    term_arrays = {
        "n_chats": F.col("present"),
        "n_agent_uses": F.col("by_agent"),
        "n_user_uses": F.col("by_user"),
        "n_opened": F.slice("present", 1, 1),
    }
    chats = chats.withColumn("present", F.array_union("by_agent", "by_user"))
    counts = materialize(
        terms.explode_labelled(chats, **term_arrays)
        .groupBy("term")
        .agg(*terms.count_labels(*term_arrays))
    )
    # Each non-empty chat has exactly one first word, so n_opened sums to the number of such chats.
    share = F.col("n_chats") / _scalar_sum(counts, "n_opened")
    return counts.select(
        F.col("term").alias("word"),
        "n_chats",
        share.alias("chat_share"),
        "n_agent_uses",
        "n_user_uses",
    ).filter(F.col("chat_share") >= min_share)


def distinctive_terms(
    transcripts: DataFrame, stop_words: DataFrame, n: int = 10
) -> DataFrame:
    """Return each department's top ``n`` words by contribution to KL divergence from the corpus."""
    tokens = _explode_content_words(
        transcripts, stop_words, _extract_party_words(), "department"
    )
    counts = materialize(
        tokens.groupBy("department", "word").agg(F.count("*").alias("n_uses"))
    )
    totals = counts.groupBy("department").agg(F.sum("n_uses").alias("department_uses"))
    department_freq = F.col("n_uses") / F.col("department_uses")
    corpus_freq = F.col("word_uses") / _scalar_sum(counts, "n_uses")
    scored = (
        join_lookup(counts, totals, ["department"])
        .withColumn("word_uses", F.sum("n_uses").over(Window.partitionBy("word")))
        .withColumn("score", department_freq * F.log(department_freq / corpus_freq))
    )
    ranked = top_n_per_group(
        scored, ["department"], [F.round("score", 12).desc(), "word"], n
    )
    return ranked.select("department", "rank", "word", "n_uses", "score")


def rising_terms(
    transcripts: DataFrame, stop_words: DataFrame, n: int = 10, min_chats: int = 5
) -> DataFrame:
    """Return the top ``n`` words of each week by week-over-week growth in chat count."""
    dated = _with_week_start(transcripts)
    tokens = _explode_content_words(
        dated, stop_words, F.array_distinct(_extract_party_words()), "week_start"
    )
    previous_week = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_growth = (
        tokens.groupBy("week_start", "word")
        .agg(F.count("*").alias("n_chats"))
        .withColumn(
            "n_before", F.coalesce(F.sum("n_chats").over(previous_week), F.lit(0))
        )
        .filter(F.col("n_chats") >= min_chats)
        .filter(F.col("week_start") > dated.agg(F.min("week_start")).scalar())
        .withColumn("growth", (F.col("n_chats") + 1) / (F.col("n_before") + 1))
    )
    ranked = top_n_per_group(
        weekly_growth, ["week_start"], [F.desc("growth"), "word"], n
    )
    return ranked.select("week_start", "rank", "word", "n_chats", "n_before", "growth")


def collocations(
    transcripts: DataFrame, stop_words: DataFrame, min_pairs: int = 5
) -> DataFrame:
    """Return bigrams of adjacent content words with their lift (observed over expected count)."""
    stop_list = StopList.lower_cased(stop_words)
    word_runs = text.extract_word_runs(chat.extract_chat_text(F.col("chat")))
    bigrams = (
        transcripts.select(F.explode(word_runs).alias("chain"))
        .select(F.split("chain", f"{text.WHITE_SPACE}+").alias("words"))
        .select(F.inline(neighbours(F.col("words"))).alias("first_word", "second_word"))
    )
    bigrams = stop_list.drop_rows(
        stop_list.drop_rows(bigrams, "first_word"), "second_word"
    )
    counts = materialize(
        bigrams.groupBy(*bigrams.columns).agg(F.count("*").alias("n_pairs"))
    )
    frequent = counts.filter(F.col("n_pairs") >= min_pairs)
    for word_col in bigrams.columns:
        totals = counts.groupBy(word_col).agg(
            F.sum("n_pairs").alias(f"{word_col}_pairs")
        )
        frequent = join_lookup(frequent, totals, [word_col])
    observed = F.col("n_pairs").cast("double") * _scalar_sum(counts, "n_pairs")
    expected = F.col("first_word_pairs").cast("double") * F.col("second_word_pairs")
    return frequent.select(*counts.columns, (observed / expected).alias("lift"))


def frequent_terms(
    transcripts: DataFrame, stop_words: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return words that make up at least ``min_share`` of all words, with counts and the total.

    The total is exact. Counts are underestimated by at most ``min_share / 20`` of the total, and
    words that fall short of the threshold by less than that margin may also be returned.
    """
    summary = HeavyHitters.of(
        chat_terms(transcripts, stop_words), math.ceil(20 / min_share)
    )
    return summary.frequent(min_share)


def vocabulary_growth(
    transcripts: DataFrame, stop_words: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct words per department.

    Only HyperLogLog sketches are shuffled; the cumulative estimate is the union of the weekly
    sketches. At the default size, a sketch takes 8 KB and has a standard error under 1%.
    """
    dated = _with_week_start(transcripts)
    tokens = _explode_content_words(
        dated, stop_words, _extract_party_words(), "department", "week_start"
    )
    weekly = tokens.groupBy("department", "week_start").agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", sketch_bits).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("department").orderBy("week_start")
    )
    return weekly.select(
        "department",
        "week_start",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("est_distinct"),
        F.hll_sketch_estimate(cumulative_sketch).alias("est_distinct_so_far"),
    )


def _extract_party_words(party: str | None = None) -> Column:
    return text.words(chat.extract_chat_text(F.col("chat"), party))


def _explode_content_words(
    chats: DataFrame, stop_words: DataFrame, words: Column, *keep_cols: str
) -> DataFrame:
    tokens = chats.select(*keep_cols, F.explode(words).alias("word"))
    return StopList.lower_cased(stop_words).drop_rows(tokens, "word")


def _with_week_start(transcripts: DataFrame) -> DataFrame:
    dated = transcripts.filter(F.col("chat_date").isNotNull())
    return dated.withColumn("week_start", utc_week(F.col("chat_date")))


def _scalar_sum(df: DataFrame, column: str) -> Column:
    return df.agg(F.sum(column)).scalar()
