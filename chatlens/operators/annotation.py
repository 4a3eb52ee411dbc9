"""Tokenization, sentence splitting, and lookup-based POS tagging, lemmatization and NER.

The lexicon and the gazetteer are ordinary tables. They are broadcast when small enough and
shuffle-joined otherwise; both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import tokens as rules
from chatlens.functions.arrays import bind
from chatlens.operators.copies import collapse_duplicates, expand_duplicates
from chatlens.operators.joins import broadcast_if, fits_broadcast
from chatlens.operators.lookups import lookup_words, lookup_phrase_tags

# Maps a text column to an array of ``(sentence_text, char_offset)`` structs.
Spans = Callable[[Column], Column]


def tokenize(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per token: ``token_index``, ``token``, ``char_offset``."""
    spans = F.arrays_zip(
        rules.tokens(F.col(text_col)).alias("token"),
        rules.token_offsets(F.col(text_col)).alias("char_offset"),
    )
    return _explode_spans(df, text_col, spans, "token_index")


def split_sentences(
    df: DataFrame, text_col: str, spans: Spans = rules.sentence_spans
) -> DataFrame:
    """Explode ``text_col`` into rows of ``sentence_index``, ``sentence_text``, ``char_offset``."""
    return _explode_spans(df, text_col, spans(F.col(text_col)), "sentence_index")


def deduplicate_lexicon(lexicon: DataFrame) -> DataFrame:
    """Return one row per ``known_word``, resolving conflicts with the minimum tag and lemma."""
    return lexicon.groupBy(F.col("word").alias("known_word")).agg(
        F.min("tag").alias("known_tag"), F.min("lemma").alias("known_lemma")
    )


def tag_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each ``token``'s ``pos_tag`` and ``lemma`` from the lexicon, or else word-shape rules."""
    token = F.col("token")
    entries = broadcast_if(fits_broadcast(lexicon), deduplicate_lexicon(lexicon))
    joined = tokens.join(entries, F.lower(token) == F.col("known_word"), "left")
    return joined.select(
        *tokens.columns,
        F.coalesce("known_tag", rules.guess_word_class(token)).alias("pos_tag"),
        F.coalesce("known_lemma", rules.guess_lemma(token)).alias("lemma"),
    )


def tag_entities(df: DataFrame, text_col: str, gazetteer: DataFrame) -> DataFrame:
    """Explode ``text_col`` into one row per token: ``token_index``, ``token``, ``ner_tag``.

    The other columns must form a unique key. Overlapping phrases are resolved by longest match,
    then earliest start.
    """
    keys = [column for column in df.columns if column != text_col]
    tokenized = df.select(*keys, rules.tokens(F.col(text_col)).alias("tokens"))
    return (
        _entity_tag_candidates(tokenized, gazetteer)
        .groupBy(*keys)
        .agg(_select_best_candidates("ner_tag", "token").alias("winners"))
        .select(*keys, F.inline("winners"))
        .select(*keys, "token_index", "token", "ner_tag")
    )


def tag_token_lists(
    sentences: DataFrame, gazetteer: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the entity tags of the pre-tokenized ``tokens`` column."""
    key = F.sha2(F.to_json("tokens"), 224)
    tags = (
        _entity_tag_candidates(
            sentences.select(key.alias("_key"), "tokens").distinct(), gazetteer
        )
        .groupBy("_key")
        .agg(_select_best_candidates("ner_tag")["ner_tag"].alias(output_col))
    )
    return sentences.withColumn("_key", key).join(tags, "_key", "left").drop("_key")


def annotate_sentences(
    turns: DataFrame,
    lexicon: DataFrame,
    gazetteer: DataFrame,
    spans: Spans = rules.sentence_spans,
) -> DataFrame:
    """Build the sentences table from ``doc_id`` and ``chat``, passing other columns through.

    ``turns`` is not shuffled if both lookup tables can be broadcast. The two dependency columns are
    null; :mod:`chatlens.models.dependencies` or an external annotator populates them.
    """
    passthrough_cols = [
        column for column in turns.columns if column not in ("doc_id", "chat")
    ]
    can_broadcast = fits_broadcast(lexicon) and fits_broadcast(gazetteer)
    return (_tag_with_inline_lookups if can_broadcast else _tag_with_joins)(
        turns, lexicon, gazetteer, spans
    ).select(
        "doc_id",
        "sentence_index",
        "sentence_text",
        "tokens",
        "lemmas",
        "pos_tags",
        "ner_tags",
        "doc_offsets",
        F.lit(None).cast("array<string>").alias("dep_types"),
        F.lit(None).cast("array<int>").alias("dep_tokens"),
        *passthrough_cols,
    )


def sentence_totals() -> list[Column]:
    """Return aggregate expressions for ``n_sentences``, ``n_tokens`` and ``n_entity_tokens``."""
    return [
        F.count("*").alias("n_sentences"),
        F.sum(F.array_size("ner_tags")).alias("n_tokens"),
        F.sum(F.array_size(F.array_remove("ner_tags", "O"))).alias("n_entity_tokens"),
    ]


def _tokenized_sentences(turns: DataFrame, spans: Spans) -> DataFrame:
    sentences = split_sentences(turns, "chat", spans)
    return sentences.withColumn("tokens", rules.tokens(F.col("sentence_text")))


def _tag_with_inline_lookups(
    turns: DataFrame, lexicon: DataFrame, gazetteer: DataFrame, spans: Spans
) -> DataFrame:
    """Tag token arrays with inline lookups, falling back to rules for unmatched tokens."""
    tokens = F.col("tokens")
    lower_tokens = F.transform("tokens", F.lower)
    phrases = (
        gazetteer.groupBy(
            F.transform(rules.tokens(F.col("phrase")), F.lower).alias("words")
        )
        .agg(F.min("tag").alias("tag"))
        .filter(F.col("tag").isNotNull() & (F.array_size("words") > 0))
    )

    def fill_missing(column: str, fallback: Callable[[Column], Column]) -> Column:
        return F.zip_with(
            column, tokens, lambda value, token: F.coalesce(value, fallback(token))
        )

    def resolve_entity_tag(tag: Column, i: Column) -> Column:
        return F.coalesce(
            tag, rules.guess_entity_tag(*(F.get(tokens, i + n) for n in (-1, 0, 1)))
        )

    enriched = _tokenized_sentences(turns, spans).select(
        "*",
        lookup_words(lower_tokens, deduplicate_lexicon(lexicon)).alias("_entries"),
        lookup_phrase_tags(lower_tokens, phrases).alias("_phrases"),
        rules.offsets_from_tokens(
            tokens, F.col("sentence_text"), F.col("char_offset")
        ).alias("doc_offsets"),
    )
    return enriched.select(
        "*",
        fill_missing("_entries.known_lemma", rules.guess_lemma).alias("lemmas"),
        fill_missing("_entries.known_tag", rules.guess_word_class).alias("pos_tags"),
        F.transform("_phrases", resolve_entity_tag).alias("ner_tags"),
    )


def _tag_with_joins(
    turns: DataFrame, lexicon: DataFrame, gazetteer: DataFrame, spans: Spans
) -> DataFrame:
    """Explode tokens, join them to lookup tables of any size, and regroup them by sentence."""
    sentences = _tokenized_sentences(collapse_duplicates(turns), spans)
    sentence_struct = F.struct(*sentences.columns).alias("sentence")
    nested = sentences.select("row_key", "sentence_index", "tokens", sentence_struct)
    candidates = tag_words(
        _entity_tag_candidates(nested, gazetteer, sent_once="sentence"), lexicon
    )
    grouped = candidates.groupBy("row_key", "sentence_index").agg(
        # Avoid first(), which would copy the sentence once per token.
        F.collect_list("sentence")[0].alias("sentence"),
        _select_best_candidates("ner_tag", "lemma", "pos_tag").alias("winners"),
    )
    arrays = [
        F.col("winners")[name].alias(f"{name}s")
        for name in ("lemma", "pos_tag", "ner_tag")
    ]
    offsets = rules.token_offsets(F.col("sentence_text"), F.col("char_offset"))
    return expand_duplicates(
        grouped.select("sentence.*", *arrays).withColumn("doc_offsets", offsets)
    )


def _explode_spans(
    df: DataFrame, text_col: str, spans: Column, index_col: str
) -> DataFrame:
    other_cols = [column for column in df.columns if column != text_col]
    exploded = df.select(*other_cols, F.posexplode(spans).alias("_at", "_span"))
    return exploded.select(*other_cols, (F.col("_at") + 1).alias(index_col), "_span.*")


def _entity_tag_candidates(
    df: DataFrame, gazetteer: DataFrame, sent_once: str | None = None
) -> DataFrame:
    """Explode ``tokens`` into one row per token and candidate entity tag.

    Each token gets one candidate from word-shape rules and one per matching phrase that covers it.
    The lowest ``precedence`` has priority. Only the lengths of phrases that start with the token
    are tried, so most tokens need one lookup. The column named by ``sent_once`` is null except on
    candidates that start at the first token.
    """
    first_words, phrases, max_length = _build_phrase_index(gazetteer)
    tokens = F.col("tokens")
    start = F.col("_start")
    length = F.col("_length")
    step = F.col("_step")
    other_cols = [column for column in df.columns if column != "tokens"]
    prev_token = F.get(tokens, start - 1)
    next_token = F.get(tokens, start + 1)
    exploded = df.select(
        "*", F.posexplode_outer(tokens).alias("_start", "_first")
    ).select(
        *(
            F.when(start == 0, F.col(c)).alias(c) if c == sent_once else c
            for c in other_cols
        ),
        start,
        "_first",
        F.slice(tokens, start + 1, max_length).alias("_ahead"),
        rules.guess_entity_tag(prev_token, F.col("_first"), next_token).alias("_shape"),
    )
    is_valid_length = length.between(1, F.array_size("_ahead"))
    join_key = F.when(is_valid_length, _phrase_key(F.slice("_ahead", 1, length)))
    return (
        exploded.filter(start.isNotNull())
        .join(first_words, F.lower("_first") == F.col("opening"), "left")
        .withColumn("_length", F.explode(F.coalesce("lengths", F.array(F.lit(0)))))
        .join(phrases, join_key == F.col("phrase"), "left")
        .filter((length == 0) | F.col("phrase_tag").isNotNull())
        .withColumn(
            "_step", F.explode(F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0))))
        )
        .select(
            *other_cols,
            (start + step + 1).alias("token_index"),
            F.get("_ahead", step).alias("token"),
            (start - length.cast("bigint") * 2**31).alias("precedence"),
            F.coalesce("phrase_tag", "_shape").alias("ner_tag"),
        )
    )


def _build_phrase_index(gazetteer: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Return the phrase ``lengths`` per first word, the tag per ``phrase``, and the maximum length.

    ``lengths`` always includes 0, a sentinel for the token's rule-based candidate.
    """
    can_broadcast = fits_broadcast(gazetteer)
    entries = gazetteer.filter(F.col("tag").isNotNull()).select(
        rules.tokens(F.col("phrase")).alias("words"), "tag"
    )
    first_words = entries.groupBy(F.lower(F.get("words", 0)).alias("opening")).agg(
        F.array_append(F.collect_set(F.array_size("words")), 0).alias("lengths")
    )
    phrases = entries.groupBy(_phrase_key(F.col("words")).alias("phrase")).agg(
        F.min("tag").alias("phrase_tag")
    )
    max_length = entries.agg(
        F.greatest(F.max(F.array_size("words")), F.lit(1))
    ).scalar()
    return (
        broadcast_if(can_broadcast, first_words),
        broadcast_if(can_broadcast, phrases),
        max_length,
    )


def _phrase_key(words: Column) -> Column:
    return F.lower(F.array_join(words, " "))


def _select_best_candidates(*columns: str) -> Column:
    """Aggregate a text's candidates into an array, keeping the lowest ``precedence`` per token."""
    return bind(
        F.sort_array(F.collect_list(F.struct("token_index", "precedence", *columns))),
        lambda candidates: F.filter(
            candidates,
            lambda x, i: ~x.token_index.eqNullSafe(
                F.get(candidates, i - 1).token_index
            ),
        ),
    )
