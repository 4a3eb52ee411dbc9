"""Extract edges, subject-verb-object triples and paths between entities from dependency parses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.arrays import evaluate_once, array_indices
from chatlens.functions.trees import path_to_root
from chatlens.operators.entities import NAMED_TYPES, mention_spans
from chatlens.operators.validation import SENTENCE_KEY, filter_valid_sentences


def dependency_edges(sentences: DataFrame) -> DataFrame:
    """Return one row per token with its head (null for the root). Trees are not validated."""
    n_tokens = F.array_size("tokens")
    position = F.col("at")
    head_index = F.col("head_index")
    return (
        sentences.filter(F.array_size("dep_types") == n_tokens)
        .filter(F.array_size("dep_tokens") == n_tokens)
        .select("*", F.posexplode("dep_tokens").alias("at", "head_index"))
        .filter(head_index.between(0, n_tokens))
        .select(
            "doc_id",
            "sentence_index",
            (position + 1).alias("dependent_index"),
            F.get("tokens", position).alias("dependent"),
            F.get("dep_types", position).alias("dep_type"),
            "head_index",
            F.get("tokens", head_index - 1).alias("head"),
        )
    )


def subject_verb_object_facts(sentences: DataFrame) -> DataFrame:
    """Extract subject-verb-object triples from valid sentences, with their support counts."""
    verb = F.element_at("dep_tokens", F.col("subject"))
    return (
        filter_valid_sentences(
            sentences.filter(F.array_contains("dep_types", "dobj")).distinct()
        )
        .withColumn(
            "typed", _token_positions_by_dep_type("nsubj", "dobj", "compound", "neg")
        )
        .withColumn("subject", F.explode("typed.nsubj"))
        .filter(F.get("pos_tags", verb - 1).startswith("VB"))
        .withColumn("object", F.explode(_dependents(verb, "dobj")))
        .select(
            "doc_id",
            _noun_phrase(F.col("subject")).alias("subject_phrase"),
            F.lower(F.element_at("lemmas", verb)).alias("verb"),
            _noun_phrase(F.col("object")).alias("object_phrase"),
            _is_negated(verb).alias("negated"),
        )
        .groupBy("subject_phrase", "verb", "object_phrase", "negated")
        .agg(
            F.count("*").alias("n_statements"),
            F.count_distinct("doc_id").alias("n_docs"),
        )
    )


def filter_multi_entity_sentences(sentences: DataFrame) -> DataFrame:
    """Keep sentences with at least two named entity mentions, as :func:`mention_pairs` requires."""
    return sentences.filter(F.array_size(_named_entity_spans()) > 1)


def mention_pairs(sentences: DataFrame) -> DataFrame:
    """Return one row per pair of named entity mentions in a valid sentence, ``a`` before ``b``.

    Both are structs of ``token`` (the last token's position), ``text``, ``type`` and
    ``preposition``. ``dep_path`` is the dependency path between them, ``n_edges`` is its length,
    and the ``top`` struct describes their lowest common ancestor. The path to the root is computed
    once per mention, so the cost per pair depends on path length rather than sentence length.
    """

    def build_path_node(position: Column) -> Column:
        return F.struct(
            position.alias("token"),
            F.element_at("dep_types", position).alias("type"),
            F.element_at("lemmas", position).alias("lemma"),
            _is_negated(position).alias("negated"),
        )

    def build_mention(span: Column) -> Column:
        end = span.start + span["length"] - 1
        words = F.transform(
            F.sequence(span.start, end), lambda i: F.element_at("tokens", i)
        )
        return F.struct(
            end.alias("token"),
            F.array_join(words, " ").alias("text"),
            span.value.alias("type"),
            _lemmas_at(_dependents(end, "case")).alias("preposition"),
            F.transform(path_to_root(F.col("dep_tokens"), end), build_path_node).alias(
                "way"
            ),
        )

    def path_to_common_ancestor(mention_col: str, other_col: str) -> Column:
        n_edges = F.array_size(
            F.array_except(f"{mention_col}.way.token", f"{other_col}.way.token")
        )
        return F.slice(f"{mention_col}.way.type", 1, n_edges)

    def format_path(dep_types: Column, arrow: str) -> Column:
        return F.array_join(F.array_prepend(dep_types, ""), arrow)

    with_spans = sentences.withColumn("spans", evaluate_once(_named_entity_spans()))
    multi_entity_sentences = with_spans.filter(F.array_size("spans") > 1)
    ascent = F.col("ascent")
    descent = F.col("descent")
    return (
        filter_valid_sentences(multi_entity_sentences)
        .withColumn("typed", _token_positions_by_dep_type("case", "neg"))
        .select(*SENTENCE_KEY, F.transform("spans", build_mention).alias("mentions"))
        .select("*", F.posexplode_outer("mentions").alias("at", "a"))
        .withColumn(
            "b",
            F.explode(F.slice("mentions", F.col("at") + 2, F.array_size("mentions"))),
        )
        .withColumns(
            {
                "ascent": path_to_common_ancestor("a", "b"),
                "descent": F.reverse(path_to_common_ancestor("b", "a")),
            }
        )
        .select(
            *SENTENCE_KEY,
            "a",
            "b",
            F.concat(format_path(ascent, "<"), format_path(descent, ">")).alias(
                "dep_path"
            ),
            (F.array_size(ascent) + F.array_size(descent)).alias("n_edges"),
            F.get("a.way", F.array_size(ascent)).alias("top"),
        )
    )


def relation_candidates(sentences: DataFrame) -> DataFrame:
    """Return the distinct named entity pairs in each sentence, with their dependency path."""
    candidates = mention_pairs(sentences).select(
        *SENTENCE_KEY,
        F.col("a.token").alias("token_a"),
        F.col("b.token").alias("token_b"),
        F.col("a.text").alias("mention_a"),
        F.col("b.text").alias("mention_b"),
        "dep_path",
        "n_edges",
        F.col("top.lemma").alias("top_lemma"),
    )
    return candidates.distinct()


def _named_entity_spans() -> Column:
    return F.filter(
        mention_spans(F.col("ner_tags")), lambda span: span.value.isin(*NAMED_TYPES)
    )


def _token_positions_by_dep_type(*dep_types: str) -> Column:
    """Build the ``typed`` struct column, with an array of token positions per dependency type."""

    def find_positions(dep_type: str) -> Column:
        positions = array_indices(F.col("dep_types"))
        return F.filter(positions, lambda i: F.element_at("dep_types", i) == dep_type)

    return evaluate_once(
        F.struct(*(find_positions(dep_type).alias(dep_type) for dep_type in dep_types))
    )


def _dependents(head: Column, dep_type: str) -> Column:
    return F.filter(
        F.col("typed")[dep_type], lambda i: F.element_at("dep_tokens", i) == head
    )


def _is_negated(token: Column) -> Column:
    return F.array_size(_dependents(token, "neg")) > 0


def _noun_phrase(noun: Column) -> Column:
    return _lemmas_at(F.sort_array(F.array_append(_dependents(noun, "compound"), noun)))


def _lemmas_at(positions: Column) -> Column:
    return F.lower(
        F.array_join(F.transform(positions, lambda i: F.element_at("lemmas", i)), " ")
    )
