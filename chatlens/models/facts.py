"""Probabilistic knowledge-base facts, bootstrapped from a small set of cue words.

Sentences containing a cue provide seed facts. Every other pattern linking two entities is scored
by how often it agrees with the seeds, and a fact's probability combines the confidence of all the
patterns that express it (after Agichtein and Gravano, 2000). No labelled relations are needed.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.chat import transcript_id
from chatlens.functions.text import normalize_whitespace
from chatlens.operators.joins import broadcast_if, fits_broadcast, join_lookup
from chatlens.operators.relations import mention_pairs, filter_multi_entity_sentences
from chatlens.operators.validation import SENTENCE_KEY
from chatlens.session import materialize

FACT_COLUMNS = ["relation", "subject", "object"]

# Prior confidence for patterns with and without a cue.
CUE_CONFIDENCE = 0.9
UNRATED_CONFIDENCE = 0.1
_PRIOR_STRENGTH = 2


@dataclass(frozen=True)
class Relation:
    """A relation in which each subject typically has one object.

    A cue is the lemma of the word that connects the two entities, or the preposition between them
    when one is a direct dependent of the other.
    """

    name: str
    subject_type: str
    object_type: str
    cues: tuple[str, ...]


RELATIONS = (
    Relation(
        "works_for", "PERSON", "ORGANIZATION", ("work", "employ", "hire", "represent")
    ),
    Relation("based_in", "PERSON", "LOCATION", ("work", "live", "base")),
    Relation(
        "located_in",
        "ORGANIZATION",
        "LOCATION",
        ("in", "base", "locate", "headquarter"),
    ),
    Relation(
        "offered_by",
        "MISC",
        "ORGANIZATION",
        ("offer", "sell", "provide", "cover", "insure"),
    ),
)


def infer_facts(
    sentences: DataFrame,
    gazetteer: DataFrame,
    relations: Sequence[Relation] = RELATIONS,
) -> DataFrame:
    """Extract and score facts from parsed sentences. See :func:`score_statements` for the output."""
    return score_statements(extract_statements(sentences, gazetteer, relations))


def score_statements(
    statements: DataFrame, known_facts: DataFrame | None = None
) -> DataFrame:
    """Aggregate statements into facts and estimate the probability of each.

    Returns ``relation``, ``subject``, ``object``, ``probability``, ``n_sentences`` and ``seeded``.

    Different patterns count as independent evidence. Additional chats with the same pattern count
    logarithmically, because a pattern's errors tend to be correlated. A negated statement divides
    the odds of a fact by as much as the affirmative one would have raised them. Probabilities are
    then normalised over a subject's objects plus a "none of these" outcome, so they sum to at most
    one. ``known_facts`` must have lowercase names and is only used to estimate pattern confidence.
    """
    evidence = materialize(
        statements.groupBy(*FACT_COLUMNS, "pattern", "cued", "denied").agg(
            F.count("*").alias("n_sentences"),
            F.count_distinct(transcript_id(F.col("doc_id"))).alias("n_chats"),
        )
    )
    is_affirmed = ~F.col("denied")
    pattern_key = ["relation", "pattern", "cued"]
    pattern_stats = _compute_pattern_stats(evidence.filter(is_affirmed), known_facts)
    with_stats = join_lookup(evidence, pattern_stats, pattern_key, "left").fillna(
        0, ["n_checked", "n_agreeing"]
    )
    prior = F.when(F.col("cued"), CUE_CONFIDENCE).otherwise(UNRATED_CONFIDENCE)
    smoothed_matches = F.col("n_agreeing") + _PRIOR_STRENGTH * prior
    weight = -(1 + F.log("n_chats")) * F.log1p(
        -smoothed_matches / (F.col("n_checked") + _PRIOR_STRENGTH)
    )
    support, penalty = (
        F.sum(F.when(cond, weight).otherwise(0.0))
        for cond in (is_affirmed, ~is_affirmed)
    )
    facts = materialize(
        with_stats.groupBy(*FACT_COLUMNS)
        .agg(
            (support + F.log(-F.expm1(-support)) - penalty).alias("log_odds"),
            F.sum(F.when(is_affirmed, F.col("n_sentences"))).alias("n_sentences"),
            F.bool_or(is_affirmed & F.col("cued")).alias("seeded"),
        )
        .filter(F.col("n_sentences") > 0)
    )
    # Subtract each subject's maximum log-odds before exponentiating to avoid overflow.
    subject_key = FACT_COLUMNS[:2]
    odds = F.exp(F.col("log_odds") - F.col("best"))
    max_log_odds = facts.groupBy(subject_key).agg(
        F.greatest(F.max("log_odds"), F.lit(0.0)).alias("best")
    )
    facts = join_lookup(facts, max_log_odds, subject_key)
    totals = facts.groupBy(subject_key).agg(
        (F.sum(odds) + F.exp(-F.max("best"))).alias("total")
    )
    probability = F.greatest(odds / F.col("total"), F.lit(sys.float_info.min))
    return join_lookup(facts, totals, subject_key).select(
        *FACT_COLUMNS, probability.alias("probability"), "n_sentences", "seeded"
    )


def extract_statements(
    sentences: DataFrame,
    gazetteer: DataFrame,
    relations: Sequence[Relation] = RELATIONS,
) -> DataFrame:
    """Return a row for each entity pair whose types match a relation, with the linking pattern.

    ``cued`` flags statements with a cue and ``denied`` flags negated ones. If all gazetteer entries
    for a name have the same type, that type overrides the annotator's.
    """
    head_token = F.col("top.token")
    prep_a = F.col("a.preposition")
    prep_b = F.col("b.preposition")
    link = F.when(head_token == F.col("a.token"), prep_b).when(
        head_token == F.col("b.token"), prep_a
    )
    pairs = mention_pairs(filter_multi_entity_sentences(sentences).distinct()).select(
        *SENTENCE_KEY,
        F.col("top.negated").alias("denied"),
        *(F.lower(f"{side}.text").alias(f"name_{side}") for side in "ab"),
        *(F.col(f"{side}.type").alias(f"type_{side}") for side in "ab"),
        F.concat_ws("/", prep_a, "dep_path", prep_b).alias("pattern"),
        link.otherwise(F.lower("top.lemma")).alias("link"),
    )
    unambiguous_tag = F.when(F.min("tag") == F.max("tag"), F.min("tag"))
    gazetteer_types = gazetteer.groupBy(normalize_whitespace(F.lower("phrase"))).agg(
        unambiguous_tag
    )
    can_broadcast = fits_broadcast(gazetteer)
    for side in "ab":
        lookup = broadcast_if(
            can_broadcast, gazetteer_types.toDF(f"name_{side}", "listed_type")
        )
        pairs = join_lookup(pairs, lookup, [f"name_{side}"], "left")
        pairs = pairs.withColumn(
            f"type_{side}", F.coalesce("listed_type", f"type_{side}")
        )
        pairs = pairs.drop("listed_type")

    def build_statement(
        relation: Relation, subject_side: str, object_side: str
    ) -> Column:
        types_match = (F.col(f"type_{subject_side}") == relation.subject_type) & (
            F.col(f"type_{object_side}") == relation.object_type
        )
        statement = F.struct(
            F.lit(relation.name).alias("relation"),
            F.col(f"name_{subject_side}").alias("subject"),
            F.col(f"name_{object_side}").alias("object"),
            F.concat_ws("/", F.lit(subject_side), "pattern").alias("pattern"),
            F.col("link").isin(*relation.cues).alias("cued"),
        )
        return F.when(types_match, statement)

    candidates = [
        build_statement(relation, *sides)
        for relation in relations
        for sides in ("ab", "ba")
    ]
    return pairs.select(
        *SENTENCE_KEY, "denied", F.inline(F.array_compact(F.array(*candidates)))
    )


def _compute_pattern_stats(
    evidence: DataFrame, known_facts: DataFrame | None
) -> DataFrame:
    """Count each pattern's matches on a seed or known subject, and how many match the object too.

    Seeds come from the cued patterns, so those patterns are validated against known facts only.
    """

    def flag_matches(candidates: DataFrame, reference: DataFrame) -> DataFrame:
        reference = reference.select(FACT_COLUMNS).dropna().distinct()
        verifiable = candidates.join(reference, FACT_COLUMNS[:2], "left_semi")
        return join_lookup(
            verifiable,
            reference.withColumn("agrees", F.lit(True)),
            FACT_COLUMNS,
            "left",
        )

    cued = evidence.filter("cued")
    uncued = evidence.filter(~F.col("cued"))
    known = cued.limit(0) if known_facts is None else known_facts
    seeds = cued.select(FACT_COLUMNS).union(known.select(FACT_COLUMNS))
    return (
        flag_matches(uncued, seeds)
        .unionByName(flag_matches(cued, known))
        .groupBy("relation", "pattern", "cued")
        .agg(F.count("*").alias("n_checked"), F.count("agrees").alias("n_agreeing"))
    )
