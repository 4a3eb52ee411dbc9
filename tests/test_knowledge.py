"""Tests for entities, the entity graph and fact inference. All sentences and names are synthetic."""

from collections import Counter
from datetime import datetime, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.models.facts import CUE_CONFIDENCE, infer_facts, extract_statements
from chatlens.operators.graphs import connected_components, page_rank
from chatlens.plans.knowledge_base import MAIN_RELATIONS, build_knowledge_base
from chatlens.queries import knowledge
from chatlens.sources.tables import input_table, create_small_table
from tests import brute_force
from tests.awkward_rows import make_sentence_row
from tests.support import assert_same_rows, get_final_plan, group_rows, rows_of, table


def get_entity_mentions(data_dir):
    """Return ``(trans_id, entity)`` for every distinct mention."""
    rows = table(data_dir, "parsed_sentences")
    mentions = {(*row[:2], *name) for row in rows for name in brute_force.names(row)}
    return [(mention[0].split("_")[0], mention[-1].lower()) for mention in mentions]


def solve_page_rank(nodes, weights):
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    transitions = np.where(adjacency.any(axis=0), adjacency, 1)
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions, np.ones(len(nodes))
    )
    return list(zip(nodes, (adjacency > 0).sum(axis=0), scores / scores.sum()))


def test_entity_centrality_matches_exact_page_rank(spark, data_dir):
    members = sorted(set(get_entity_mentions(data_dir)))
    chats = group_rows(members, lambda member: member[0]).values()
    weights = Counter((a[1], b[1]) for chat in chats for a, b in combinations(chat, 2))
    expected = solve_page_rank(sorted({entity for _, entity in members}), weights)
    assert_same_rows(knowledge.entity_centrality(spark, data_dir), expected)


def test_page_rank_shards_hubs_and_large_groups(spark):
    groups = [(0, leaf) for leaf in range(1, 30) for _ in range(leaf)]
    groups += [range(5, 25), (30,), (31,), (3,)]
    members = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    weights = Counter(pair for group in groups for pair in combinations(group, 2))
    members = create_small_table(spark, members, "group int, node int")
    scores = page_rank(members, tolerance=1e-3, links_per_shard=8)
    assert_same_rows(
        scores, [row[::2] for row in solve_page_rank(range(32), weights)], 1e-4
    )


def test_page_rank_does_not_materialise_pairwise_edges(spark):
    # This group would expand to twenty billion pairs.
    scores = page_rank(spark.range(200_000).selectExpr("0 AS group", "id AS node"))
    assert_same_rows(scores.agg(F.min("score"), F.max("score")), [(5e-6, 5e-6)], 1e-12)


def test_spelling_groups(spark, data_dir):
    def is_one_edit_apart(a, b):
        prefix_len = next(
            (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), len(a)
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a == b[1:]

    counts = Counter(entity for _, entity in get_entity_mentions(data_dir))
    groups = {entity: {entity} for entity in counts}
    for a, b in combinations(
        sorted((name for name in counts if len(name) >= 6), key=len), 2
    ):
        if len(b) - len(a) <= 1 and is_one_edit_apart(a, b):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    expected = [
        (
            entity,
            counts[entity],
            min(group, key=lambda name: (-counts[name], name)),
            len(group),
        )
        for entity, group in groups.items()
    ]
    assert_same_rows(knowledge.entity_spelling_groups(spark, data_dir), expected)


def test_connected_components_handles_long_chains(spark):
    edges = (
        spark.range(599)
        .filter("id != 199")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_same_rows(components.drop("component"), [(0, 200), (200, 400)])


def test_relation_candidates(spark, data_dir):
    expected = set()
    for row in filter(brute_force.is_well_formed, table(data_dir, "parsed_sentences")):
        for (_, a, _, text_a), (_, b, _, text_b) in combinations(
            brute_force.names(row), 2
        ):
            path_a, path_b = (
                brute_force.find_path_to_root(row.dep_tokens, token) for token in (a, b)
            )
            ancestor = next(token for token in path_a if token in path_b)
            steps = [
                f"<{row.dep_types[i - 1]}" for i in path_a[: path_a.index(ancestor)]
            ]
            steps += [
                f">{row.dep_types[i - 1]}" for i in path_b[: path_b.index(ancestor)]
            ][::-1]
            path_features = "".join(steps), len(steps), row.lemmas[ancestor - 1]
            expected.add((*row[:2], a, b, text_a, text_b, *path_features))
    assert_same_rows(knowledge.relation_candidates(spark, data_dir), expected)


def test_pattern_confidence_reflects_agreement_with_seed_facts(spark):
    works = "PERSON O O ORGANIZATION", "nsubj root case nmod", [2, 0, 4, 2]
    at = "PERSON O ORGANIZATION", "root case nmod", [0, 3, 1]
    sued = "PERSON O ORGANIZATION", "nsubj root dobj", [2, 0, 2]
    negated = "PERSON O O O ORGANIZATION", "nsubj neg root case nmod", [3, 3, 0, 5, 3]
    samples = [
        ("Ann at Acme", at),
        ("Bob sued Acme", sued),
        ("Cy never works for Acme", negated),
    ]
    samples += [("Di at Acme", at), ("Di at Acme", at), ("Ed works in Rome", works)]
    for n in range(8):
        samples += [
            (f"P{n} works for F{n}", works),
            (f"P{n} at F{n}", at),
            (f"P{n} sued F9", sued),
        ]
    rows = [
        make_sentence_row(f"chat{n}_1", text, *parse)
        for n, (text, parse) in enumerate(samples)
    ]
    facts = infer_facts(
        spark.createDataFrame(rows * 2, schemas.SENTENCES),
        spark.createDataFrame([(" ROME", "LOCATION")], schemas.GAZETTEER),
    )

    probs = {tuple(fact[:3]): fact.probability for fact in facts.collect()}
    assert probs["works_for", "bob", "acme"] < 0.1
    assert (
        0.7 < probs["works_for", "ann", "acme"] < probs["works_for", "di", "acme"] < 1
    )
    assert probs["works_for", "p0", "f0"] > CUE_CONFIDENCE
    assert probs["based_in", "ed", "rome"] == pytest.approx(CUE_CONFIDENCE)
    assert ("works_for", "cy", "acme") not in probs


def test_conflicts_and_negations_lower_fact_probability(spark):
    works = "PERSON O O ORGANIZATION", "nsubj root case nmod", [2, 0, 4, 2]
    negated = "PERSON O O O ORGANIZATION", "nsubj neg root case nmod", [3, 3, 0, 5, 3]
    samples = [("Ann works for Acme", works)] * 4 + [("Ann works for Zeta", works)]
    samples += [("Bob works for Acme", works), ("Bob never works for Acme", negated)]
    samples += [("Cy works for Acme", works), ("Cy works for Zeta", works)]
    samples += [("Cy never works for Acme", negated)]
    rows = [
        make_sentence_row(f"chat{n}_1", text, *parse)
        for n, (text, parse) in enumerate(samples)
    ]
    sentences = create_small_table(spark, rows, schemas.SENTENCES)
    facts = infer_facts(sentences, create_small_table(spark, [], schemas.GAZETTEER))
    probs = {tuple(fact[1:3]): fact.probability for fact in facts.collect()}
    assert probs["ann", "acme"] > 0.95 and probs["ann", "zeta"] < 0.05
    assert probs["bob", "acme"] == pytest.approx(0.9 / 1.9)
    assert [probs["cy", "acme"], probs["cy", "zeta"]] == pytest.approx(
        [0.9 / 10.9, 9 / 10.9]
    )


def test_inferred_facts_are_unique_and_reference_mentioned_entities(
    spark, training_dir
):
    facts = knowledge.infer_relation_facts(spark, training_dir).collect()
    entities = {entity for _, entity in get_entity_mentions(training_dir)}
    assert len({fact[:3] for fact in facts}) == len(facts) > 20
    assert all(0 < fact.probability <= 1 and {*fact[1:3]} <= entities for fact in facts)
    competing_facts = group_rows(facts, lambda fact: fact[:2]).values()
    assert all(
        sum(fact.probability for fact in group) < 1 + 1e-9 for group in competing_facts
    )


def test_knowledge_base_merges_spellings_and_overwrites_stale_rows(
    spark, data_dir, tmp_path
):
    names = "transcripts", "parsed_sentences", "lexicon", "gazetteer", "known_facts"
    initial_df = build_knowledge_base(
        *(input_table(spark, data_dir, n) for n in names), str(tmp_path)
    )
    assert len({row.entity for row in rows_of(initial_df)}) == initial_df.count() > 20

    works = "PERSON O O ORGANIZATION", "nsubj root case nmod", [2, 0, 4, 2]
    texts = {"x_1": "Miriam works for Zenith", "y_1": "Miryam works for Zenith"}
    chat_date = datetime(2024, 1, 2, tzinfo=timezone.utc)
    chats = [
        ("a", None, None, None, "[User (Kim)]# Miriam works for Oldco", 1),
        ("a", chat_date, None, None, "[User (Kim)]# Miriam works for Zenith", 2),
    ]
    tables = [
        chats * 2,
        [make_sentence_row(doc_id, text, *works) for doc_id, text in texts.items()] * 2,
        [("works", "VBZ", "work")],
        [("Miriam", "PERSON"), ("Zenith", "ORGANIZATION"), ("Oldco", "ORGANIZATION")],
        [("works_for", "Nobody", "Zenith"), ("works_for", "MIRYAM", "Zenith")],
    ]
    inputs = (
        create_small_table(spark, rows, schemas.INPUT_TABLES[n])
        for n, rows in zip(names, tables)
    )
    # The only pattern matches one known fact and occurs in three chats.
    expected_prob = 1 - (1 - (1 + 2 * CUE_CONFIDENCE) / 3) ** (1 + np.log(3))
    assert_same_rows(
        build_knowledge_base(*inputs, str(tmp_path)),
        [
            (
                "miriam",
                "PERSON",
                2,
                3,
                3,
                chat_date,
                chat_date,
                "zenith",
                expected_prob,
            ),
            ("zenith", "ORGANIZATION", 1, 3, 3, chat_date, chat_date, None, None),
        ],
    )
    evidence = [
        ("works_for", "miriam", "zenith", doc_id, 1) for doc_id in ("a_1", *texts)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/evidence"), evidence)
    counts = {"spellings": 3, "mentions": 6, "facts": 1}
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in counts
    } == counts


def test_best_facts_match_held_out_known_facts(spark, large_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(knowledge, "scratch_folder", lambda *_: str(tmp_path))
    entities = rows_of(knowledge.build_knowledge_base(spark, large_dir))
    canonical = dict(
        row[:2] for row in rows_of(spark.read.parquet(f"{tmp_path}/spellings"))
    )
    complete_facts = filter(all, table(large_dir, "known_facts"))
    known_facts = [[field.lower() for field in row] for row in complete_facts]
    held_out = [
        fact for fact in known_facts if fact[1] < knowledge.FIRST_TRAINING_SUBJECT
    ]
    held_out = {(fact[0], *map(canonical.get, fact[1:], fact[1:])) for fact in held_out}
    held_out_keys = {fact[:2] for fact in held_out}
    predictions = [
        (MAIN_RELATIONS.get(row.entity_type), row.entity, row.best_object)
        for row in entities
    ]
    is_correct = [
        fact in held_out
        for fact in predictions
        if fact[2] and fact[:2] in held_out_keys
    ]
    assert len(is_correct) >= 200 and np.mean(is_correct) >= 0.65


def test_extract_statements_filters_sentences_before_shuffle(spark, data_dir):
    tables = (
        input_table(spark, data_dir, name) for name in ("parsed_sentences", "gazetteer")
    )
    lines = get_final_plan(extract_statements(*tables)).splitlines()
    scan_idx = next(
        i for i, line in enumerate(lines) if "FileScan" in line and "ner_tags" in line
    )
    shuffle_idx = max(i for i in range(scan_idx) if "- Exchange " in lines[i])
    assert any(
        "Filter" in line and "PERSON" in line for line in lines[shuffle_idx:scan_idx]
    )
