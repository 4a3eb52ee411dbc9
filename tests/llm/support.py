"""Small test corpora and plain-Python helpers for computing expected results."""

import random
import re

import duckdb

from chatlens.sources.tables import create_small_table
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: null, empty and blank texts, unusual whitespace and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "no break spaces\x1cinside",
    "ÀÉÎ àéî İstanbul ß \x00 nul",
    "日本語のテキスト 🙂🙂 é",
    "x" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_prose(seed, n_words):
    """Generate deterministic sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu an el or ing est".split()
    words, at_sentence_boundary = [], True
    for _ in range(n_words):
        if rng.random() < 0.35:
            word = rng.choice("the of and to in a is it".split())
        else:
            word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.09
        words.append(word + "." * at_sentence_boundary)
    return " ".join(words)


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with three partitions; ``ids`` defaults to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, "en", f"src{(i or 0) % 3}", len(text or ""))
        for i, text in zip(ids, texts)
    ]
    return create_small_table(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def find_connected_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches DuckDB's result for ``sql`` on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        assert_same_rows(df.select(*result.columns), result.fetchall())
