"""Test learned sentence boundaries and the full trained annotator. All chats are synthetic."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.tokens import token_offsets, build_token_pattern, tokens
from chatlens.plans.chat_tables import ChatTables
from chatlens.queries import inputs
from chatlens.sources.tables import create_small_table
from tests import brute_force
from tests.support import group_rows, table


def load_annotated_documents(data_dir):
    """Map each document ID to (start offset in the joined text, sentence) pairs.

    Deduplicate identical rows and drop malformed rows and conflicting rows that share a key.
    """
    parsed_rows = table(data_dir, "parsed_sentences")
    valid_rows = {
        repr(row): row for row in parsed_rows if brute_force.is_well_formed(row)
    }
    key_counts = Counter(row[:2] for row in valid_rows.values())
    unique_rows = sorted(row for row in valid_rows.values() if key_counts[row[:2]] == 1)
    return {
        doc_id: list(
            zip(
                accumulate((len(row.sentence_text) + 1 for row in rows), initial=0),
                rows,
            )
        )
        for doc_id, rows in group_rows(unique_rows, lambda row: row.doc_id).items()
    }


def remove_whitespace(text):
    return "".join(
        character for character in text if not brute_force.is_space(character)
    )


def generate_turns(seed, n_turns):
    """Generate turns as lists of sentences, using abbreviations not in any predefined list."""
    rng = random.Random(seed)

    def generate_name():
        return "".join(
            rng.choices(["ba", "ko", "li", "mu", "ne", "ra", "tu"], k=3)
        ).title()

    def generate_sentence():
        noun = rng.choice(["claim", "car", "roof", "policy", "form"])
        candidates = [
            f"Please ask Prof. {generate_name()} about the {noun}.",
            f"The {noun} costs approx. {rng.randrange(900)} dollars.",
            f"We cover a {noun}, e.g. yours.",
            f"Is the {noun} in St. {generate_name()}?",
            f"{generate_name()} has the {noun}.",
            "Thanks for calling us.",
        ]
        return rng.choice(candidates)

    return [
        [generate_sentence() for _ in range(rng.randint(1, 3))] for _ in range(n_turns)
    ]


def make_turns_df(spark, texts):
    rows = [
        ("a", "User", "Kim", text, turn_index, 0)
        for turn_index, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, schemas.TURNS)


def test_token_pattern_preserves_listed_tokens_and_splits_clitics(spark):
    text = "Dr. Dre won't do's 'so Dr.X"
    column = F.lit(text)
    pattern = build_token_pattern(["Dr.", "n't", "'s"], ["n't", "'s"])
    tokens_df = spark.range(1).select(
        tokens(column, pattern), token_offsets(column, 0, pattern)
    )
    words, offsets = tokens_df.first()
    assert words == ["Dr.", "Dre", "wo", "n't", "do", "'s", "'", "so", "Dr.", "X"]
    assert all(map(text.startswith, words, offsets))


def get_tokens_with_offsets(row, start_offset):
    offsets = [start_offset + offset - row.doc_offsets[0] for offset in row.doc_offsets]
    head_offsets = [offsets[head - 1] if head else None for head in row.dep_tokens]
    fields = (
        offsets,
        row.tokens,
        row.lemmas,
        row.pos_tags,
        row.ner_tags,
        head_offsets,
        row.dep_types,
    )
    return [(row.doc_id, *token) for token in zip(*fields)]
