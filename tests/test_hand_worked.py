"""Tests for reports against hand-calculated results on a small dataset.

All chats, sentences and names are synthetic.
"""

from datetime import date, datetime, timezone
from math import log

import pyarrow.parquet as pq
import pytest

from chatlens import schemas
from chatlens.cli import available_queries
from chatlens.sources.tables import create_small_table
from tests.awkward_rows import make_sentence_row
from tests.support import assert_same_rows

ROUTINE_CHAT = "[User (Kim)]# Roof claim? [Agent (Sam)]# Thank  YOU"
TRANSFERRED_CHAT = (
    '[Agent (Sam)]# <p align="center">Chat Origin: Web </p> [Agent ( Lee )]# card [Agent ()]# card '
    "[Agent (Sam)]# thank you"
)
AFFIRMATIVE_ANNOTATIONS = "PERSON O O O", "nsubj root compound dobj", [2, 0, 4, 2]
NEGATED_ANNOTATIONS = "PERSON O O LOCATION", "nsubj neg root dobj", [3, 3, 0, 3]


def january_timestamp(day):
    return datetime(2024, 1, day, 23, 30, tzinfo=timezone.utc)


# 2024-01-01 is a Monday. Of the 22 tokens with at least four letters, Home has five each of
# roof, claim and thank. Cards has align, center, origin, thank and claim once each, and card twice.
TABLES = {
    "transcripts": [
        *(
            (f"h{i}", january_timestamp(8), "Home", "Sam", ROUTINE_CHAT, 1)
            for i in range(5)
        ),
        ("c1", january_timestamp(2), "Cards", "Lee", TRANSFERRED_CHAT, 1),
        ("c2", january_timestamp(7), "Cards", "Lee", "[User (Al)]# claim", 1),
        ("c3", january_timestamp(9), "Cards", None, None, 1),
    ],
    "parsed_sentences": [
        *[make_sentence_row("h0_1", "Ann sells car cover", *AFFIRMATIVE_ANNOTATIONS)]
        * 2,
        make_sentence_row(
            "h0_2",
            "Ann sells car cover",
            *AFFIRMATIVE_ANNOTATIONS,
            pos_tags=["NN", "VBZ", "NN", "VB"],
        ),
        make_sentence_row("zz_1", "Bob never sells Rome", *NEGATED_ANNOTATIONS),
    ],
    "stopwords": [("Chat",)],
    "lexicon": [
        *(
            (word, "NN", word)
            for word in "p align center chat origin web you claim card".split()
        ),
        *((word, "NN", word) for word in "ann bob car cover rome".split()),
        ("sells", "VBZ", "sell"),
        ("never", "RB", "never"),
    ],
}
AFFIRMATIVE_EDGES = [
    (1, "Ann", "nsubj", 2, "sells"),
    (2, "sells", "root", 0, None),
    (3, "car", "compound", 4, "cover"),
    (4, "cover", "dobj", 2, "sells"),
]
EXPECTED = {
    "agent_workload": [
        ("Sam", 5, 5, 1, 10, 2.0, 0),
        ("Lee", 2, 2, 1, 5, 2.5, 1),
        (None, 1, 1, 1, 0, 0.0, 0),
    ],
    "agent_handoffs": [("Sam", "Lee", 1, 1), ("Lee", "Sam", 1, 1)],
    "canned_replies": [("thank you", 6, 6, 1)],
    "chat_origins": [("web", 1, 4.0, 1), (None, 7, 11 / 7, 1)],
    "department_daily_volume": [
        ("Home", date(2024, 1, 8), 5, 10, 1, 5),
        ("Cards", date(2024, 1, 2), 1, 4, 1, 1),
        ("Cards", date(2024, 1, 7), 1, 1, 1, 2),
        ("Cards", date(2024, 1, 9), 1, 0, 0, 2),
    ],
    "question_answer_pairs": [
        (f"h{i}_1", "Roof claim?", "Thank  YOU") for i in range(5)
    ],
    "chat_keywords": [
        *(
            (f"h{i}", rank, word, 1, log(9 / (n_chats + 1)))
            for i in range(5)
            for rank, word, n_chats in (
                (1, "roof", 5),
                (2, "claim", 6),
                (3, "thank", 6),
            )
        ),
        ("c1", 1, "card", 2, 2 * log(9 / 2)),
        ("c1", 2, "align", 1, log(9 / 2)),
        ("c1", 3, "center", 1, log(9 / 2)),
        ("c1", 4, "origin", 1, log(9 / 2)),
        ("c1", 5, "thank", 1, log(9 / 7)),
        ("c2", 1, "claim", 1, log(9 / 7)),
    ],
    "stopword_candidates": [
        ("roof", 5, 5 / 7, 0, 5),
        ("claim", 6, 6 / 7, 0, 6),
        ("thank", 6, 6 / 7, 6, 0),
        ("card", 1, 1 / 7, 2, 0),
        *((word, 1, 1 / 7, 1, 0) for word in ("align", "center", "origin")),
    ],
    "department_distinctive_terms": [
        ("Home", 1, "roof", 5, log(22 / 15) / 3),
        ("Home", 2, "claim", 5, log(22 / 18) / 3),
        ("Home", 3, "thank", 5, log(22 / 18) / 3),
        ("Cards", 1, "card", 2, log(22 / 7) * 2 / 7),
        ("Cards", 2, "align", 1, log(22 / 7) / 7),
        ("Cards", 3, "center", 1, log(22 / 7) / 7),
        ("Cards", 4, "origin", 1, log(22 / 7) / 7),
        ("Cards", 5, "claim", 1, log(22 / 42) / 7),
        ("Cards", 6, "thank", 1, log(22 / 42) / 7),
    ],
    "weekly_rising_terms": [
        (date(2024, 1, 8), 1, "roof", 5, 0, 6.0),
        (date(2024, 1, 8), 2, "claim", 5, 1, 3.0),
        (date(2024, 1, 8), 3, "thank", 5, 1, 3.0),
    ],
    "collocations": [("roof", "claim", 5, 1.0)],
    "learn_lexicon": [
        ("ann", 2, "NN", 1.0, "Ann"),
        ("sells", 3, "VBZ", 1.0, "sell"),
        ("car", 2, "NN", 1.0, "car"),
        ("cover", 2, "NN", 0.5, "cover"),
        *((word.lower(), 1, "NN", 1.0, word) for word in ("Bob", "never", "Rome")),
    ],
    "lexicon_gaps": [("roof", 5, 5, 5), ("thank", 6, 5, 6)],
    "tagger_agreement": [
        ("NN", "NN", 7, 7 / 8),
        ("NN", "RB", 1, 1 / 8),
        ("VB", "NN", 1, 1.0),
        ("VBZ", "VBZ", 3, 1.0),
    ],
    "important_entities": [
        ("Home", 1, "ann", 1, 2),
        (None, 1, "bob", 1, 1),
        (None, 2, "rome", 1, 1),
    ],
    "dependency_edges": [
        *(
            (doc_id, 1, *edge)
            for doc_id in ("h0_1", "h0_1", "h0_2")
            for edge in AFFIRMATIVE_EDGES
        ),
        ("zz_1", 1, 1, "Bob", "nsubj", 3, "sells"),
        ("zz_1", 1, 2, "never", "neg", 3, "sells"),
        ("zz_1", 1, 3, "sells", "root", 0, None),
        ("zz_1", 1, 4, "Rome", "dobj", 3, "sells"),
    ],
    "subject_verb_object_facts": [
        ("ann", "sell", "car cover", False, 2, 2),
        ("bob", "sell", "rome", True, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("few_rows")
    for name, rows in TABLES.items():
        table = create_small_table(spark, rows, schemas.INPUT_TABLES[name]).toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, few_rows, name):
    assert_same_rows(available_queries()[name](spark, few_rows), EXPECTED[name])
