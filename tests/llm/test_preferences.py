"""Tests for preference pair formatting. All chat turns in this file are synthetic."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from chatlens.llm.preferences import (
    ChatTemplate,
    format_preferences,
    pair_conversations,
)
from chatlens.sources.tables import create_small_table
from tests.support import assert_same_rows, get_final_plan, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_TYPE = "array<struct<role string, text string>>"
PAIRS = f"pair int, chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}"
ASK = ("user", "Is it?")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_trained_text(completion, mask):
    flags = [run["trained"] for run in mask for _ in range(run["length"])]
    return "".join(
        char for char, trained in zip(completion, flags, strict=True) if trained
    )


def test_matches_brute_force_without_python_udf_or_shuffle(spark):
    rng = random.Random(0)
    turns = [
        ASK,
        YES,
        NO,
        ("system", ""),
        ("user", "Yes."),
        ("assistant", "é🙂\n" * 3_000),
    ]
    cases = []
    for pair_id in range(120):
        prefix, chosen, rejected = (
            rng.choices(turns, k=rng.randint(0, 3)) for _ in range(3)
        )
        cases.append((pair_id, prefix + chosen, prefix + rejected))
    cases.append((120, [ASK, YES] * 2_000, [ASK, YES] * 1_999 + [ASK, NO]))
    result = format_preferences(create_small_table(spark, cases, PAIRS))
    for row in rows_of(result):
        _, *conversations = cases[row.pair]
        prompt = commonprefix(conversations)
        assert (row.n_prompt_turns, row.prompt) == (len(prompt), render_turns(prompt))
        completions = row.chosen_completion, row.rejected_completion
        for conversation, completion, mask in zip(
            conversations, completions, (row.chosen_mask, row.rejected_mask)
        ):
            completion_turns = conversation[len(prompt) :]
            assert completion == render_turns(completion_turns)
            responses = (
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            )
            assert extract_trained_text(completion, mask) == "".join(responses)
    assert not any(
        operator in get_final_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_statuses_nulls_and_column_name_collisions(spark):
    cases = [
        ([ASK, YES], [ASK, None, NO], "ok", "[user:Is it?]", "[assistant:No.]"),
        ([ASK, YES], [ASK, None, NO], "ok", "[user:Is it?]", "[assistant:No.]"),
        ([(None, None), YES], [(None, ""), NO], "ok", "[unknown:]", "[assistant:No.]"),
        ([YES], [YES], "identical", "[assistant:Yes.]", ""),
        (None, [], "identical", "", ""),
        ([ASK, YES], [ASK], "no_response", "[user:Is it?]", ""),
        ([YES], [("assistant", "a]b")], "holds_markers", "", "[assistant:a]b]"),
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("prompt", "_one", "_shared", "role")
    }
    pairs = create_small_table(
        spark, [(None, *case[:2]) for case in cases], PAIRS
    ).withColumns(colliding_columns)
    result = format_preferences(pairs, ChatTemplate("[", ":", "]", ""))
    assert_same_rows(
        result.select("status", "prompt", "rejected_completion", "_shared"),
        [(*case[2:], "mine") for case in cases],
    )


def test_pair_conversations_collects_turns_in_order(spark):
    chosen = [(1, 1, *YES), (1, None, *NO), (1, 0, *ASK), (1, 0, *ASK), (1, 1, *NO)]
    rejected = [(1, 0, *ASK), (2, 0, None, None), (None, 0, *ASK)]
    pairs = pair_conversations(
        *(create_small_table(spark, rows, TURNS_SCHEMA) for rows in (chosen, rejected))
    )
    assert_same_rows(
        pairs.collect(), [(1, [ASK, NO, YES, NO], [ASK]), (2, None, [(None, None)])]
    )


def test_empty_table(spark):
    empty_df = create_small_table(spark, [], TURNS_SCHEMA)
    assert format_preferences(pair_conversations(empty_df, empty_df)).collect() == []
