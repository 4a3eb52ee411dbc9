"""Test column expressions against explicit cases and a Python reference on random text.

All chats and malformed bytes in these tests are synthetic.
"""

from datetime import date

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions import arrays, dates, text, tokens
from chatlens.operators.turns import split_turns
from chatlens.sources.lines import accepted_rows, format_lines, validate_lines
from tests import brute_force
from tests.awkward_rows import COMBINING_ACUTE, BOLD_A, BOLD_ONE, NBSP, instant
from tests.support import assert_same_rows, rows_of

# Each Hypothesis example runs one Spark job over a batch of values.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=16).map("".join)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=80, max_size=80)


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


PROSE_STRATEGY = text_strategy(
    *"aZ1.,!? \n$'🙂", "Mr", "Mrs", "Dr.", ". ", NBSP, COMBINING_ACUTE, BOLD_A, BOLD_ONE
)


@batch_settings
@given(batch_strategy(PROSE_STRATEGY))
def test_tokens_and_offsets_match_reference(spark, values):
    def token_spans(column):
        return F.arrays_zip(tokens.tokens(column), tokens.token_offsets(column))

    assert evaluate_expression(spark, token_spans, values) == [
        brute_force.tokens(value) for value in values
    ]


@batch_settings
@given(batch_strategy(PROSE_STRATEGY))
def test_sentence_spans_match_reference(spark, values):
    actual = evaluate_expression(spark, tokens.sentence_spans, values)
    assert actual == [brute_force.sentences(value) for value in values]


@batch_settings
@given(
    batch_strategy(
        text_strategy("[Agent", "[User", "[User (", "[agent(", ")]#", *" ()[]#a\n")
    )
)
def test_split_turns_matches_reference_on_random_markers(spark, chats):
    transcripts_df = spark.createDataFrame(
        pa.table({"id": range(len(chats)), "chat": chats})
    )
    expected = [
        (i, *turn) for i, chat in enumerate(chats) for turn in brute_force.turns(chat)
    ]
    assert_same_rows(split_turns(transcripts_df), expected)


EDGE_BYTE_STRATEGY = st.sampled_from(
    b"a\x80\x8f\x90\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4"
)


@batch_settings
@given(batch_strategy(st.lists(EDGE_BYTE_STRATEGY, max_size=16).map(bytes)))
def test_clean_utf8_drops_malformed_bytes(spark, values):
    assert evaluate_expression(spark, text.clean_utf8, values) == [
        x.decode(errors="ignore") for x in values
    ]


FIELD_STRATEGY = st.none() | text_strategy(*'\\\t\n\r\b\f\v{},"Nn é', "NULL", "\\N")
INT_LIST_STRATEGY = st.lists(st.none() | st.integers(-(2**31), 2**31 - 1), max_size=3)


@batch_settings
@given(
    batch_strategy(
        st.tuples(
            FIELD_STRATEGY,
            st.none() | st.lists(FIELD_STRATEGY, max_size=3),
            st.none() | INT_LIST_STRATEGY,
        )
    )
)
def test_format_and_parse_lines_round_trip(spark, rows):
    schema = "note string, words array<string>, numbers array<int>"
    df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["note", "words", "numbers"]), schema
    )
    assert_same_rows(accepted_rows(validate_lines(format_lines(df), schema)), rows)


def test_turn_ends_at_any_bracket_unless_keep_brackets_is_set(spark):
    chat = "[User (Kim)]# see [1] now [Agent (Sam)]# ok"
    chats_df = spark.createDataFrame([("a", chat)], ["id", "chat"])
    assert [turn.chat for turn in split_turns(chats_df).collect()] == ["see", "ok"]
    with_brackets_df = split_turns(chats_df, keep_brackets=True)
    assert [turn.chat for turn in with_brackets_df.collect()] == ["see [1] now", "ok"]


def test_long_texts_are_not_truncated(spark):
    n = 200_000
    long_text = "1." * n + "1 " + "word, " * n + "end"
    offsets, spans = evaluate_expression(
        spark,
        lambda x: F.struct(tokens.token_offsets(x), tokens.sentence_spans(x)),
        [long_text],
    )[0]
    assert (len(offsets), offsets[-1]) == (2 * n + 2, len(long_text) - 3)
    assert spans == [(long_text, 0)]
    chats_df = spark.createDataFrame(
        [("a", f"[User ({'[x) ' * n})]# {long_text}")], ["id", "chat"]
    )
    assert split_turns(chats_df).first().chat == long_text


def test_escape_text_re_escapes_inserted_backslashes(spark):
    escaped = evaluate_expression(spark, text.escape_text, ["a.b\r\t", "", None])
    assert escaped == [r"a\\.b\\\r" + "\t", "", None]


def test_words_require_four_letters_and_split_on_non_letters(spark):
    actual = evaluate_expression(
        spark, text.words, ["The COMPANY's café: claim2025form"]
    )
    assert actual == [["company", "café", "claim", "form"]]


def test_array_runs_and_adjacent_pairs(spark):
    values = [["a", "a", "b", "a"], ["a"], [], None]
    assert evaluate_expression(spark, arrays.runs, values) == [
        [("a", 1, 2), ("b", 3, 1), ("a", 4, 1)],
        [("a", 1, 1)],
        [],
        None,
    ]
    pairs = evaluate_expression(spark, arrays.neighbours, values)
    assert pairs == [[("a", "a"), ("a", "b"), ("b", "a")], [], [], None]


def test_calendar_buckets_ignore_session_time_zone(spark):
    timestamps = [
        "2024-01-07 23:59:59.999999",
        "2024-01-08 00:00:00",
        "1969-12-31 23:10:00",
    ]
    df = spark.createDataFrame(pa.table({"at": list(map(instant, timestamps))}))
    ts = F.col("at")
    buckets = (
        dates.utc_day(ts),
        dates.utc_week(ts),
        dates.time_bucket_start(ts, dates.MICROS_PER_HOUR),
    )
    assert rows_of(df.select(*buckets)) == [
        (date(2024, 1, 7), date(2024, 1, 1), instant("2024-01-07 23:00:00")),
        (date(2024, 1, 8), date(2024, 1, 8), instant("2024-01-08 00:00:00")),
        (date(1969, 12, 31), date(1969, 12, 29), instant("1969-12-31 23:00:00")),
    ]
