"""Tests for annotation using rules and lookup tables. All chat text in this file is synthetic."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.text import WHITE_SPACE, WHITE_SPACE_CHARACTERS
from chatlens.functions.tokens import TOKEN_PATTERN
from chatlens.operators import joins, terms, validation
from chatlens.operators.annotation import annotate_sentences
from chatlens.operators.stop_list import StopList
from chatlens.operators.table_function import apply_table_function
from chatlens.queries import annotation
from chatlens.sources.documents import read_gazetteer, read_lexicon
from tests import awkward_rows, brute_force
from tests.support import assert_same_rows, get_final_plan, group_rows, table


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_sentence_annotations_match_brute_force(
    spark, data_dir, settings, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    annotator = brute_force.Annotator(data_dir)
    chats = table(data_dir, "transcripts")
    expected = [row for chat in chats for row in annotator.annotate(chat.id, chat.chat)]
    assert_same_rows(annotation.annotate_sentences(spark, data_dir), expected)


def test_annotation_works_without_lookup_tables(spark):
    turns = spark.createDataFrame(
        [("a_1", " Hi Sam. Pay $5 fees!", 7)], ["doc_id", "chat", "week"]
    )
    sentences = annotate_sentences(
        turns, read_lexicon(spark, None), read_gazetteer(spark, None)
    )
    assert sentences.filter("sentence_index = 2").first().asDict() == {
        "doc_id": "a_1",
        "sentence_index": 2,
        "sentence_text": "Pay $5 fees!",
        "tokens": ["Pay", "$", "5", "fees", "!"],
        "lemmas": ["Pay", "$", "5", "fee", "!"],
        "pos_tags": ["NNP", "SYM", "CD", "NNS", "SYM"],
        "ner_tags": ["O", "MONEY", "MONEY", "O", "O"],
        "doc_offsets": [9, 13, 14, 16, 20],
        "dep_types": None,
        "dep_tokens": None,
        "week": 7,
    }


def test_learned_gazetteer_keeps_phrases_whose_top_tag_is_a_named_entity(
    spark, data_dir
):
    tag_counts = Counter()
    for row in {repr(row): row for row in table(data_dir, "parsed_sentences")}.values():
        words, tags = row.tokens or [], row.ner_tags or []
        if len(words) == len(tags) and None not in words + tags:
            for tag, span in groupby(zip(tags, words), lambda pair: pair[0]):
                span = [word.lower() for _, word in span]
                tag_counts.update(
                    (phrase, tag)
                    for phrase in (span if tag == "O" else [" ".join(span)])
                )
    phrase_groups = group_rows(tag_counts, lambda pair: pair[0]).values()
    top_pairs = [
        min(pairs, key=lambda pair: (-tag_counts[pair], pair))
        for pairs in phrase_groups
    ]
    expected = [
        (*pair, tag_counts[pair])
        for pair in top_pairs
        if pair[1] in brute_force.NAMED_ENTITY_TAGS
    ]
    assert_same_rows(annotation.learn_gazetteer(spark, data_dir), expected)


def test_validation_rejects_only_invalid_sentences(spark):
    sentences = spark.createDataFrame(awkward_rows.SENTENCES, schemas.SENTENCES)
    rejection_counts = Counter(
        row.verdict for row in validation.filter_invalid_sentences(sentences).collect()
    )
    assert rejection_counts == {
        "no_key": 2,
        "no_tokens": 3,
        "ragged": 4,
        "bad_offsets": 2,
        "bad_tree": 3,
    }


@pytest.mark.parametrize("max_inline", [10, 0], ids=["inline", "joined"])
def test_inline_and_joined_stop_lists_give_same_results(spark, max_inline):
    stop_list = StopList(
        spark.createDataFrame([("a",), ("a",), (None,)], ["word"]), max_inline
    )
    term_rows = [
        (["b", "a", "b", "A"],),
        (["b", "a", "b", "A"],),
        (["a"],),
        (["c"],),
        ([],),
        (None,),
    ]
    filtered_df = stop_list.drop_from_lists(
        spark.createDataFrame(term_rows, "terms array<string>"), "terms"
    )
    assert_same_rows(
        filtered_df, [(["b", "b", "A"],)] * 2 + [([],), (["c"],), ([],), (None,)]
    )
    words = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], ["key", "word"])
    assert_same_rows(stop_list.drop_rows(words, "word"), [(2, "b")])
    assert_same_rows(
        stop_list.blank_out(words, "word"), [(1, None), (2, "b"), (3, None)]
    )


def test_lemma_filter_is_case_sensitive_by_default(spark):
    words = ["the", "Company", "company", "go", "b2b", "fee"]
    lemmas = spark.createDataFrame([(words,)], ["lemmas"])
    stop_words = spark.createDataFrame([("the",), ("company",)], ["word"])
    assert terms.filter_lemmas(lemmas, stop_words).first().terms == ["company", "fee"]
    assert terms.filter_lemmas(
        lemmas, stop_words, case_sensitive=False
    ).first().terms == ["fee"]


def test_extractor_is_set_up_once_per_task(spark):
    def count_calls(calls, row_id):
        calls.append(row_id)
        return [(row_id, [len(calls)])] * row_id

    result = apply_table_function(
        spark.range(4, numPartitions=2),
        count_calls,
        ["id"],
        "n int, nth array<int>",
        setup=list,
    )
    assert_same_rows(result, [(1, [2])] + [(2, [1])] * 2 + [(3, [2])] * 3)


@pytest.mark.parametrize(
    "row", [(1.5, "a"), (True, "a"), (1, 2), (1,), None, (2**40, "a")]
)
def test_extractor_schema_mismatch_fails_the_job(spark, row):
    source_df = spark.range(1, numPartitions=1)
    with pytest.raises(PythonException):
        apply_table_function(
            source_df, lambda _: [row], ["id"], "n int, name string"
        ).collect()


def test_offsets_use_single_regex_pass_and_handle_all_whitespace(spark):
    bmp_chars = F.lit("".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])))
    (spaces,) = (
        spark.range(1)
        .select(F.regexp_extract_all(bmp_chars, F.lit(WHITE_SPACE), 0))
        .first()
    )
    assert "".join(spaces) == WHITE_SPACE_CHARACTERS

    chat = "".join(
        f"{space}Mr. Lée{space}paid 😀\x1c$1,200.50!{space}" for space in spaces
    )
    turns = spark.range(3).select(F.col("id").cast("string").alias("doc_id"))
    turns = turns.withColumn("chat", F.concat(F.lit(chat), "doc_id")).coalesce(1)
    sentences = annotate_sentences(
        turns, read_lexicon(spark, None), read_gazetteer(spark, None)
    )
    assert get_final_plan(sentences).count(TOKEN_PATTERN) == 1
    rows = sentences.collect()
    assert len(rows) == 3 * (len(spaces) + 1)
    for row in rows:
        for token, offset in zip(row.tokens, row.doc_offsets, strict=True):
            assert (chat + row.doc_id).startswith(token, offset)
