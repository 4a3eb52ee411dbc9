"""Tests for the FAQ gap detection job and its set containment join. All chats are synthetic."""

import random

from chatlens import schemas
from chatlens.operators.containment import join_supersets
from chatlens.plans.faq_gaps import find_faq_gaps
from chatlens.queries import chats
from chatlens.sources.documents import faq_documents, read_lexicon, read_stop_words
from chatlens.sources.lines import read_lines
from chatlens.sources.tables import create_small_table
from tests import expectations
from tests.support import assert_same_rows


def test_containment_join_matches_brute_force(spark):
    rng, terms = random.Random(0), [*"abcdefghijkl"]
    query_terms = [*terms, "common", "absent"]
    queries = {
        tuple(sorted(rng.sample(query_terms, rng.randint(1, 4)))) for _ in range(200)
    }
    rows = [
        (row_id, ["common", *rng.sample(terms, rng.randint(0, 6))])
        for row_id in range(100)
    ]
    joined_df = join_supersets(
        create_small_table(spark, zip(queries), "terms array<string>"),
        create_small_table(spark, rows, "number int, terms array<string>"),
        "terms",
    )
    expected = [
        (query, row_id)
        for query in queries
        for row_id, row_terms in rows
        if set(query) <= set(row_terms)
    ]
    assert_same_rows(joined_df, expected)


def test_faq_coverage_matches_brute_force(spark, data_dir):
    assert_same_rows(
        chats.find_faq_gaps(spark, data_dir), expectations.faq_coverage(data_dir)
    )


def test_adding_drafted_faqs_closes_gaps_and_clears_stale_output(spark, tmp_path):
    chat_template = (
        "[User (Kim)]# are roofs insured? is hail insured? [Agent (Sam)]# {}"
    )
    replies = {"a_1": "Yes.", "a_2": "Any roof is insured."}
    rows = [
        (key, None, None, None, chat_template.format(reply), 1)
        for key, reply in replies.items()
    ]
    transcripts_df = create_small_table(spark, rows * 2, schemas.DELIVERED_TRANSCRIPTS)
    lookups = read_stop_words(spark, None), read_lexicon(spark, None)
    faqs = [(7, "is hail damage insured?"), (9, "is hail insured?")]

    def run_job():
        faqs_df = create_small_table(spark, faqs, "line_id bigint, question string")
        return find_faq_gaps(transcripts_df, faqs_df, *lookups, str(tmp_path))

    gap = "insured roof", "are roofs insured?", "Any roof is insured."
    covered = "hail insured", 2, 2, "is hail insured?", "Any roof is insured.", 2, 7
    assert_same_rows(run_job(), [covered, (gap[0], 2, 2, *gap[1:], 0, None)])
    drafts_df = faq_documents(read_lines(spark, f"{tmp_path}/gaps"))
    assert_same_rows(drafts_df.select("id", "question", "answer"), [gap])
    faqs.append((11, gap[1]))
    assert (
        run_job().filter("n_faqs = 0").isEmpty()
        and read_lines(spark, f"{tmp_path}/gaps").isEmpty()
    )
