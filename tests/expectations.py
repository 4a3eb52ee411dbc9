"""Expected end-to-end job outputs, computed from the input tables in plain Python."""

import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests import brute_force
from tests.support import group_rows, table


def chat_table_summary(data_dir):
    annotator = brute_force.Annotator(data_dir)
    validated = brute_force.validate_transcripts(data_dir)
    validated += brute_force.validate_transcripts(data_dir, archived=True)
    expected = []
    for key, rows in group_rows(
        brute_force.loaded(validated), lambda row: row[0]
    ).items():
        *_, agents, chats = zip(*rows)
        n_turns = sum(len(brute_force.turns(chat)) for chat in chats)
        sentences = [row for chat in chats for row in annotator.annotate(key, chat)]
        totals = brute_force.count_sentence_totals(sentences)
        expected.append((key, len(rows), len({*agents} - {None}), n_turns, *totals))
    return expected


def sync_report(data_dir, previous_files, current_files):
    """Yield the expected sync report row for each file.

    ``previous_files`` and ``current_files`` map file names to bytes; ``current_files`` must match
    the contents of ``data_dir``.
    """
    annotator = brute_force.Annotator(data_dir)
    validated = brute_force.validate_transcripts(data_dir)
    by_file = group_rows(
        validated + brute_force.validate_transcripts(data_dir, True),
        lambda result: result[0],
    )
    for name in previous_files | current_files:
        outcome = (
            "changed"
            if previous_files.get(name) != current_files.get(name)
            else "unchanged"
        )
        outcome = (
            "added"
            if name not in previous_files
            else outcome if name in current_files else "removed"
        )
        rows = brute_force.loaded(by_file[name])
        sentences = [
            sentence for row in rows for sentence in annotator.annotate(row[0], row[-1])
        ]
        n_turns = sum(len(brute_force.turns(row[-1])) for row in rows)
        yield name, outcome, len(rows), n_turns, *brute_force.count_sentence_totals(
            sentences
        )[:2]


def current_chats(data_dir):
    def version_sort_key(row):
        fields = row.chat, row.chat_date, row.department, row.agent
        return (
            row.batch_no,
            len(row.chat or ""),
            *((x is not None, x or "") for x in fields),
        )

    versions = group_rows(table(data_dir, "transcripts"), lambda row: row.id)
    return [
        max(rows, key=version_sort_key)
        for key, rows in versions.items()
        if key is not None
    ]


def faq_coverage(data_dir):
    lemmatize = brute_force.Annotator(data_dir).content_lemmas
    qa_pairs = []
    for chat in current_chats(data_dir):
        for question_turn, answer_turn in pairwise(brute_force.turns(chat.chat)):
            question, answer = (
                re.sub("[\t\n\r]", " ", turn[2])
                for turn in (question_turn, answer_turn)
            )
            if (question_turn[0], answer_turn[0]) == ("User", "Agent") and answer:
                texts = [
                    text
                    for text, _ in brute_force.sentences(question)
                    if text[-1] == "?"
                ]
                qa_pairs += [
                    (frozenset(lemmatize(text)), chat.id, text, answer)
                    for text in texts
                ]
    faq_rows = table(data_dir, "faq_lines")
    lines = [(row.line_id, row.line_text.rstrip("\t").split("\t")) for row in faq_rows]
    faqs = [
        (line_id, set(lemmatize(fields[1])))
        for line_id, fields in lines
        if len(fields) == 3
    ]
    for terms, rows in group_rows(qa_pairs, lambda pair: pair[0]).items():
        _, ids, texts, answers = zip(*rows)
        question = min(set(texts), key=lambda text: (-texts.count(text), text))
        answer = min(
            answers, key=lambda text: (-len(terms & set(lemmatize(text))), text)
        )
        matching_faq_ids = [
            line_id for line_id, faq_terms in faqs if terms <= faq_terms
        ]
        if len(terms) >= 2:
            coverage = len(matching_faq_ids), min(matching_faq_ids, default=None)
            yield " ".join(sorted(terms)), len(rows), len(
                set(ids)
            ), question, answer, *coverage


def backlog_progress(data_dir):
    annotator = brute_force.Annotator(data_dir)
    expected = []
    for batch, chats in group_rows(
        table(data_dir, "transcripts"), lambda row: row.batch_no
    ).items():
        rows = [row for chat in chats for row in annotator.annotate(chat.id, chat.chat)]
        expected.append(
            (
                batch,
                len({row[0] for row in rows}),
                *brute_force.count_sentence_totals(rows),
            )
        )
    return expected


def merge_outcomes(data_dir):
    def group_by_document(rows):
        distinct_rows = {
            tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
        }
        return dict(
            group_rows(
                (row for row in distinct_rows if None not in row[:2]),
                lambda row: row[0],
            )
        )

    lines = table(data_dir, "sentence_lines")
    validated = [
        (line, brute_force.parse_sentence_line(line.line_text)) for line in lines
    ]
    existing = group_by_document(table(data_dir, "parsed_sentences"))
    incoming = group_by_document(brute_force.loaded(validated))
    outcomes = {(True, False): "kept", (False, True): "added", (True, True): "replaced"}
    expected = []
    for key, rows in (existing | incoming).items():
        n_tokens = sum(len(row[3] or ()) for row in rows)
        expected.append(
            (key, outcomes[key in existing, key in incoming], len(rows), n_tokens)
        )
    return expected


def plain_file_turns(data_dir):
    rows = brute_force.loaded(brute_force.validate_transcripts(data_dir))
    return [(row[0], *turn) for row in rows for turn in brute_force.turns(row[4])]


def agent_roster(data_dir):
    expected = []
    for agent, rows in group_rows(
        table(data_dir, "transcripts"), lambda row: row.agent
    ).items():
        dates = sorted(row.chat_date for row in rows if row.chat_date) or [None]
        expected.append(
            (agent, len(rows), min(row.batch_no for row in rows), dates[0], dates[-1])
        )
    return expected


def late_transcripts(data_dir):
    dated_rows = [row for row in table(data_dir, "transcripts") if row.chat_date]
    batches = group_rows(dated_rows, lambda row: row.batch_no)
    max_dates = {
        batch: max(row.chat_date for row in rows) for batch, rows in batches.items()
    }
    return [
        row
        for row in dated_rows
        if any(
            b < row.batch_no and max_dates[b] - row.chat_date > timedelta(7)
            for b in max_dates
        )
    ]


def department_hours(data_dir):
    late_rows = set(late_transcripts(data_dir))
    expected = []
    by_department_hour = group_rows(
        (row for row in table(data_dir, "transcripts") if row.chat_date),
        lambda row: (
            row.department,
            row.chat_date.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, rows in by_department_hour.items():
        turn_counts = [
            len(brute_force.turns(row.chat)) for row in rows if row not in late_rows
        ]
        expected.append(
            (*key, len(turn_counts), sum(turn_counts), len(rows) - len(turn_counts))
        )
    return expected


def _group_messages_by_conversation(data_dir):
    messages = {
        row for row in table(data_dir, "chat_messages") if row.trans_id is not None
    }
    return group_rows(messages, lambda row: row.trans_id)


def longest_conversations(data_dir):
    totals = [
        (
            key,
            len(rows),
            max((row.sent_at for row in rows if row.sent_at), default=None),
        )
        for key, rows in _group_messages_by_conversation(data_dir).items()
    ]
    return sorted(totals, key=lambda total: (-total[1], total[0]))[:10]


def message_sessions(data_dir):
    expected = []
    for key, rows in _group_messages_by_conversation(data_dir).items():
        sessions = []
        for row in sorted(
            (row for row in rows if row.sent_at), key=lambda row: row.sent_at
        ):
            if not sessions or row.sent_at - sessions[-1][-1].sent_at > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            n_agent_messages = sum(
                (row.agent_or_user or "").lower() == "agent" for row in session
            )
            expected.append(
                (
                    key,
                    session[0].sent_at,
                    session[-1].sent_at,
                    len(session),
                    n_agent_messages,
                )
            )
    return expected


def concept_scores(data_dir):
    model = brute_force.DenseConceptModel(data_dir, "faqs")
    expected = []
    texts = {row.msg_id: row.chat for row in table(data_dir, "chat_messages")}
    for msg_id, counts in zip(texts, model.counts(texts.values())):
        vector = counts * model.idf @ model.weights[:, :10]
        top_concepts = [
            (i, vector[i])
            for i in brute_force.top_n_indices(abs(vector), 1, 6)
            if counts.any()
        ]
        expected.append(
            (
                msg_id,
                int(counts.sum()),
                *(top_concepts[0] if top_concepts else (None, None)),
            )
        )
    return expected


def term_statistics(data_dir):
    _, word_lists = brute_force.load_note_words(data_dir)
    term_freq = Counter(word for words in word_lists for word in words)
    doc_freq = Counter(word for words in word_lists for word in set(words))
    term_idfs = zip(*brute_force.vocabulary(word_lists, None, 1))
    return [(term, term_freq[term], doc_freq[term], idf) for term, idf in term_idfs]
