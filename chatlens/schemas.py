"""Explicit schemas. No schema inference is used, so an empty input still has its columns."""

TRANSCRIPTS = (
    "id string, chat_date timestamp, department string, agent string, chat string"
)
DELIVERED_TRANSCRIPTS = f"{TRANSCRIPTS}, batch_no int"
AGENTS = "name string"
TURNS = "trans_id string, agent_or_user string, name string, chat string, turn_id int, reply_to int"
SENTENCES = (
    "doc_id string, sentence_index int, sentence_text string, tokens array<string>, "
    "lemmas array<string>, pos_tags array<string>, ner_tags array<string>, "
    "doc_offsets array<int>, dep_types array<string>, dep_tokens array<int>"
)
MESSAGES = (
    "msg_id bigint, trans_id string, sent_at timestamp, agent_or_user string, speaker string, "
    "chat string"
)
LINES = "line_id bigint, file_name string, line_text string"
QUARANTINE = "file_name string, reason string, line_text string"
LEXICON = "word string, tag string, lemma string"
GAZETTEER = "phrase string, tag string"

INPUT_TABLES = {
    "transcripts": DELIVERED_TRANSCRIPTS,
    "transcript_lines": "line_id bigint, file_name string, raw_line binary",
    "transcript_archives": "archive_name string, archive_bytes binary",
    "chat_messages": MESSAGES,
    "faq_lines": LINES,
    "adhoc_lines": LINES,
    "parsed_sentences": SENTENCES,
    "sentence_lines": LINES,
    "stopwords": "word string",
    "lexicon": LEXICON,
    "gazetteer": GAZETTEER,
    "known_facts": "relation string, subject string, object string",
    "pages": "page_id bigint, url string, html string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the DDL schemas above, in order."""
    return [field.split()[0] for field in schema.split(", ")]
