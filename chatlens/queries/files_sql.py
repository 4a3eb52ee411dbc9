"""DuckDB SQL for the queries in :mod:`chatlens.queries.files`."""

from chatlens.queries.inputs_sql import MESSAGES, NOTES, TURNS_CTE


def _format_field_sql(value: str) -> str:
    escaped = rf"replace({value}::VARCHAR, '\', '\\')"
    for code_point, escape_letter in zip(range(8, 14), "btnvfr"):
        escaped = rf"replace({escaped}, chr({code_point}), '\{escape_letter}')"
    return rf"coalesce({escaped}, '\N')"


def _list(column: str) -> str:
    return rf"""('{{' || array_to_string(list_transform({column}::VARCHAR[], lambda item:
        CASE WHEN item IS NULL THEN 'NULL'
            WHEN lower(item) IN ('', 'null') OR regexp_matches(item, '[\t-\r ,{{}}"\\]')
                THEN '"' || replace(replace(item, '\', '\\'), '"', '\"') || '"'
            ELSE item END), ',') || '}}')"""


def _format_line_sql(*values: str) -> str:
    return (
        f"concat_ws(chr(9), {', '.join(map(_format_field_sql, values))}) AS line_text"
    )


_TAG = "'<[A-Za-z/!?][^<>]*>'"
_LISTS = (
    "tokens",
    "lemmas",
    "pos_tags",
    "ner_tags",
    "doc_offsets",
    "dep_types",
    "dep_tokens",
)

READ_FAQ_DOCUMENTS = """
SELECT line_id, fields[1] AS id, fields[2] AS question, fields[3] AS answer,
    fields[2] || ' >>> ' || fields[3] AS text
FROM (SELECT line_id, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields FROM faq_lines)
WHERE len(fields) = 3
"""

READ_ADHOC_DOCUMENTS = f"SELECT line_id, id, text FROM {NOTES}"

INDEX_DOCUMENTS = f"""
SELECT line_id, id, text, row_number() OVER (ORDER BY line_id) - 1 AS doc_index
FROM {NOTES} WHERE n_fields = 2
"""

ESCAPE_TEXT = rf"""
SELECT msg_id, regexp_replace(
    replace(replace(replace(replace(chat, chr(8), '\b'), chr(12), '\f'), chr(13), '\r'),
        chr(11), '\v'),
    '[.\[\]\\*^$()+?|@]', '\\\\\0', 'g'
) AS escaped
FROM {MESSAGES}
"""

STRIP_MARKUP = f"""
SELECT page_id, regexp_replace(html, {_TAG}, ' ', 'g') AS text,
    coalesce(len(regexp_extract_all(html, {_TAG})), 0)::INT AS n_tags
FROM pages
"""

EXPORT_TURNS = f"""
WITH {TURNS_CTE}
SELECT {_format_line_sql("trans_id", "agent_or_user", "name", "chat", "turn_id", "(turn_id - 1)")} FROM turns
"""

EXPORT_SENTENCES = f"""
SELECT {_format_line_sql("doc_id", "sentence_index", "sentence_text", *map(_list, _LISTS))}
FROM parsed_sentences
"""

APPEND_TSV = (
    "SELECT * REPLACE (chat_date AT TIME ZONE 'UTC' AS chat_date) FROM transcripts"
)
