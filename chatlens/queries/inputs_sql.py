"""DuckDB SQL fragments shared by several queries, mostly common table expressions (CTEs)."""

SPACE = r"\t-\r\x{85}\p{Z}"
TOKEN = rf"(?:\p{{Nd}}(?:[.,]\p{{Nd}})*|[\p{{L}}\p{{M}}])+|[^{SPACE}]"

# A Unicode noncharacter (U+FDD0), inserted into text as a delimiter to split on.
SPLIT_MARKER = "chr(64976)"

CURRENT_TRANSCRIPTS = """(
    SELECT * FROM transcripts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY batch_no DESC, length(chat) DESC NULLS LAST, chat DESC NULLS LAST,
            chat_date DESC NULLS LAST, department DESC NULLS LAST, agent DESC NULLS LAST
    ) = 1
)"""

MESSAGES = "(SELECT DISTINCT * FROM chat_messages)"

NOTES = """(
    SELECT line_id, fields[1] AS id, fields[2] AS text, len(fields) AS n_fields
    FROM (SELECT line_id, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields FROM adhoc_lines)
    WHERE fields[1] <> '' AND fields[2] <> ''
)"""


def turns_cte(transcripts: str) -> str:
    """Build the CTEs ``chats`` (transcript rows numbered by ``chat_no``) and their ``turns``."""
    return rf"""
chats AS MATERIALIZED (
    SELECT row_number() OVER () AS chat_no, *,
        date_trunc('week', chat_date AT TIME ZONE 'UTC')::DATE AS week_start
    FROM {transcripts}
),
pieces AS (
    SELECT chat_no, generate_subscripts(parts, 1) AS place,
        regexp_extract(
            unnest(parts), '(?s)^\[(Agent|User) *\((.*?)\) *\]#([^\[]*)', ['party', 'name', 'text']
        ) AS piece
    FROM (
        SELECT chat_no, string_split(
            regexp_replace(chat, '\[(Agent|User) *\(', {SPLIT_MARKER} || '\0', 'g'), {SPLIT_MARKER}
        ) AS parts
        FROM chats
    )
),
turns AS (
    SELECT chat_no, id AS trans_id, department, week_start, piece.party AS agent_or_user,
        ltrim(piece.name, ' ') AS name, trim(piece.text, ' ') AS chat,
        (row_number() OVER (PARTITION BY chat_no ORDER BY place))::INT AS turn_id
    FROM pieces JOIN chats USING (chat_no)
    WHERE piece.party <> ''
)"""


def words_cte(source: str, text_col: str) -> str:
    """Build the ``words`` CTE, with one row per content ``word`` in ``text_col``.

    Each row has the word's position in ``place`` and keeps the other columns of ``source``.
    """
    return rf"""
words AS (
    SELECT * FROM (
        SELECT * EXCLUDE (runs), unnest(runs) AS word, generate_subscripts(runs, 1) AS place
        FROM (
            SELECT * EXCLUDE ({text_col}), regexp_extract_all(lower({text_col}), '\p{{L}}+') AS runs
            FROM {source}
        )
    )
    WHERE length(word) >= 4 AND word NOT IN (SELECT lower(word) FROM stopwords)
)"""


def tagged_tokens_sql(tokens: str) -> str:
    """Build a subquery that adds ``pos_tag`` and ``lemma`` to rows with a ``token`` column."""
    return rf"""(
    SELECT given.*,
        CASE WHEN known.tag IS NOT NULL THEN known.tag
            WHEN regexp_matches(token, '^\p{{Nd}}') THEN 'CD'
            WHEN NOT regexp_matches(token, '^\p{{L}}') THEN 'SYM'
            WHEN regexp_matches(token, '^\p{{Lu}}') THEN 'NNP'
            WHEN token LIKE '%ing' THEN 'VBG'
            WHEN token LIKE '%ed' THEN 'VBD'
            WHEN token LIKE '%ly' THEN 'RB'
            WHEN token LIKE '%s' THEN 'NNS'
            ELSE 'NN' END AS pos_tag,
        CASE WHEN known.lemma IS NOT NULL THEN known.lemma
            WHEN regexp_matches(token, '^\p{{Lu}}') THEN token
            ELSE regexp_replace(lower(token), '^(..+[^s])s$', '\1') END AS lemma
    FROM {tokens} AS given
    LEFT JOIN (SELECT word, min(tag) AS tag, min(lemma) AS lemma FROM lexicon GROUP BY word) known
        ON known.word = lower(token)
)"""


TURNS_CTE = turns_cte("transcripts")

_RAGGED_TAGS, _RAGGED_PARSE = (
    " OR ".join(
        f"len({column}) IS DISTINCT FROM len(tokens) OR list_count({column}) <> len(tokens)"
        for column in columns
    )
    for columns in (
        ("tokens", "lemmas", "pos_tags", "ner_tags", "doc_offsets"),
        ("dep_types", "dep_tokens"),
    )
)

# Requires WITH RECURSIVE.
VERDICTS_CTE = f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM parsed_sentences),
entries AS (
    SELECT row_no, sentence_text, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token,
        unnest(doc_offsets)::BIGINT - doc_offsets[1] AS shift, unnest(dep_tokens) AS head
    FROM numbered
),
rooted AS (
    SELECT row_no, place FROM entries WHERE head = 0
    UNION
    SELECT e.row_no, e.place FROM entries e JOIN rooted r ON e.row_no = r.row_no AND head = r.place
),
verdicts AS (
    SELECT * EXCLUDE (row_no),
        CASE WHEN doc_id IS NULL OR sentence_index IS NULL THEN 'no_key'
            WHEN sentence_text IS NULL OR coalesce(len(tokens), 0) = 0 THEN 'no_tokens'
            WHEN {_RAGGED_TAGS} THEN 'ragged'
            WHEN (dep_types IS NOT NULL OR dep_tokens IS NOT NULL) AND ({_RAGGED_PARSE})
                THEN 'ragged'
            WHEN row_no IN (
                SELECT row_no FROM entries
                WHERE shift NOT BETWEEN 0 AND length(sentence_text)
                    OR sentence_text[shift + 1 : shift + length(token)] <> token
            ) THEN 'bad_offsets'
            WHEN dep_tokens IS NULL THEN 'unparsed'
            WHEN len(list_filter(dep_tokens, lambda head: head = 0)) <> 1
                OR row_no IN (SELECT row_no FROM entries ANTI JOIN rooted USING (row_no, place))
                THEN 'bad_tree'
            ELSE 'ok' END AS verdict
    FROM numbered
)"""
