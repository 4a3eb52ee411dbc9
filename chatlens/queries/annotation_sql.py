"""DuckDB SQL for the queries in :mod:`chatlens.queries.annotation`."""

from chatlens.queries.inputs_sql import (
    SPLIT_MARKER,
    MESSAGES,
    SPACE,
    TOKEN,
    TURNS_CTE,
    VERDICTS_CTE,
    tagged_tokens_sql,
)


def _pieces_cte(parts_expr: str) -> str:
    """Build the ``pieces`` CTE, with one row per message substring and its ``piece_offset``.

    Offsets are cumulative lengths, so ``parts_expr`` must return a list of contiguous
    substrings that starts at the beginning of the message.
    """
    return f"""
pieces AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY msg_id ORDER BY place) - length(piece)
        AS piece_offset
    FROM (
        SELECT msg_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT msg_id, {parts_expr} AS parts FROM {MESSAGES})
    )
)"""


_INDENT = f"length(regexp_extract(piece, '^[{SPACE}]*'))"
_TRIMMED = f"regexp_replace(piece, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"
_NUMBER = "(row_number() OVER (PARTITION BY msg_id ORDER BY place))::INT"

_TOKENS = f"""
{_pieces_cte(f"regexp_extract_all(chat, '[{SPACE}]*(?:{TOKEN})')")},
tokens AS (
    SELECT msg_id, place::INT AS token_index, {_TRIMMED} AS token,
        (piece_offset + {_INDENT})::INT AS char_offset
    FROM pieces
)"""

TOKENIZE_MESSAGES = f"WITH {_TOKENS} SELECT * FROM tokens"

# Insert a marker at each candidate sentence boundary, then remove those after a title (e.g. "Dr.").
_SENTENCE_PARTS = rf"""string_split(regexp_replace(
    regexp_replace(chat, '([.!?])([{SPACE}])', '\1' || {SPLIT_MARKER} || '\2', 'g'),
    '((?:^|[^\p{{L}}\p{{M}}\p{{Nd}}])(?:Mr|Mrs|Ms|Dr)\.)' || {SPLIT_MARKER}, '\1', 'g'
), {SPLIT_MARKER})"""

SPLIT_SENTENCES = f"""
WITH {_pieces_cte(_SENTENCE_PARTS)}
SELECT msg_id, {_NUMBER} AS sentence_index, {_TRIMMED} AS sentence_text,
    (piece_offset + {_INDENT})::INT AS char_offset
FROM pieces WHERE {_TRIMMED} <> ''
"""

TAG_PARTS_OF_SPEECH = f"""
WITH {_TOKENS} SELECT msg_id, token_index, token, pos_tag FROM {tagged_tokens_sql("tokens")}
"""

LEMMATIZE_TOKENS = f"""
WITH {_TOKENS} SELECT msg_id, token_index, token, lemma FROM {tagged_tokens_sql("tokens")}
"""

TAG_ENTITIES = rf"""
WITH {_TOKENS},
phrase_words AS (
    SELECT parts, tag, lower(unnest(parts)) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT regexp_extract_all(phrase, '{TOKEN}') AS parts, tag FROM gazetteer)
    WHERE tag IS NOT NULL
),
matches AS (
    SELECT msg_id, token_index - place + 1 AS first_token, parts, tag, count(*) AS n
    FROM tokens JOIN phrase_words ON word = lower(token) GROUP BY ALL HAVING n = len(parts)
),
covered AS (
    SELECT msg_id, token_index, first(tag ORDER BY n DESC, first_token, tag) AS tag
    FROM (SELECT *, unnest(range(first_token, first_token + n)) AS token_index FROM matches)
    GROUP BY ALL
)
SELECT msg_id, token_index::INT AS token_index, token,
    CASE WHEN tag IS NOT NULL THEN tag
        WHEN regexp_matches(token, '^\p{{Nd}}') THEN if(lag(token) OVER w = '$', 'MONEY', 'NUMBER')
        WHEN token = '$' AND regexp_matches(lead(token) OVER w, '^\p{{Nd}}') THEN 'MONEY'
        ELSE 'O' END AS ner_tag
FROM tokens LEFT JOIN covered USING (msg_id, token_index)
WINDOW w AS (PARTITION BY msg_id ORDER BY token_index)
"""

APPLY_TABLE_FUNCTION = f"""
WITH {_pieces_cte("regexp_extract_all(chat, '[A-Za-z0-9]+|[^A-Za-z0-9]+')")}
SELECT msg_id, {_NUMBER} AS ref_index, piece AS ref_code, piece_offset::INT AS char_offset
FROM pieces WHERE regexp_full_match(piece, '[A-Z]{{2}}[0-9]{{6}}')
"""

VALIDATE_SENTENCES = f"""
WITH RECURSIVE {VERDICTS_CTE}
SELECT doc_id, sentence_index, verdict,
    if(verdict = 'no_key', NULL, count(*) OVER (PARTITION BY doc_id, sentence_index)) AS n_same_key
FROM verdicts
"""

LEARN_LEXICON = """
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY word, tag) AS n_tag,
        count(*) OVER (PARTITION BY word, lemma) AS n_lemma
    FROM (
        SELECT lower(unnest(tokens)) AS word, unnest(pos_tags) AS tag, unnest(lemmas) AS lemma
        FROM (SELECT DISTINCT * FROM parsed_sentences)
        WHERE len(tokens) = len(pos_tags) AND len(tokens) = len(lemmas)
    )
    WHERE word IS NOT NULL AND tag IS NOT NULL AND lemma IS NOT NULL
)
SELECT word, count(*) AS n_uses, first(tag ORDER BY n_tag DESC, tag) AS tag,
    max(n_tag) / count(*) AS tag_share, first(lemma ORDER BY n_lemma DESC, lemma) AS lemma
FROM uses GROUP BY word
"""

LEXICON_GAPS = rf"""
WITH {TURNS_CTE}
SELECT lower(token) AS word, count(*) AS n_uses,
    count(*) FILTER (regexp_matches(token, '^\p{{Lu}}')) AS n_capitalised,
    count(DISTINCT trans_id) AS n_ids
FROM (SELECT trans_id, unnest(regexp_extract_all(chat, '{TOKEN}')) AS token FROM turns)
WHERE regexp_full_match(token, '\p{{L}}+')
    AND lower(token) NOT IN (SELECT word FROM lexicon WHERE word IS NOT NULL)
GROUP BY ALL
"""

_GIVEN_TAGS = """(
    SELECT unnest(tokens) AS token, unnest(pos_tags) AS given_tag
    FROM (SELECT DISTINCT * FROM parsed_sentences) WHERE len(tokens) = len(pos_tags)
)"""

TAGGER_AGREEMENT = f"""
SELECT given_tag, pos_tag AS rule_tag, count(*) AS n_tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY given_tag) AS share
FROM {tagged_tokens_sql(_GIVEN_TAGS)} WHERE token IS NOT NULL AND given_tag IS NOT NULL
GROUP BY given_tag, pos_tag
"""
