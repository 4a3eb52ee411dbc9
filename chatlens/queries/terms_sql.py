"""DuckDB SQL for the queries in :mod:`chatlens.queries.terms`."""

from chatlens.queries.inputs_sql import (
    CURRENT_TRANSCRIPTS,
    NOTES,
    SPACE,
    TOKEN,
    TURNS_CTE,
    tagged_tokens_sql,
    turns_cte,
    words_cte,
)


def _vocabulary_cte(size: int, min_doc_freq: int) -> str:
    """Build the ``vocabulary`` CTE from the ``words`` and ``notes`` CTEs."""
    return f"""
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INT AS term_id, word AS term,
        count(*) AS corpus_freq, count(DISTINCT line_id) AS doc_freq,
        ln(((SELECT count(*) FROM notes) + 1) / (count(DISTINCT line_id) + 1)) AS idf
    FROM words GROUP BY word HAVING doc_freq >= {min_doc_freq} QUALIFY term_id < {size}
)"""


_IS_CONTENT_LEMMA = (
    r"regexp_full_match(lemma, '\p{L}{3,}') AND lemma NOT IN (FROM stopwords)"
)

_NOTE_TOKENS = f"""(
    SELECT line_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT line_id, regexp_extract_all(
            regexp_replace(text, '<[A-Za-z/!?][^<>]*>', ' ', 'g'), '{TOKEN}'
        ) AS parts
        FROM notes
    )
)"""

_NOTE_LEMMAS = f"""
notes AS {NOTES},
words AS (
    SELECT line_id, place, lower(lemma) AS word FROM {tagged_tokens_sql(_NOTE_TOKENS)}
    WHERE {_IS_CONTENT_LEMMA}
)"""

NOTE_WORDS = f"""
notes AS (SELECT * FROM {NOTES} WHERE n_fields = 2),
{words_cte("(SELECT line_id, text FROM notes)", "text")}"""

_LISTED = """
notes LEFT JOIN (SELECT line_id, list(word ORDER BY place) AS listed FROM words GROUP BY line_id)
USING (line_id)"""

_CHAT_WORDS = f"{TURNS_CTE}, {words_cte('turns', 'chat')}"

WORD_TOKENS = f"WITH {NOTE_WORDS} SELECT line_id, id, coalesce(listed, []) AS words FROM {_LISTED}"

DOCUMENT_LEMMAS = f"""
WITH {_NOTE_LEMMAS} SELECT line_id, id, coalesce(listed, []) AS terms FROM {_LISTED}
"""

FILTER_LEMMAS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM parsed_sentences),
kept AS (
    SELECT row_no, list(lower(lemma) ORDER BY place) AS terms
    FROM (
        SELECT row_no, unnest(lemmas) AS lemma, generate_subscripts(lemmas, 1) AS place
        FROM numbered
    )
    WHERE {_IS_CONTENT_LEMMA} GROUP BY row_no
)
SELECT doc_id, sentence_index, coalesce(terms, []) AS terms
FROM numbered LEFT JOIN kept USING (row_no)
"""

LEMMA_VOCABULARY = (
    f"WITH {_NOTE_LEMMAS}, {_vocabulary_cte(2000, 2)} SELECT * FROM vocabulary"
)

TFIDF = f"""
WITH {_NOTE_LEMMAS}, {_vocabulary_cte(2000, 2)}
SELECT line_id, id, term_id, term, count(*) AS tf, count(*) * any_value(idf) AS tfidf
FROM words JOIN vocabulary ON term = word JOIN notes USING (line_id) GROUP BY ALL
"""

TOPIC_VOCABULARY = f"""
WITH {NOTE_WORDS}, {_vocabulary_cte(1000, 1)}
SELECT * EXCLUDE (idf), least(1, 2 / 100 + 1 / (SELECT count(*) FROM notes)) AS sampling_rate
FROM vocabulary
"""

EXPORT_DOCUMENT_FEATURES = f"""
WITH {NOTE_WORDS}, {_vocabulary_cte(1000, 1)},
counted AS (
    SELECT line_id, sum(length(n::VARCHAR) - 1) AS more_digits,
        string_agg('(' || term || ',' || n || '.0)', '|' ORDER BY term_id) AS present
    FROM (
        SELECT line_id, term_id, term, count(*) AS n
        FROM words JOIN vocabulary ON term = word GROUP BY ALL
    )
    GROUP BY line_id
)
SELECT line_id, id, (SELECT count(*) FROM vocabulary)::INT AS n_entries,
    (coalesce((SELECT length(string_agg('(' || term || ',0.0)', '|')) FROM vocabulary), 0)
        + coalesce(more_digits, 0))::INT AS n_chars,
    coalesce(present, '') AS present
FROM notes LEFT JOIN counted USING (line_id)
"""

CHAT_KEYWORDS = f"""
WITH {turns_cte(CURRENT_TRANSCRIPTS)}, {words_cte("turns", "chat")},
scored AS (
    SELECT trans_id AS id, word, count(*) AS tf,
        count(*) * ln(((SELECT count(*) FROM chats) + 1) / (count(*) OVER (PARTITION BY word) + 1))
            AS score
    FROM words GROUP BY trans_id, word
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, word))::INT AS rank,
    word, tf, score
FROM scored QUALIFY rank <= 5
"""

STOPWORD_CANDIDATES = f"""
WITH {_CHAT_WORDS}, worded AS (SELECT count(DISTINCT chat_no) FROM words)
SELECT word, count(DISTINCT chat_no) AS n_chats,
    count(DISTINCT chat_no) / (FROM worded) AS chat_share,
    count(*) FILTER (agent_or_user = 'Agent') AS n_agent_uses,
    count(*) FILTER (agent_or_user = 'User') AS n_user_uses
FROM words GROUP BY word HAVING 10 * n_chats >= (FROM worded)
"""

DEPARTMENT_DISTINCTIVE_TERMS = f"""
WITH {_CHAT_WORDS},
shares AS (
    SELECT department, word, count(*) AS n_uses,
        count(*) / sum(count(*)) OVER (PARTITION BY department) AS p,
        sum(count(*)) OVER (PARTITION BY word) / sum(count(*)) OVER () AS q
    FROM words GROUP BY department, word
)
SELECT department, (row_number() OVER (
        PARTITION BY department ORDER BY round(p * ln(p / q), 12) DESC, word
    ))::INT AS rank,
    word, n_uses, p * ln(p / q) AS score
FROM shares QUALIFY rank <= 10
"""

WEEKLY_RISING_TERMS = f"""
WITH {_CHAT_WORDS},
weekly AS (SELECT week_start, word, count(DISTINCT chat_no) AS n FROM words GROUP BY ALL),
grown AS (
    SELECT this.week_start, this.word, this.n AS n_chats, coalesce(earlier.n, 0) AS n_before,
        (this.n + 1) / (coalesce(earlier.n, 0) + 1) AS growth
    FROM weekly this
    LEFT JOIN weekly earlier
        ON earlier.word = this.word AND earlier.week_start = this.week_start - 7
    WHERE this.n >= 5 AND this.week_start > (SELECT min(week_start) FROM chats)
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word))::INT AS rank,
    word, n_chats, n_before, growth
FROM grown QUALIFY rank <= 10
"""

COLLOCATIONS = rf"""
WITH {TURNS_CTE},
visible AS (
    SELECT chat_no, turn_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(chat), '\p{{L}}+|[^{SPACE}]') AS parts FROM turns)
),
words AS (
    SELECT * FROM visible
    WHERE length(piece) >= 4 AND piece NOT IN (SELECT lower(word) FROM stopwords)
),
pairs AS (
    SELECT a.piece AS first_word, b.piece AS second_word, count(*) AS n_pairs
    FROM words a
    JOIN words b ON a.chat_no = b.chat_no AND a.turn_id = b.turn_id AND b.place = a.place + 1
    GROUP BY ALL
)
SELECT *, n_pairs * sum(n_pairs) OVER () / (
    sum(n_pairs) OVER (PARTITION BY first_word) * sum(n_pairs) OVER (PARTITION BY second_word)
) AS lift
FROM pairs QUALIFY n_pairs >= 5
"""

APPROX_FREQUENT_TERMS = f"""
WITH {_CHAT_WORDS}
SELECT word, count(*) AS est_count, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM words GROUP BY word QUALIFY 1000 * est_count >= total_words
"""
