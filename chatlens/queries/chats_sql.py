"""DuckDB SQL for the queries in :mod:`chatlens.queries.chats`."""

from chatlens.queries.inputs_sql import (
    CURRENT_TRANSCRIPTS,
    MESSAGES,
    SPACE,
    TURNS_CTE,
    turns_cte,
)

_BANNER = """'<p align="center">Chat Origin:'"""
_TURN_COLUMNS = "trans_id, agent_or_user, name, chat, turn_id, turn_id - 1 AS reply_to"

DISTINCT_AGENTS = "SELECT DISTINCT agent AS name FROM transcripts"

COUNT_AGENTS = "SELECT count(DISTINCT agent) AS n_agents FROM transcripts"

PREVIEW_TRANSCRIPTS = """
SELECT agent, department, chat FROM transcripts
ORDER BY id NULLS LAST, agent NULLS LAST, department NULLS LAST, chat NULLS LAST LIMIT 5
"""

SPLIT_TURNS = f"WITH {TURNS_CTE} SELECT {_TURN_COLUMNS} FROM turns"

ANNOTATABLE_TURNS = f"""
WITH {TURNS_CTE}
SELECT trans_id || '_' || turn_id AS doc_id, chat FROM turns
WHERE trans_id IS NOT NULL AND chat <> '' AND NOT contains(chat, {_BANNER})
"""

TURN_COUNTS = f"""
WITH {TURNS_CTE}
SELECT trans_id, count(*) AS n_turns FROM turns WHERE trans_id IS NOT NULL GROUP BY trans_id
"""

LONGEST_CONVERSATIONS = f"{TURN_COUNTS} ORDER BY n_turns DESC, trans_id LIMIT 10"

NUMBER_MESSAGES = f"""
SELECT msg_id, trans_id,
    CASE WHEN lower(agent_or_user) = 'agent' THEN 'Agent'
        WHEN agent_or_user IS NOT NULL THEN 'User' END AS agent_or_user,
    speaker AS name, chat,
    (row_number() OVER in_order)::INT AS turn_id, (row_number() OVER in_order - 1)::INT AS reply_to
FROM {MESSAGES} WHERE trans_id IS NOT NULL
WINDOW in_order AS (PARTITION BY trans_id ORDER BY sent_at NULLS LAST, msg_id)
"""

QUESTION_ANSWER_PAIRS = rf"""
WITH {TURNS_CTE}
SELECT DISTINCT
    regexp_replace(q.trans_id || '_' || q.turn_id, '[\t\n\r]', ' ', 'g') AS faq_id,
    regexp_replace(q.chat, '[\t\n\r]', ' ', 'g') AS question,
    regexp_replace(a.chat, '[\t\n\r]', ' ', 'g') AS answer
FROM turns q JOIN turns a ON a.chat_no = q.chat_no AND a.turn_id = q.turn_id + 1
WHERE q.trans_id IS NOT NULL AND q.agent_or_user = 'User' AND contains(q.chat, '?')
    AND a.agent_or_user = 'Agent' AND a.chat <> ''
"""

AGENT_WORKLOAD = f"""
WITH {TURNS_CTE},
per_chat AS (
    SELECT chat_no, count(*) AS n, arg_max(agent_or_user, turn_id) AS last_party
    FROM turns GROUP BY chat_no
)
SELECT agent, count(*) AS n_chats, count(DISTINCT id) AS n_ids,
    count(DISTINCT department) AS n_departments, sum(coalesce(n, 0))::BIGINT AS n_turns,
    median(coalesce(n, 0))::DOUBLE AS median_turns,
    count(*) FILTER (last_party = 'User') AS n_unanswered
FROM chats LEFT JOIN per_chat USING (chat_no) GROUP BY agent
"""

AGENT_HANDOFFS = f"""
WITH {TURNS_CTE},
successions AS (
    SELECT trans_id, lag(trim(name, ' ')) OVER (PARTITION BY chat_no ORDER BY turn_id) AS from_name,
        trim(name, ' ') AS to_name
    FROM turns WHERE agent_or_user = 'Agent' AND trim(name, ' ') <> ''
)
SELECT from_name, to_name, count(*) AS n_handoffs, count(DISTINCT trans_id) AS n_ids
FROM successions WHERE from_name <> to_name GROUP BY ALL
"""

CANNED_REPLIES = f"""
WITH {TURNS_CTE},
replies AS (
    SELECT *, trim(regexp_replace(lower(chat), '[{SPACE}]+', ' ', 'g'), ' ') AS reply
    FROM turns WHERE agent_or_user = 'Agent' AND NOT contains(chat, {_BANNER})
)
SELECT reply, count(DISTINCT trans_id) AS n_ids, count(*) AS n_uses,
    count(DISTINCT name) AS n_speakers
FROM replies WHERE reply <> '' GROUP BY reply HAVING n_ids >= 5
"""

CHAT_ORIGINS = f"""
WITH {TURNS_CTE},
per_chat AS (
    SELECT chat_no, count(*) AS n, bool_or(agent_or_user = 'User') AS heard,
        arg_min(chat, turn_id) FILTER (contains(chat, {_BANNER})) AS banner_turn
    FROM turns GROUP BY chat_no
)
SELECT trim(lower(regexp_extract(banner_turn, {_BANNER} || '([^<]*)', 1)), ' ') AS origin,
    count(*) AS n_chats, avg(coalesce(n, 0)) AS mean_turns,
    count(*) FILTER (heard IS NOT TRUE) AS n_silent
FROM chats LEFT JOIN per_chat USING (chat_no) GROUP BY origin
"""

DEPARTMENT_DAILY_VOLUME = f"""
WITH {turns_cte(CURRENT_TRANSCRIPTS)},
days AS (
    SELECT department, (chat_date AT TIME ZONE 'UTC')::DATE AS chat_day, count(*) AS n_chats,
        sum(coalesce(n, 0))::BIGINT AS n_turns, count(DISTINCT agent) AS n_agents
    FROM chats LEFT JOIN (SELECT chat_no, count(*) AS n FROM turns GROUP BY ALL) USING (chat_no)
    WHERE chat_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(n_chats) OVER (
    PARTITION BY department ORDER BY chat_day RANGE INTERVAL 6 DAYS PRECEDING
))::BIGINT AS n_chats_7d
FROM days
"""

UPSERT_TRANSCRIPTS = f"""
SELECT * REPLACE (chat_date AT TIME ZONE 'UTC' AS chat_date) FROM {CURRENT_TRANSCRIPTS}
"""

REFRESH_CHANGED_TURNS = (
    f"WITH {turns_cte(CURRENT_TRANSCRIPTS)} SELECT {_TURN_COLUMNS} FROM turns"
)

PUBLISH_REVISIONS = REFRESH_CHANGED_TURNS

PUBLISH_TO_DATABASE = f"""
WITH {TURNS_CTE}
SELECT trans_id, count(*) AS n_turns, count(*) FILTER (agent_or_user = 'Agent') AS n_agent_turns,
    sum(length(chat))::BIGINT AS n_chars
FROM turns GROUP BY trans_id
"""
