"""DuckDB SQL for the queries in :mod:`chatlens.queries.knowledge`."""

from chatlens.queries.inputs_sql import CURRENT_TRANSCRIPTS, VERDICTS_CTE

_MENTIONS = """
usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM parsed_sentences
    WHERE doc_id IS NOT NULL AND sentence_index IS NOT NULL AND len(ner_tags) = len(tokens)
        AND list_count(tokens) = len(tokens) AND list_count(ner_tags) = len(tokens)
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY row_no, tag ORDER BY place) AS island
    FROM (
        SELECT row_no, doc_id, sentence_index, generate_subscripts(tokens, 1) AS place,
            unnest(tokens) AS token, unnest(ner_tags) AS tag
        FROM usable
    )
    WHERE tag <> 'O'
),
mentions AS (
    SELECT DISTINCT doc_id, sentence_index, min(place)::INT AS first_token,
        max(place)::INT AS last_token, tag AS entity_type,
        string_agg(token, ' ' ORDER BY place) AS mention, split_part(doc_id, '_', 1) AS trans_id
    FROM islands GROUP BY row_no, doc_id, sentence_index, tag, island
),
named AS (
    SELECT trans_id, lower(mention) AS entity FROM mentions
    WHERE entity_type IN ('PERSON', 'ORGANIZATION', 'LOCATION', 'MISC')
)"""

ENTITY_MENTIONS = f"WITH {_MENTIONS} SELECT * FROM mentions"

IMPORTANT_ENTITIES = f"""
WITH {_MENTIONS},
counted AS (
    SELECT department, entity, count(DISTINCT trans_id) AS n_chats, count(*) AS n_mentions
    FROM named LEFT JOIN {CURRENT_TRANSCRIPTS} ON id = trans_id GROUP BY ALL
)
SELECT department, (row_number() OVER (
        PARTITION BY department ORDER BY n_chats DESC, n_mentions DESC, entity
    ))::INT AS rank,
    entity, n_chats, n_mentions
FROM counted QUALIFY rank <= 10
"""

ENTITY_COOCCURRENCE = f"""
WITH {_MENTIONS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS reach FROM (SELECT DISTINCT * FROM named)
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_chats,
    count(*) * (SELECT count(DISTINCT trans_id) FROM named) / any_value(a.reach * b.reach) AS lift
FROM members a JOIN members b ON a.trans_id = b.trans_id AND a.entity < b.entity
GROUP BY a.entity, b.entity
"""

DEPENDENCY_EDGES = """
SELECT doc_id, sentence_index, place::INT AS dependent_index, tokens[place] AS dependent,
    dep_types[place] AS dep_type, dep_tokens[place] AS head_index, tokens[dep_tokens[place]] AS head
FROM (
    SELECT *, generate_subscripts(tokens, 1) AS place FROM parsed_sentences
    WHERE len(tokens) = len(dep_types) AND len(tokens) = len(dep_tokens)
)
WHERE dep_tokens[place] BETWEEN 0 AND len(tokens)
"""

SUBJECT_VERB_OBJECT_FACTS = f"""
WITH RECURSIVE {VERDICTS_CTE},
nodes AS MATERIALIZED (
    SELECT tree, doc_id, generate_subscripts(lemmas, 1) AS place, unnest(lemmas) AS lemma,
        unnest(pos_tags) AS tag, unnest(dep_types) AS dep_type, unnest(dep_tokens) AS head
    FROM (
        SELECT row_number() OVER () AS tree, *
        FROM (SELECT DISTINCT * FROM verdicts WHERE verdict = 'ok')
    )
),
phrases AS (
    SELECT noun.tree, noun.place, noun.head, noun.dep_type,
        lower(string_agg(part.lemma, ' ' ORDER BY part.place)) AS phrase
    FROM nodes noun JOIN nodes part ON part.tree = noun.tree
    WHERE noun.dep_type IN ('nsubj', 'dobj')
        AND (part.place = noun.place OR (part.head = noun.place AND part.dep_type = 'compound'))
    GROUP BY ALL
)
SELECT s.phrase AS subject_phrase, lower(v.lemma) AS verb, o.phrase AS object_phrase,
    n.head IS NOT NULL AS negated, count(*) AS n_statements, count(DISTINCT doc_id) AS n_docs
FROM nodes v
JOIN phrases s ON s.tree = v.tree AND s.head = v.place AND s.dep_type = 'nsubj'
JOIN phrases o ON o.tree = v.tree AND o.head = v.place AND o.dep_type = 'dobj'
LEFT JOIN (SELECT DISTINCT tree, head FROM nodes WHERE dep_type = 'neg') n
    ON n.tree = v.tree AND n.head = v.place
WHERE v.tag LIKE 'VB%' GROUP BY ALL
"""
