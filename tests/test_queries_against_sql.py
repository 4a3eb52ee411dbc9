"""Check every query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from chatlens.queries import (
    annotation,
    annotation_sql,
    chats,
    chats_sql,
    files,
    files_sql,
    knowledge,
    knowledge_sql,
    terms,
    terms_sql,
)
from tests.support import assert_matches_sql

MODULES = [
    (chats, chats_sql),
    (files, files_sql),
    (annotation, annotation_sql),
    (terms, terms_sql),
    (knowledge, knowledge_sql),
]
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
