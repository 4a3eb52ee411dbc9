"""Helpers for reading test tables and comparing results."""

import bz2
import math
from collections import defaultdict, namedtuple
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from chatlens import schemas


def table(data_dir, name):
    """Read a Parquet test table as a list of named tuples."""
    return _to_named_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def rows_of(frame):
    """Collect a DataFrame as named tuples with timezone-aware timestamps."""
    return _to_named_rows(frame.toArrow())


def group_rows(rows, key):
    """Group rows into lists by ``key(row)``, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(
                _to_python_value, rows_of(rows) if isinstance(rows, DataFrame) else rows
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame, sql, data_dir):
    """Assert that column names and rows match the result of ``sql`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        assert frame.columns == list(result.columns)
        assert_same_rows(frame, result.fetchall())


def write_files(rows, output_dir):
    """Write rows of lines or archives to the files they name, and return the directory path."""
    output_dir = Path(output_dir)
    output_dir.mkdir(exist_ok=True)
    for name, lines in group_rows(sorted(rows), lambda row: row[-2]).items():
        if name.endswith(".tar.gz"):
            content = lines[0][-1]
        else:
            encoded_lines = (
                text if isinstance(text, bytes) else text.encode() for *_, text in lines
            )
            # Real input files often start with a blank line.
            content = b"\n" + b"\n".join(encoded_lines)
        (output_dir / name).write_bytes(
            bz2.compress(content) if name.endswith(".bz2") else content
        )
    return str(output_dir)


def write_stop_words(data_dir, path):
    """Write the stop-word table as a file, and return its path."""
    Path(path).write_text(
        "\n".join(row.word for row in table(data_dir, "stopwords")), "utf-8"
    )
    return str(path)


def get_final_plan(frame):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def list_stored_files(spark, *extra_dirs):
    """Return the part files under the session's checkpoint directory and ``extra_dirs``."""
    roots = filter(None, [spark.sparkContext.getCheckpointDir(), *extra_dirs])
    return {
        file
        for root in roots
        for file in Path(urlparse(str(root)).path).rglob("part-*")
    }


def _to_named_rows(arrow_table):
    row_type = namedtuple("Row", arrow_table.column_names, rename=True)
    return [
        row_type(*row)
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def _to_python_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_python_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value.item() if hasattr(value, "item") else value


def _sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
