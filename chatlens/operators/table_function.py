"""Support for user-defined table functions (one row in, many out), such as a trained annotator."""

from __future__ import annotations

import datetime
import decimal
import numbers
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 10_000
_PYTHON_TYPES = {
    StringType: str,
    BinaryType: (bytes, bytearray),
    BooleanType: bool,
    IntegralType: numbers.Integral,
    DecimalType: decimal.Decimal,
    FractionalType: numbers.Real,
    TimestampType: datetime.datetime,
    DateType: datetime.date,
}
_POLICY_CODE = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{6}(?![A-Za-z0-9])")


def apply_table_function(
    df: DataFrame,
    extractor: Callable[..., Iterable[Sequence[Any]]],
    inputs: Sequence[str],
    schema: str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Call ``extractor`` on the ``inputs`` columns of each row and return all rows it yields.

    ``setup`` runs once per task, e.g. to load a model; its result is passed as the first argument
    of every call. A yielded row that does not match ``schema`` fails the job instead of being
    coerced. Data is transferred in Arrow batches, and output is streamed regardless of how many
    rows a single input row yields.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def extract_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        extract_fn = extractor if setup is None else partial(extractor, setup())
        for batch in batches:
            for args in zip(*(column.to_pylist() for column in batch.columns)):
                for row in extract_fn(*args):
                    if row is None or not _matches_type(row, output_schema):
                        raise TypeError(
                            f"the extractor yielded {row!r}, which is not ({schema})"
                        )
                    yield tuple(row)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = extract_rows(batches)
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.select(*inputs).mapInArrow(process_partition, output_schema)


def find_policy_codes(
    key: Any, text: str | None
) -> Iterator[tuple[Any, int, str, int]]:
    """Yield (key, 1-based match number, code, offset) for each policy code, e.g. ``CL123456``."""
    for match_number, match in enumerate(_POLICY_CODE.finditer(text or ""), start=1):
        yield key, match_number, match.group(), match.start()


def _matches_type(value: Any, data_type: DataType, nullable: bool = True) -> bool:
    if value is None:
        return nullable
    if isinstance(value, bool):
        return isinstance(data_type, BooleanType)
    if isinstance(data_type, StructType):
        return (
            isinstance(value, (tuple, list))
            and len(value) == len(data_type)
            and all(
                _matches_type(item, f.dataType, f.nullable)
                for item, f in zip(value, data_type)
            )
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, (tuple, list)) and all(
            _matches_type(item, data_type.elementType) for item in value
        )
    for spark_type, python_type in _PYTHON_TYPES.items():
        if isinstance(data_type, spark_type):
            return isinstance(value, python_type)
    return True
