"""Helpers for Arrow UDFs and the list arrays they receive."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def make_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row, however often its result is used.

    The UDF is marked nondeterministic, or Spark would re-evaluate it for each filter on its result.
    """
    return F.arrow_udf(function, return_type).asNondeterministic()


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.append(0, lists.value_lengths().fill_null(0).to_numpy().cumsum())


def unflatten_like(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Group flat ``values`` into a list array with the same lengths and nulls as ``lists``."""
    return pa.ListArray.from_arrays(list_offsets(lists), values, mask=lists.is_null())
