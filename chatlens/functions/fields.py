r"""Field encoding and parsing for the tab-separated text format used in database bulk loads.

``\N`` is null, control characters are backslash-escaped, and arrays are written ``{a,"b c",NULL}``.
A record therefore never contains a raw line break, so files stay splittable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from chatlens.functions.dates import to_utc_ntz

NULL_FIELD = r"\N"

# Maps each control character to the letter used in its backslash escape.
CONTROL_CHAR_ESCAPES = {
    "\t": "t",
    "\n": "n",
    "\r": "r",
    "\b": "b",
    "\f": "f",
    "\v": "v",
}

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}(?::[0-9]{2})?)?\z"
)
_ELEMENT_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|[^"{},\\]++)'
_LIST_PATTERN = rf"\A\{{(?:{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN})*+)?\}}\z"
_NEEDS_QUOTES_PATTERN = r'\A(?i:null)?\z|[\s,{}"\\]'
_CAST_TYPES = (FractionalType, BooleanType, DateType)


def encode_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value as an escaped text field."""
    text = _to_text(value, data_type)
    if isinstance(data_type, (StringType, ArrayType)):
        for character, letter in {"\\": "\\", **CONTROL_CHAR_ESCAPES}.items():
            text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescape_field(field: Column) -> Column:
    r"""Decode ``\N`` and backslash escapes in a field, preserving a lone trailing backslash.

    The field is split on escaped backslashes first, so that ``\\n`` does not become a line feed.
    """

    def unescape_segment(segment: Column) -> Column:
        for control_char, letter in CONTROL_CHAR_ESCAPES.items():
            segment = F.replace(segment, F.lit("\\" + letter), F.lit(control_char))
        return _unescape(segment)

    unescaped = F.array_join(
        F.transform(F.split(field, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(~field.contains("\\"), field).when(field != NULL_FIELD, unescaped)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse an unescaped field as ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        tz_suffix = F.when(
            F.regexp_extract(text, _TIMESTAMP_PATTERN, 1) == "", "Z"
        ).otherwise("")
        return F.when(
            text.rlike(_TIMESTAMP_PATTERN),
            F.concat(text, tz_suffix).try_cast(data_type),
        )
    if isinstance(data_type, ArrayType):
        return _parse_list(text, data_type.elementType)
    if isinstance(data_type, _CAST_TYPES):
        return text.try_cast(data_type)
    raise TypeError(f"a field cannot hold {data_type.simpleString()}")


def _parse_list(text: Column, element_type: DataType) -> Column:
    def parse_element(element: Column) -> Column:
        quoted_content = F.substring(element, 2, F.length(element) - 2)
        unquoted_value = F.when(~element.rlike(r"\A(?i:null)\z"), element)
        return F.when(element.startswith('"'), _unescape(quoted_content)).otherwise(
            unquoted_value
        )

    elements = F.transform(
        F.regexp_extract_all(text, F.lit(_ELEMENT_PATTERN), 0), parse_element
    )
    if isinstance(element_type, StringType):
        return F.when(text.rlike(_LIST_PATTERN), elements)
    all_valid = F.forall(
        elements,
        lambda element: element.isNull()
        | parse_value(element, element_type).isNotNull(),
    )
    values = F.transform(elements, lambda element: parse_value(element, element_type))
    return F.when(text.rlike(_LIST_PATTERN) & all_valid, values)


def _to_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.concat(to_utc_ntz(value).cast("string"), F.lit("+00"))
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda item: _quote(_to_text(item, data_type.elementType))
        )
        return F.concat(F.lit("{"), F.array_join(elements, ",", "NULL"), F.lit("}"))
    if isinstance(data_type, (StringType, IntegralType, *_CAST_TYPES)):
        return value.cast("string")
    raise TypeError(f"a field cannot hold {data_type.simpleString()}")


def _quote(element: Column) -> Column:
    quoted = F.concat(
        F.lit('"'), F.regexp_replace(element, r'["\\]', r"\\$0"), F.lit('"')
    )
    return F.when(element.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(element)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
