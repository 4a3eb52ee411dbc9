"""Text cleaning, escaping and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
WHITE_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MARKUP_TAG = r"<[A-Za-z/!?][^<>]*+>"
MIN_WORD_LENGTH = 4
MIN_LEMMA_LENGTH = 3

# Well-formed multi-byte sequences, from table 3-7 of the Unicode standard.
UTF8_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)

# Characters that must be escaped for the downstream loader: control characters (mapped to their
# escape letters) and the metacharacters of its pattern syntax.
LOADER_CONTROL_ESCAPES = {"\b": "b", "\f": "f", "\r": "r", "\v": "v"}
LOADER_PATTERN_CHARACTERS = r".[]\*^$()+?|@"


def clean_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping any byte that is not part of a well-formed sequence.

    Only malformed values take the slow path, which decodes them as Latin-1 to match single bytes.
    Replacement characters that were correctly encoded in the input are preserved.
    """
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    cleaned = F.regexp_replace(
        latin1_text, rf"({'|'.join(UTF8_SEQUENCES)})|[\x80-\xFF]", "$1"
    )
    return F.coalesce(
        F.try_validate_utf8(raw.cast("string")),
        F.encode(cleaned, "ISO-8859-1").cast("string"),
    )


def escape_text(text: Column) -> Column:
    """Escape control characters, then prefix each pattern metacharacter with two backslashes."""
    for control_char, letter in LOADER_CONTROL_ESCAPES.items():
        text = F.replace(text, F.lit(control_char), F.lit("\\" + letter))
    metacharacters = "".join(
        "\\" + character for character in LOADER_PATTERN_CHARACTERS
    )
    return F.regexp_replace(text, f"[{metacharacters}]", r"\\\\$0")


def strip_markup(text: Column) -> Column:
    """Replace each XML or HTML tag with a single space."""
    return F.regexp_replace(text, MARKUP_TAG, " ")


def count_markup_tags(text: Column) -> Column:
    """Count the tags that :func:`strip_markup` replaces. Null input yields 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(MARKUP_TAG))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_alphabetic(text: Column, min_length: int = 1) -> Column:
    """Check whether the text contains only Unicode letters, and at least ``min_length`` of them."""
    return text.rlike(rf"\A\p{{L}}{{{min_length},}}+\z")


def is_capitalised(text: Column) -> Column:
    """Check whether the text starts with an uppercase letter."""
    return text.rlike(r"\A\p{Lu}")


def starts_with_digit(text: Column) -> Column:
    """Check whether the text starts with a Unicode decimal digit, skipping the regex for ASCII."""
    return F.when(text < "\x80", (text >= "0") & (text < ":")).otherwise(
        text.rlike(r"\A\p{Nd}")
    )


def words(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Extract runs of at least ``min_length`` letters from the lowercased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def extract_word_runs(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Extract maximal sequences of :func:`words` separated only by whitespace."""
    word_regex = rf"\p{{L}}{{{min_length},}}+"
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{word_regex}(?:{WHITE_SPACE}++{word_regex})*+"), 0
    )
