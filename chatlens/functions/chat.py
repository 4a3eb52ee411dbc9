"""Parsing for the transcript format ``[Agent (name)]# text [User (name)]# text ...``.

A speaker name ends at the first ``)]#``. It may contain brackets but not the start of another
marker, so a malformed marker is skipped instead of consuming the next turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

AGENT = "Agent"
USER = "User"

# System-generated banner that identifies the channel of a conversation.
ORIGIN_BANNER = '<p align="center">Chat Origin:'

_MARKER_PREFIX_PATTERN = r"(?:Agent|User) *+\("
_SPEAKER_NAME_PATTERN = rf"(?:[^\[)]++|\[(?!{_MARKER_PREFIX_PATTERN})|\)(?! *+\]#))*+"
MARKER_PATTERN = rf"\[(Agent|User) *+\( *+({_SPEAKER_NAME_PATTERN})\) *+\]#"
TURN_PATTERN = rf"{MARKER_PATTERN}([^\[]*+)"
TURN_WITH_BRACKETS_PATTERN = (
    rf"{MARKER_PATTERN}((?:[^\[]++|\[(?!{_MARKER_PREFIX_PATTERN}))*+)"
)
_PARTY_GROUP, _NAME_GROUP, _TEXT_GROUP = 1, 2, 3


def extract_raw_turns(chat: Column, keep_brackets: bool = False) -> Column:
    """Extract the turns of a chat, including their markers.

    A turn ends at the next ``[``, or at the next marker if ``keep_brackets`` is set.
    """
    return F.regexp_extract_all(
        chat, F.lit(TURN_WITH_BRACKETS_PATTERN if keep_brackets else TURN_PATTERN), 0
    )


def turn_party(raw_turn: Column) -> Column:
    """Return the party of a turn: ``Agent`` or ``User``."""
    return F.when(raw_turn.startswith(f"[{AGENT}"), AGENT).otherwise(USER)


def turn_speaker_name(raw_turn: Column) -> Column:
    """Extract the speaker's name, without leading spaces."""
    return F.regexp_extract(raw_turn, MARKER_PATTERN, _NAME_GROUP)


def turn_text(raw_turn: Column) -> Column:
    """Return the text of a turn, with its marker and surrounding spaces removed."""
    return F.trim(F.regexp_replace(raw_turn, rf"\A{MARKER_PATTERN}", ""))


def extract_parties(chat: Column) -> Column:
    """Extract the party of each turn, in order. A null chat yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(chat, F.lit("")), F.lit(MARKER_PATTERN), _PARTY_GROUP
    )


def count_turns(chat: Column) -> Column:
    """Count the turns in a chat. A null chat yields 0."""
    return F.array_size(extract_parties(chat))


def extract_chat_text(chat: Column, party: str | None = None) -> Column:
    """Concatenate the turn text of one or both parties. A null chat yields an empty string.

    Markers are removed. The delimiter is ``[``, which never occurs in turn text, so no word or
    phrase can span two turns.
    """
    pattern = (
        TURN_PATTERN
        if party is None
        else TURN_PATTERN.replace("(Agent|User)", f"({party})")
    )
    return F.concat_ws("[", F.regexp_extract_all(chat, F.lit(pattern), _TEXT_GROUP))


def has_banner(text: Column) -> Column:
    """Check whether a turn contains the origin banner and is therefore system-generated."""
    return text.contains(ORIGIN_BANNER)


def chat_origin(chat: Column) -> Column:
    """Extract the lowercased channel from a chat's first banner, or null if there is no banner."""
    channels = F.regexp_extract_all(
        extract_chat_text(chat), F.lit(rf"{re.escape(ORIGIN_BANNER)}([^<\[]*+)")
    )
    return F.trim(F.lower(F.get(channels, 0)))


def normalize_party(party: Column) -> Column:
    """Map ``agent`` (case-insensitive) to ``Agent`` and any other non-null value to ``User``."""
    return F.when(F.lower(party) == AGENT.lower(), AGENT).when(party.isNotNull(), USER)


def turn_doc_id(trans_id: Column, turn_id: Column) -> Column:
    """Build the document id used to annotate a turn: ``<transcript id>_<turn number>``."""
    return F.concat(trans_id, F.lit("_"), turn_id.cast("string"))


def transcript_id(doc_id: Column) -> Column:
    """Extract the transcript id from a :func:`turn_doc_id`."""
    return F.substring_index(doc_id, "_", 1)
