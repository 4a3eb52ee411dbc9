"""Format preference pairs for training, using only built-in column functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import unique_column_name, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, role, ``separator``, text, ``closing`` and ``gap``.

    The training loss covers the text and closing marker of turns with ``trained_role``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def collect_turns(
    turns: DataFrame, output_column: str, id_column: str = "conv_id"
) -> DataFrame:
    """Collect each conversation's ``role`` and ``text`` values into the array ``output_column``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Rows equal in all three
    are deduplicated, with map-side aggregation before the single shuffle. Rows with a null id are
    dropped. Each conversation is one training example and therefore one row; nothing larger is
    ever collected.
    """
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", F.struct("role", "text").alias("said")
    )
    sorted_turns = F.sort_array(F.collect_set(sortable_turn))["said"]
    return (
        turns.filter(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(sorted_turns.alias(output_column))
    )


def pair_conversations(
    chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id"
) -> DataFrame:
    """Full outer join the ``chosen`` and ``rejected`` turn arrays by id; a missing side is null."""
    return collect_turns(chosen, "chosen", id_column).join(
        collect_turns(rejected, "rejected", id_column), id_column, "full"
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
) -> DataFrame:
    """Split two arrays of turns (``role`` and ``text``) into a prompt and two completions.

    The longest common prefix of the arrays is rendered as ``prompt``, with its length in
    ``n_prompt_turns``. The remaining turns become ``chosen_completion`` and ``rejected_completion``.
    The loss masks ``chosen_mask`` and ``rejected_mask`` are run-length encoded: each run has a
    ``length`` in characters and a ``trained`` flag, and the runs cover the completion exactly.

    ``status`` is ``ok`` or the reason to exclude the pair from training: ``identical`` if both sides
    are equal, ``no_response`` if a completion has no turn by the trained role, or ``holds_markers``
    if a turn contains template markers, which could inject a fake turn. Null arrays and texts are
    treated as empty, null turns are skipped, and null roles become ``unknown_role``. Texts are never
    truncated. Returns one row per input row, without a shuffle.
    """
    temp_cols = chosen, rejected, prefix_col = [
        unique_column_name(pairs, n) for n in ("one", "other", "shared")
    ]

    def normalise_turns(column: str) -> Column:
        turns = F.transform(
            F.array_compact(column),
            lambda turn: F.struct(
                F.coalesce(turn["role"], F.lit(template.unknown_role)).alias("role"),
                F.coalesce(turn["text"], F.lit("")).alias("text"),
            ),
        )
        return F.coalesce(turns, F.array())

    turn_matches = F.zip_with(
        chosen, rejected, lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    df = pairs.withColumns(
        {
            chosen: normalise_turns(chosen_column),
            rejected: normalise_turns(rejected_column),
        }
    )
    df = df.withColumn(prefix_col, prefix_length)

    completions = {
        side: F.slice(turns, F.col(prefix_col) + 1, F.size(turns))
        for side, turns in (("chosen", chosen), ("rejected", rejected))
    }
    has_response = [
        F.array_contains(turns["role"], template.trained_role)
        for turns in completions.values()
    ]
    status = (
        F.when(
            F.greatest(F.size(chosen), F.size(rejected)) == F.col(prefix_col),
            "identical",
        )
        .when(~(has_response[0] & has_response[1]), "no_response")
        .when(
            _contains_markers(F.concat(chosen, completions["rejected"]), template),
            "holds_markers",
        )
        .otherwise("ok")
    )
    fields = F.struct(
        F.col(prefix_col).alias("n_prompt_turns"),
        _render_turns(F.slice(chosen, 1, F.col(prefix_col)), template).alias("prompt"),
        *(
            _render_turns(turns, template).alias(f"{side}_completion")
            for side, turns in completions.items()
        ),
        *(
            _build_loss_mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        status.alias("status"),
    )
    return with_struct_fields(df, fields).drop(*temp_cols)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening = F.lit(template.opening)
    separator = F.lit(template.separator)
    suffix = F.lit(template.closing + template.gap)
    rendered = F.transform(
        turns,
        lambda turn: F.concat(opening, turn["role"], separator, turn["text"], suffix),
    )
    return F.array_join(rendered, "")


def _build_loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def make_run(length: Column, trained: Column) -> Column:
        return F.struct(length.alias("length"), trained.alias("trained"))

    def turn_to_runs(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        return F.array(
            make_run(
                F.length(role) + len(template.opening + template.separator),
                F.lit(False),
            ),
            make_run(
                F.length(text) + len(template.closing), role == template.trained_role
            ),
            make_run(F.lit(len(template.gap)), F.lit(False)),
        )

    return F.filter(
        F.flatten(F.transform(turns, turn_to_runs)), lambda run: run["length"] > 0
    )


def _contains_markers(turns: Column, template: ChatTemplate) -> Column:
    markers = F.array(
        *(
            F.lit(marker)
            for marker in (template.opening, template.closing)
            if marker.strip()
        )
    )
    roles_and_texts = F.concat(turns["role"], turns["text"])
    return F.exists(
        roles_and_texts,
        lambda text: F.exists(markers, lambda marker: F.contains(text, marker)),
    )
