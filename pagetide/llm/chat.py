r"""Split conversations into training windows that fit a token budget.

Each turn is formatted as ``<|role|>\ntext</s>\n``. Roles and texts are escaped by doubling backslashes and inserting
a backslash after the first character of every control string. This prevents a text from terminating its turn or
injecting another one, and is reversed by removing the added backslashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.expressions import (
    count_matches,
    find_all,
    let,
    null_to_empty,
    array_indices,
    integer_divide,
    record,
    prefix_scan,
    total,
    with_struct_fields,
)
from pagetide.operators.ordering import with_row_numbers
from pagetide.sources.storage import materialize

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
TURN_PATTERN = (
    f"(?s){re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}"
)

# Delimiters from this and other common chat templates, which a tokenizer may treat as special tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"

# Reasons for assigning a turn to a section. The values also define the sort order within the section.
SYSTEM_COPY, HISTORY_COPY, OWN = range(3)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the history it may repeat.

    Conversations are split into sections of ``section_turns`` turns, each of which starts a new window. This bounds
    per-task memory regardless of conversation length.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("A section must have more turns than a window's history")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count: one per four letters or digits of a word, and one per other visible character."""
    return count_matches(text, r"[\p{L}\p{N}]{1,4}+|\S")


def escape_control_strings(text: Column) -> Column:
    """Escape backslashes and control strings so that the result contains no control string."""
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return F.regexp_replace(text, rf"(?=\\|{control_pattern}).", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of complete turns.

    Each window has a ``conv_id``, ``first_turn`` (the index of its first new turn), ``text`` and ``n_tokens``.
    Its first ``n_repeated`` turns are context from earlier windows: the initial system turn and as much history as
    fits. ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of the new assistant texts, so each
    is trained on once. Turns are never truncated; an oversized turn gets its own window, flagged ``over_budget``.
    Windows from the same ``section`` of a conversation share a partition, so grouping by both needs no shuffle.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    """
    sections = (
        _assign_turn_sections(turns, budget)
        .groupBy("conv_id", "section")
        .agg(F.sort_array(F.collect_list(F.struct("reason", "turn.*"))).alias("turns"))
    )
    sections = with_struct_fields(
        sections,
        record(
            turns=F.transform("turns", lambda turn: _format_turn(turn, count_tokens))
        ),
    )
    first_turn = F.col("turns")[0]
    layout = record(
        section_start=F.col("section") * budget.section_turns,
        pinned=(
            first_turn["is_system"]
            & ((F.col("section") == 0) | (first_turn["reason"] == SYSTEM_COPY))
        ).cast("int"),
        copies=F.size(F.filter("turns", lambda turn: turn["reason"] != OWN)),
        tokens_before=F.array_prepend(
            prefix_scan(F.col("turns.tokens")), F.lit(0).cast("long")
        ),
    )

    def build_windows(spans: Column) -> Column:
        return F.transform(
            spans, lambda span, i: _build_window(span, F.get(spans, i + 1))
        )

    return (
        with_struct_fields(sections, layout)
        .select(
            "conv_id",
            F.inline(let(_plan_window_spans(budget), build_windows)),
            "section",
        )
        .withColumn("over_budget", F.col("n_tokens") > budget.tokens)
    )


def extract_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn in a window, skipping the first ``n_repeated`` turns."""
    roles, texts = (find_all(text, TURN_PATTERN, group) for group in (1, 2))
    turns = F.zip_with(
        roles,
        texts,
        lambda role, content: record(
            role=unescape_control_strings(role), text=unescape_control_strings(content)
        ),
    )
    return F.filter(turns, lambda _, i: i >= n_repeated)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by a window's loss spans."""
    targets = F.transform(
        loss_spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape_control_strings(F.array_join(targets, ""))


def _assign_turn_sections(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each ``turn`` to its ``section`` and copy it to later sections that need it as context.

    Only multi-section conversations get row numbers, which avoids a shuffle for the rest.
    """
    turn = record(
        last=F.col("turn").isNull(),
        number=F.col("turn"),
        role=null_to_empty("role"),
        text=null_to_empty("text"),
    )
    turns = df.select("conv_id", turn.alias("turn"))
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("size")
    )
    long_conversations = materialize(
        turn_counts.filter(F.col("size") > budget.section_turns)
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_section_columns = {"section": F.lit(0).cast("long"), "reason": F.lit(OWN)}
    if long_conversations.isEmpty():
        return turns.withColumns(single_section_columns)

    def assign_sections(
        condition: Column, first: Column, last: Column, reason: int
    ) -> Column:
        sections = F.when(condition, F.sequence(first, last))
        return F.transform(
            sections, lambda section: record(section=section, reason=F.lit(reason))
        )

    turn_index = F.col("place") - 1
    own_section = integer_divide(turn_index, budget.section_turns)
    last_section = integer_divide(F.col("size") - 1, budget.section_turns)
    is_history = (
        integer_divide(turn_index + budget.history_turns, budget.section_turns)
        > own_section
    ) & (own_section < last_section)
    assignments = F.array(
        assign_sections(F.lit(True), own_section, own_section, OWN),
        assign_sections(is_history, own_section + 1, own_section + 1, HISTORY_COPY),
        assign_sections(
            (turn_index == 0) & (F.col("turn.role") == SYSTEM_ROLE),
            own_section + 1,
            last_section,
            SYSTEM_COPY,
        ),
    )
    numbered_turns = with_row_numbers(
        turns.join(long_conversations, join_condition), ["conv_id"], place=["turn"]
    )
    assigned_turns = numbered_turns.select(
        "conv_id", "turn", F.inline(F.flatten(F.array_compact(assignments)))
    )
    return (
        turns.join(long_conversations, join_condition, "anti")
        .withColumns(single_section_columns)
        .unionByName(assigned_turns)
    )


def _format_turn(turn: Column, count_tokens: Callable[[Column], Column]) -> Column:
    role = turn["role"]
    header = F.concat(F.lit(ROLE_START), escape_control_strings(role), F.lit(ROLE_END))
    return let(
        F.concat(header, escape_control_strings(turn["text"]), F.lit(TURN_END)),
        lambda text: record(
            reason=turn["reason"],
            is_system=role == SYSTEM_ROLE,
            is_target=role == TARGET_ROLE,
            text=text,
            header_chars=F.length(header),
            chars=F.length(text),
            tokens=count_tokens(text).cast("long"),
        ),
    )


def _plan_window_spans(budget: WindowBudget) -> Column:
    """Return each window in a section as the indices of its first history turn and first new turn (``start``)."""
    n_pinned = F.col("pinned")

    def sum_tokens(first: Column, stop: Column) -> Column:
        return F.get("tokens_before", stop) - F.get("tokens_before", first)

    def fits_budget(first: Column, last: Column) -> Column:
        return (
            sum_tokens(F.lit(0), n_pinned) + sum_tokens(first, last + 1)
            <= budget.tokens
        )

    def start_window(start: Column) -> Column:
        history_starts = F.sequence(
            F.greatest(n_pinned, start - budget.history_turns), start
        )
        valid_starts = F.filter(
            history_starts,
            lambda first: (sum_tokens(first, start) <= budget.history_tokens)
            & fits_budget(first, start),
        )
        return record(history=F.coalesce(F.array_min(valid_starts), start), start=start)

    def add_turn(spans: Column, turn_index: Column) -> Column:
        fits_current_window = fits_budget(
            F.element_at(spans, -1)["history"], turn_index
        )
        return F.when(fits_current_window, spans).otherwise(
            F.concat(spans, F.array(start_window(turn_index)))
        )

    first_new_index = F.greatest(n_pinned, F.col("copies"))
    remaining_indices = F.filter(
        array_indices(F.col("turns")), lambda i: i > first_new_index
    )
    return F.aggregate(
        remaining_indices, F.array(start_window(first_new_index)), add_turn
    )


def _build_window(span: Column, next_span: Column) -> Column:
    turns, n_pinned = F.col("turns"), F.col("pinned")
    stop = F.coalesce(next_span["start"], F.size(turns))
    is_first = (F.col("section") == 0) & (span["start"] == n_pinned)
    n_repeated = F.when(is_first, 0).otherwise(
        n_pinned + span["start"] - span["history"]
    )

    def build_record(window_turns: Column) -> Column:
        def get_loss_span(turn: Column, end: Column) -> Column:
            text_span = record(
                start=end - turn["chars"] + turn["header_chars"],
                end=end - len(TURN_END),
            )
            return F.when(turn["is_target"], text_span)

        loss_spans = F.zip_with(
            window_turns, prefix_scan(window_turns["chars"]), get_loss_span
        )
        return record(
            first_turn=F.when(is_first, 0).otherwise(
                F.col("section_start") + span["start"] - F.col("copies")
            ),
            text=F.array_join(window_turns["text"], ""),
            n_tokens=total(window_turns["tokens"]),
            n_repeated=n_repeated,
            loss_spans=F.filter(
                loss_spans,
                lambda loss_span, i: loss_span.isNotNull() & (i >= n_repeated),
            ),
        )

    window_turns = F.concat(
        F.slice(turns, 1, n_pinned),
        F.slice(turns, span["history"] + 1, stop - span["history"]),
    )
    return let(window_turns, build_record)
