"""Tests that chat windows match a reference implementation and round-trip exactly. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetide.llm.chat import (
    CONTROL_STRINGS,
    WindowBudget,
    build_chat_windows,
    escape_control_strings,
    extract_loss_text,
    extract_new_turns,
    unescape_control_strings,
)
from pagetide.llm.tables import SCHEMAS
from pagetide.operators.ordering import SMALL_GROUP_SETTING
from tests.llm.corpus import make_prose, uses_python_udf, with_extra_columns
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    read_table_rows,
)

BUDGET = WindowBudget(tokens=200, history_tokens=70, history_turns=2, section_turns=9)


def turns(spark, rows):
    return create_dataframe(spark, rows, SCHEMAS["conversations"])


def make_adversarial_texts(count):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, *"<|>/s\\\n[$", "assistant", "😀", " "]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(count)]


def reference_windows(conv_id, conversation, budget):
    """Yield the expected windows for one conversation, counting one token per character."""
    texts = [f"<|{role}|>\n{text}</s>\n" for role, text in conversation]
    n_pinned = start = int(conversation[0][0] == "system")

    def render_window(history_start, stop):
        return "".join(texts[:n_pinned] + texts[history_start:stop])

    while start < len(texts) or start == n_pinned:
        history_start, stop = max(n_pinned, start - budget.history_turns), start + 1
        while history_start < start and (
            len("".join(texts[history_start:start])) > budget.history_tokens
            or len(render_window(history_start, stop)) > budget.tokens
        ):
            history_start += 1
        while (
            stop < len(texts)
            and stop % budget.section_turns
            and len(render_window(history_start, stop + 1)) <= budget.tokens
        ):
            stop += 1
        text, is_first = render_window(history_start, stop), start == n_pinned
        yield conv_id, 0 if is_first else start, text, len(text), (
            0 if is_first else n_pinned + start - history_start
        )
        start = stop


@pytest.mark.parametrize("small_group", [0, 1000])
def test_windows_respect_budget_and_retain_system_turn_and_history(
    spark, setting, small_group
):
    setting(SMALL_GROUP_SETTING, small_group)
    rng = random.Random(1)
    roles = ["system", "user", "assistant"]
    sizes = [0, 5, 10, 20, 40, 90, 250]
    conversations = {
        conv_id: [(rng.choice(roles), "x" * rng.choice(sizes)) for _ in range(length)]
        for conv_id, length in enumerate([1, 2, 8, 9, 10, 18, 19, 60] * 6)
    }
    rows = [
        (conv_id, 7 * i, *turn)
        for conv_id, conversation in conversations.items()
        for i, turn in enumerate(conversation)
    ]
    windows_df = build_chat_windows(
        turns(spark, rng.sample(rows, len(rows))), BUDGET, F.length
    )
    expected = [
        window
        for item in conversations.items()
        for window in reference_windows(*item, BUDGET)
    ]
    expected = [
        (*window, window[1] // BUDGET.section_turns, window[3] > BUDGET.tokens)
        for window in expected
    ]
    assert_rows_equal(windows_df.drop("loss_spans"), expected)
    assert not uses_python_udf(windows_df)
    by_section_df = windows_df.groupBy("conv_id", "section").agg(F.collect_list("text"))
    assert "Exchange" not in get_physical_plan(by_section_df).partition("Generate")[0]


def test_each_turn_and_loss_target_is_recovered_exactly_once(spark, sample):
    rows = [tuple(row.values()) for row in read_table_rows(sample, "conversations")]
    adversarial_texts = make_adversarial_texts(120)
    rows += [
        (-1, i, adversarial_texts[-i] if i % 2 else "assistant", text)
        for i, text in enumerate(adversarial_texts)
    ]
    rows += [
        (-2, None, "assistant", "last"),
        (-2, 1, None, None),
        (-2, 0, "user", "b"),
        (-2, 0, "user", "a"),
    ]
    rows += [(None, 3, "assistant", "again")] * 25 + [
        (-3, 0, "assistant", make_prose(1, 30_000))
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    text, actual_turns, actual_loss_texts = (
        F.col("text"),
        defaultdict(list),
        defaultdict(str),
    )
    windows_df = build_chat_windows(
        with_extra_columns(turns(spark, rows), "section place size reason"), BUDGET
    ).orderBy("first_turn")
    extracted_df = windows_df.select(
        "conv_id",
        extract_new_turns(text, F.col("n_repeated")),
        extract_loss_text(text, F.col("loss_spans")),
    )
    for conv_id, new_turns, loss_text in extracted_df.collect():
        actual_turns[conv_id] += new_turns
        actual_loss_texts[conv_id] += loss_text
    assert actual_turns == expected
    assert actual_loss_texts == {
        conv_id: "".join(text for role, text in conversation if role == "assistant")
        for conv_id, conversation in expected.items()
    }


def test_escaping_removes_control_strings_and_is_reversible(spark):
    texts_df = create_dataframe(
        spark, [(text,) for text in make_adversarial_texts(1000)], "text string"
    )
    round_trip_df = texts_df.select(
        "text",
        escape_control_strings(F.col("text")),
        unescape_control_strings(escape_control_strings(F.col("text"))),
    )
    for text, escaped, restored in round_trip_df.collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert build_chat_windows(turns(spark, [])).collect() == []
    with pytest.raises(ValueError, match="section"):
        WindowBudget(history_turns=4, section_turns=4)
