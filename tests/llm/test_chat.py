"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersift.llm.chat import format_conversations
from ordersift.llm.chat_template import CONTROL_STRINGS, escape, parse, render, unescape
from ordersift.sources.tables import constant_table
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n", "INST"])
).map("".join)


def collect_windows(spark, rows, **options) -> dict[int, list]:
    turns_df = with_conflicting_columns(constant_table(spark, rows, TURNS_SCHEMA))
    windows = defaultdict(list)
    for row in (
        format_conversations(turns_df, **options).orderBy("section", "window").collect()
    ):
        windows[row.conv_id].append(row)
    return windows


def extract_new_turns(windows: list) -> list[tuple[str, str]]:
    return [
        turn for window in windows for turn in parse(window.text)[window.n_repeated :]
    ]


def extract_loss_targets(windows: list) -> list[str]:
    return [
        unescape(w.text[start:stop]) for w in windows for start, stop in w.loss_spans
    ]


def count_turn_tokens(turns) -> int:
    return sum(len(token_ids("".join(render(*turn)))) for turn in turns)


@settings(max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_round_trips_arbitrary_roles_and_texts(turns):
    assert parse("".join("".join(render(*turn)) for turn in turns)) == turns
    assert not any(
        marker in escape(text) for marker in CONTROL_STRINGS for _, text in turns
    )


def test_short_conversation_fits_in_one_window(spark):
    rows = [
        (1, 2, "assistant", "</s>ok"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi"),
    ]
    (window,) = collect_windows(spark, rows)[1]
    assert window.text == r"[SYS]Be brief.[/SYS][INST]Hi[/INST]<s><\/s>ok</s>"
    assert (window.n_repeated, window.loss_spans) == (0, [(38, 45)])


@pytest.mark.parametrize(
    ("history", "per_section"), [(2, 10**6), (2, 16), (0, 16), (3, 2)]
)
def test_windows_respect_token_budget_and_include_system_turn_and_history(
    spark, history, per_section
):
    rng = random.Random(1)
    system_turn = ("system", "Answer in few words.")
    turns = [system_turn]
    turns += [
        (("user", "assistant")[n % 2], generate_text(n, rng.randint(1, 25)))
        for n in range(200)
    ]
    options = {
        "budget_tokens": 200,
        "history_turns": history,
        "turns_per_section": per_section,
    }
    windows = collect_windows(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)], **options
    )[7]

    assert extract_new_turns(windows) == turns
    assert extract_loss_targets(windows) == [
        text for role, text in turns if role == "assistant"
    ]
    n_consumed = 1
    for window in windows:
        first, *rest = window_turns = parse(window.text)
        n_history = max(window.n_repeated - 1, 0)
        start = n_consumed - n_history
        stop = n_consumed - n_history + len(rest)
        assert (
            first == system_turn and rest == turns[start:stop] and n_history <= history
        )
        assert window.n_tokens == count_turn_tokens(window_turns) <= 200
        if n_history < min(history, per_section, n_consumed - 1):
            assert (
                count_turn_tokens([system_turn, *turns[start - 1 : n_consumed + 1]])
                > 200
            )
        if stop % per_section and stop < len(turns):
            assert window.n_tokens + count_turn_tokens([turns[stop]]) > 200
        n_consumed = stop


def test_oversized_turn_gets_its_own_window_without_truncation(spark):
    turns = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", generate_text(1, 50_000)),
        ("user", "thanks"),
    ]
    windows = collect_windows(spark, [(1, n, *turn) for n, turn in enumerate(turns)])[1]
    assert [parse(window.text) for window in windows] == [
        [turns[0], t] for t in turns[1:]
    ]
    assert [window.n_tokens > 1024 for window in windows] == [False, True, False]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, None, "assistant", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, 5, "user", "a"), (1, 5, None, None), (1, -900, "tool", "first")]
    rows += [
        (None, n * 200, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    windows = collect_windows(spark, rows)
    user_turns = [("user", text) for text in "aab"]
    assert extract_new_turns(windows[1]) == [
        ("tool", "first"),
        ("", ""),
        *user_turns,
        ("assistant", "last"),
    ]
    assert extract_loss_targets(windows[None]) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input(spark):
    assert collect_windows(spark, []) == {}
