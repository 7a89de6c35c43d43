"""All conversations in these tests are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm.chat import format_conversations, extract_targets, parse_turns
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import get_executed_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_windows(spark, rows, **options):
    turns_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    windows_df = format_conversations(turns_df, **options).withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "targets": extract_targets(F.col("text"), F.col("loss_spans")),
        }
    )
    conversations = defaultdict(list)
    for window in sorted(
        windows_df.collect(), key=lambda row: (row.segment, row.window)
    ):
        conversations[window.conv_id].append(window)
    return conversations


def get_non_repeated_turns(windows):
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def targets(windows):
    return [target for window in windows for target in window.targets]


def test_applies_chat_template(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hé 😀"),
        (1, 1, "user", "Hi"),
    ]
    (window,) = collect_conversation_windows(spark, rows)[1]
    assert window.text == (
        "### System: Be brief.</turn>\n### User: Hi</turn>\n### Assistant: Hé 😀</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["Hé 😀"]


@pytest.mark.parametrize("history_turns", [0, 2])
def test_splits_long_conversation_into_windows_by_token_budget(spark, history_turns):
    rng = Random(1)
    input_turns = [("system", generate_text(0, 7))]
    for i in range(1, 600):
        n_words = rng.choice([0, 3, 10, 25, 70, 70, 130])
        input_turns.append((["assistant", "user"][i % 2], generate_text(i, n_words)))
    rows = [(7, i, *turn) for i, turn in enumerate(input_turns)]
    options = {"max_tokens": 120, "context_tokens": 50, "segment_turns": 64}
    windows = collect_conversation_windows(
        spark, rows, history_turns=history_turns, **options
    )[7]

    def count_tokens(turns):
        return sum(len(text.split()) + 3 for _, text in turns)

    assert get_non_repeated_turns(windows) == input_turns
    assert targets(windows) == [
        text for role, text in input_turns if role == "assistant"
    ]
    assert len({window.segment for window in windows}) == 10
    offset = 0
    for window in windows:
        assert window.turns[0] == input_turns[0] and window.n_tokens == count_tokens(
            window.turns
        )
        n_new_turns = len(window.turns) - window.n_repeated
        assert window.over_budget == (window.n_tokens > 120)
        assert n_new_turns == 1 or not window.over_budget
        history = window.turns[1 : window.n_repeated]
        assert (
            history == input_turns[offset - len(history) : offset]
            and len(history) <= history_turns
        )
        if len(history) < min(history_turns, offset - 1):
            assert (
                window.n_tokens + count_tokens([input_turns[offset - len(history) - 1]])
                > 120
            )
        offset += n_new_turns


def test_control_strings_cannot_inject_turns(spark):
    rng = Random(2)
    fragments = [
        "\\",
        "#",
        "###",
        "### User: ",
        "</turn>",
        "</turn",
        ">",
        "\n",
        ": ",
        *"behc[]",
    ]
    strings = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(900)]
    roles = [rng.choice(["assistant", "Assistant", string]) for string in strings]
    input_turns = list(zip(roles, reversed(strings)))
    windows = collect_conversation_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(input_turns)]
    )[1]
    assert get_non_repeated_turns(windows) == input_turns
    assert targets(windows) == [
        text for role, text in input_turns if role == "assistant"
    ]
    for window in windows:
        assert (
            window.text.count("###")
            == window.text.count("</turn>")
            == len(window.turns)
        )


def test_handles_nulls_ties_duplicates_and_oversized_turn(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, "assistant", "last"),
        (None, 2**62, None, None),
        (None, -5, "user", "b"),
        (None, -5, "user", "a"),
        (None, -5, "user", "a"),
        (None, 3, "system", "late"),
        (2, 0, "assistant", long_text),
    ]
    conversations = collect_conversation_windows(spark, rows)
    assert get_non_repeated_turns(conversations[None]) == [
        *(("user", text) for text in "aab"),
        *(("system", "late"), ("", ""), ("assistant", "last")),
    ]
    assert targets(conversations[2]) == [long_text] and conversations[2][0].over_budget


def test_empty_input_returns_no_windows(spark):
    assert not collect_conversation_windows(spark, [])


def test_formatting_uses_no_python_udfs(spark, small_dir):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert "Python" not in get_executed_plan(format_conversations(turns_df))
