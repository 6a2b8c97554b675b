"""Tests for quote-based message threading. All messages are synthetic."""

import textwrap

from panelspark.llm.quotations import render_conversations, thread_messages
from tests.llm.corpora import generate_prose, table, with_conflicting_columns

SCHEMA = "message_id string, sent_at long, role string, text string, forum string"
QUESTION = "Where did the spare key to the boat shed go? I looked under every pot."
ANSWER = "It hangs behind the kitchen door, on the lowest hook."


def quote(text: str, depth: int = 1) -> str:
    return textwrap.indent(text, "> " * depth)


def run_threading(spark, rows: list[tuple], **options):
    return thread_messages(
        with_conflicting_columns(table(spark, SCHEMA, rows)), **options
    )


def test_resolves_parents_from_nested_and_rewrapped_quotes(spark):
    rows = [
        ("ask", 1, "user", QUESTION),
        ("other", 2, "user", "Does anybody want a ride on Friday?"),
        (
            "answer",
            3,
            "assistant",
            f"Today Sam wrote:\r\n{quote(textwrap.fill(QUESTION.upper(), 18))}\n\n{ANSWER}",
        ),
        ("thanks", 4, "user", f"Thanks!\n>>{QUESTION}\n{quote(ANSWER)}\nFound it."),
        (
            "branch",
            5,
            None,
            f"{quote('I looked under every pot.')}\nNot under the blue one.",
        ),
        (
            "orphan",
            6,
            "user",
            "> Thanks!\n> Nobody in this archive ever wrote this long sentence.\nHm.",
        ),
        (
            "skips",
            7,
            "user",
            f"{quote(ANSWER, 2)}\n> The message in between is missing.\nAgreed, 3 > 2.",
        ),
    ]
    messages_df = run_threading(spark, rows[::-1]).cache()
    assert sorted(
        messages_df.collect(), key=lambda row: (row.conversation, row.turn)
    ) == [
        ("ask", None, 0, 0, 0, "user", QUESTION),
        ("answer", "ask", 0, 0, 1, "assistant", ANSWER),
        ("thanks", "answer", 0, 0, 2, "user", "Thanks!\nFound it."),
        ("other", None, 1, 1, 0, "user", rows[1][3]),
        ("branch", "ask", 0, 4, 1, None, "Not under the blue one."),
        ("orphan", None, 5, 5, 0, "user", "Hm."),
        ("skips", "answer", 0, 6, 2, "user", "Agreed, 3 > 2."),
    ]
    chunks = {
        (chunk.conversation, chunk.first_turn): chunk
        for chunk in render_conversations(messages_df, 2).collect()
    }
    assert (
        chunks[0, 0].text
        == f"<|im_start|>user\n{QUESTION}<|im_end|>\n<|im_start|>assistant\n{ANSWER}<|im_end|>\n"
    )
    assert (chunks[0, 2].reply_to, chunks[0, 2].message_ids) == ("answer", ["thanks"])
    assert chunks[4, 1].text == "<|im_start|>user\nNot under the blue one.<|im_end|>\n"


def test_handles_long_chains_repeated_passages_and_high_fan_out(spark):
    rows = [
        (
            f"chain {i}",
            i,
            "user",
            f"{quote(generate_prose(i, 2))}\n{generate_prose(i + 1, 2)}",
        )
        for i in range(40)
    ]
    for i in range(100):
        rows += [
            (f"same {i}", 100 + 2 * i, "user", QUESTION),
            (f"to {i}", 101 + 2 * i, "user", quote(QUESTION)),
        ]
    rows += [
        (f"fan {i}", 500 + i, "user", f"{quote(generate_prose(1, 2))}\nMe too.")
        for i in range(100)
    ]
    actual = {
        row.message_id: (row.reply_to, row.turn)
        for row in run_threading(spark, rows).collect()
    }
    assert actual == {
        **{f"chain {i}": (f"chain {i - 1}" if i else None, i) for i in range(40)},
        **{f"same {i}": (None, 0) for i in range(100)},
        **{f"to {i}": (f"same {i}", 1) for i in range(100)},
        **{f"fan {i}": ("chain 0", 1) for i in range(100)},
    }


def test_handles_edge_case_messages(spark):
    long_text = generate_prose(1, 5_000)
    rows = [
        ("untimed", None, None, long_text, None),
        ("a", 1, "user", f"{quote(long_text)}\n{ANSWER}", None),
        ("a", 1, "user", f"{quote(long_text)}\n{ANSWER}", None),
        ("b", 1, "user", quote(ANSWER), None),
        ("elsewhere", 2, "user", quote(ANSWER), "boats"),
        (None, 3, "user", None, None),
        ("blank", 4, "user", ">\n", None),
    ]
    actual = run_threading(spark, rows, scope_col="forum").collect()
    assert len(actual) == 6
    assert {row.message_id: (row.reply_to, row.text) for row in actual} == {
        "untimed": (None, long_text),
        "a": ("untimed", ANSWER),
        "b": ("a", ""),
        "elsewhere": (None, ""),
        None: (None, ""),
        "blank": (None, ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert render_conversations(run_threading(spark, [])).count() == 0
