"""Formatted conversations parse back to their source, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random

import pytest

from logweave.llm.chat_format import ChatTemplate, conversation_digests, format_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"
PIECES = ["<", "[", "\\", "|im_start|>", "<|im_end|>", "<|im_end|>\n", "\n", "s>", "</s>", "[INST]", "/INST]", "a", "é", "😀"]


def expected(turns: list[tuple[str, str]]) -> tuple:
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss = "".join(text for role, text in turns if role == "assistant")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return len(turns), sha(said), len(loss), sha(loss)


def test_made_up_texts_full_of_markers_round_trip(spark):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "assistant", "to%0Aol", "a\nb", "<s>"]), "".join(rng.choices(PIECES, k=rng.randrange(9))))
                 for _ in range(rng.randrange(1, 6))] for c in range(150)}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r[0]: tuple(r)[1:5] for r in conversation_digests(formatted).collect()}
    assert got == {c: expected(turns) for c, turns in talks.items()}
    for row in formatted.collect():
        markers = sum(row["formatted"].count(c) for c in ChatTemplate().controls)
        assert markers == 2 * len(talks[row["conv_id"]])


def test_plain_text_stays_as_it_is_and_spans_cover_answers(spark):
    rows = [(1, 0, "user", "Hi <b>", None), (1, 1, "assistant", "Yes [1]", None)]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["formatted"] == "<|im_start|>user\nHi <b><|im_end|>\n<|im_start|>assistant\nYes [1]<|im_end|>\n"
    assert [row["formatted"][s["begin"]:s["end"]] for s in row["loss_spans"]] == ["Yes [1]"]


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "assistant", None, None), (1, 2, None, "b", None), (1, 2, None, "b", None), (2, 0, "user", "", None)]
    got = {r[0]: tuple(r)[1:5] for r in conversation_digests(
        format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {1: expected([("", "b"), ("", "b"), ("assistant", "")]), 2: expected([("user", "")])}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_control_strings_without_a_rest_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(start="<")
