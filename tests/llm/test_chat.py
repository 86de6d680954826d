"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from shelfrank.llm.chat import ChatTemplate, audit_conversations, format_conversations
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import make_prose, with_clashing_columns

TEXT_FRAGMENTS = [*"\\\\<[/>]|s \né😀", "s>", "INST]", *ChatTemplate().controls]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(create_local_df(spark, rows, schema))


def test_formats_simple_conversation(spark):
    rows = [(1, 1, "assistant", "ok</s>"), (1, 0, "user", "é")]
    expected_text = "<s>user<|text|>é</s><s>assistant<|text|>ok<\\/s></s>"
    assert_same_rows(
        format_conversations(make_turns_df(spark, rows)),
        [(1, 0, expected_text, [(40, 47)])],
    )


def test_escaping_removes_control_strings_and_round_trips():
    template, rng = ChatTemplate(), random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)
    ]
    escaped = template.escape(pa.array(texts)).to_pylist()
    assert not any(control in text for text in escaped for control in template.controls)
    assert list(map(template.unescape, escaped)) == texts


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="ambiguity"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))),
        )
        for conv_id, num_turns in [
            (None, 3),
            (7, 300),
            *((n, n % 5) for n in range(10, 90)),
        ]
        for turn in range(num_turns)
    ]
    rows += [
        *rows[5:9],
        (11, None, "assistant", None),
        (11, 0, "assistant", make_prose(0, 30_000)),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        assistant_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )

    rng.shuffle(rows)
    formatted_df = format_conversations(make_turns_df(spark, rows), turns_per_part=16)
    assert formatted_df.where("conv_id = 7").count() == 19
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
