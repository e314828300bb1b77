"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymart.llm.chat_format import ChatTemplate, format_chats
from tallymart.llm.chat_layouts import (
    Layout,
    TurnSpec,
    as_records,
    detect_layouts,
    to_turns,
)
from tallymart.llm.queries import chat_digests
from tests.support import make_df, rows_of, sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "[INST]",
    "[/INST]",
    "</s>",
    "<s>",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "\n",
    "😀",
    "user",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_records_df(spark, records: list):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return make_df(spark, enumerate(texts), "conv_id long, record string")


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_turns_and_escapes_control_tokens(turns):
    template = ChatTemplate()
    rendered = [template.render(*turn) for turn in turns]
    assert list(template.parse("".join(map("".join, rendered)))) == turns
    assert not any(token in text for _, text, _ in rendered for token in CONTROL_TOKENS)


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("<u", "<u>")})


def test_all_layouts_produce_same_turns(spark):
    parts = [
        {"type": "text", "text": "Hel"},
        {"type": "image"},
        {"type": "text", "text": "lo"},
    ]
    sharegpt_turns = [
        {"from": "human", "value": "Hi\n\nyou"},
        {"from": "gpt", "value": "Hello"},
    ]
    records = [
        {
            "messages": [
                {"role": "user", "content": "Hi\n\nyou"},
                {"role": "bot", "content": parts},
            ]
        },
        {"conversations": sharegpt_turns},
        {"instruction": "Hi", "input": "you", "output": "Hello", "source": {"id": 1}},
        {"instruction": "Hi\n\nyou", "input": "", "output": "Hello", "system": None},
        {"prompt": "Hi\n\nyou", "completion": "Hello"},
        {"question": "Hi", "context": "you", "answer": "Hello"},
    ]
    expected_turns = [(0, "user", "Hi\n\nyou"), (1, "assistant", "Hello")]
    expected = [(n, *turn) for n in range(len(records)) for turn in expected_turns]
    assert sorted_rows(to_turns(make_records_df(spark, records))) == expected


def test_fingerprints_depend_only_on_field_paths_and_unknown_records_are_reported(
    spark,
):
    known = [{"prompt": "a", "completion": "b"}, {"completion": None, "prompt": "c"}]
    unknown = [{"q": {"text": "a"}, "a": "b"}, "{broken", "[" * 5_000, None]
    df = make_records_df(spark, known + unknown).withColumn("layout", lit("old"))
    rows = sorted_rows(detect_layouts(df).select("conv_id", "fingerprint", "layout"))
    assert rows[0][1] == rows[1][1] != rows[2][1]
    assert [row[2] for row in rows] == ["completion"] * 2 + [None] * 4
    custom = Layout("own", [TurnSpec("user", "q.text"), TurnSpec("assistant", "a")])
    assert sorted_rows(to_turns(df, [custom])) == [
        (2, 0, "user", "a"),
        (2, 1, "assistant", "b"),
    ]


def test_formats_typed_table_with_loss_mask(spark):
    schema = "id int, system string, prompt string, response string"
    turns = to_turns(
        as_records(make_df(spark, [(1, "😀", "Hi", "</s>")], schema), "id")
    )
    [(text, [span])] = rows_of(format_chats(turns).select("text", "loss_spans"))
    assert text == "[SYS]😀[/SYS][INST]Hi[/INST][REPLY]<\\/s></s>"
    assert text[span["start"] : span["end"]] == "<\\/s>"


def test_typed_table_supports_nested_messages(spark):
    schema = "conv_id string, messages array<struct<role: string, content: string>>"
    df = make_df(spark, [("a", [("human", "Hi"), (None, None)]), ("b", None)], schema)
    assert sorted_rows(to_turns(as_records(df))) == [
        ("a", 0, "user", "Hi"),
        ("a", 1, "", ""),
    ]


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = make_df(
        spark, [(1, n // 3, "user", f"{n:03}") for n in range(300)], TURNS_SCHEMA
    )
    parts = sorted_rows(format_chats(turns, section_turns=25, part_chars=200))
    assert (
        len({row[1] for row in parts}) == 4 and max(len(row[3]) for row in parts) < 220
    )
    assert "".join(row[3] for row in parts) == "".join(
        f"[INST]{n:03}[/INST]" for n in range(300)
    )


def test_sets_spread_only_for_conversations_with_turns_outside_first_section(spark):
    turn_ids = {1: [0, 9], 2: [0, 10], 3: [10], 4: [-1, 0], 5: [0, None], None: [0, 10]}
    rows = [
        (conv_id, turn, "user", "a")
        for conv_id in turn_ids
        for turn in turn_ids[conv_id]
    ]
    formatted = format_chats(make_df(spark, rows, TURNS_SCHEMA), section_turns=10)
    actual = sorted_rows(formatted.select("conv_id", "spread", "text"))
    spread_rows = [
        (conv_id, True, "[INST]a[/INST]") for conv_id, *_ in rows if conv_id != 1
    ]
    assert actual == sorted_rows([(1, False, "[INST]a[/INST]" * 2), *spread_rows])


def test_digests_match_input_digests(spark, rng):
    def random_text() -> str | None:
        return rng.choice(
            [None, "", *("".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(5))]
        )

    roles = ["user", "assistant", "assistant", "system", "tool", None]
    conv_ids = [None] * 20 + list(range(40))
    turn_ids = [None, -1, *range(0, 3_000, 100)]
    rows = [
        (*map(rng.choice, (conv_ids, turn_ids, roles)), random_text())
        for _ in range(900)
    ]
    rows += [
        (100 + n % 30, rng.randrange(4), rng.choice(roles), random_text())
        for n in range(120)
    ]
    rows += rows[:50] + [(99, 0, "assistant", "long </s>" * 200_000)]
    expected = {}
    for conv_id, *turn in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")
    ):
        expected.setdefault(conv_id, []).append((turn[1] or "", turn[2] or ""))
    digests = chat_digests(
        make_df(spark, rows, TURNS_SCHEMA).withColumn("record", lit(0))
    )
    for conv_id, *actual, _ in rows_of(digests):
        turns = expected.pop(conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, loss_text)
        ]
        assert actual == [len(turns), hashes[0], len(loss_text), hashes[1]]
    assert not expected


def test_empty_input_returns_no_rows(spark):
    assert rows_of(chat_digests(make_df(spark, [], TURNS_SCHEMA))) == []
