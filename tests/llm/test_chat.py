"""Tests for chat layouts and exact template round trips. All conversations are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import array_join, col

from playmart.llm.chat_layouts import (
    LAYOUTS,
    FieldLayout,
    normalize_turns,
    profile_schemas,
)
from playmart.llm.chat_template import ChatTemplate, format_conversations
from tests.llm.support import collect_by_id, random_sequences
from tests.support import get_physical_plan, collect_rows

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_chat_records(spark, rows):
    df = spark.createDataFrame(list(rows), "conv_id bigint, part bigint, record string")
    return df.selectExpr("*", "1 AS layout", "2 AS turns", "3 AS paths", "4 AS text")


def make_single_record_chats(spark, records):
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    return make_chat_records(
        spark, ((conv_id, 0, text) for conv_id, text in enumerate(texts))
    )


def messages(*turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def get_turns(row):
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_normalizes_each_layout_to_canonical_turns(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "weight": 1},
    ]
    nested_message = {"author": {"role": "tool"}, "content": {"text": "T"}}
    question_record = {"question": "Q", "context": None, "answer": "A"}
    unrecognized_records = [
        None,
        "",
        "{",
        "[1]",
        "7",
        {"messages": []},
        {"prompt": "Q"},
    ]
    cases = [
        ({"id": 7, **messages(*EXCHANGE)}, "messages", EXCHANGE),
        (messages((None, 5), ("user", None)), "messages", [("", "5"), ("user", "")]),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": None},
            "instruction",
            [("user", "Q\n\nI")],
        ),
        ({"instruction": "Q", "response": "A"}, "instruction_response", EXCHANGE),
        (
            {"completion": "A", "prompt": "Q", "system": "S"},
            "prompt",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"prompt": "Q", "response": "A", "meta": {"role": "x"}},
            "prompt_response",
            EXCHANGE,
        ),
        ({"prompt": "P", "response": "R", **question_record}, "question", EXCHANGE),
        ({"message": nested_message}, "nested_message", [("tool", "T")]),
        ({"role": "human", "content": "Q"}, "message", [("human", "Q")]),
        *((record, None, []) for record in unrecognized_records),
    ]
    rows = collect_by_id(
        normalize_turns(make_single_record_chats(spark, [case[0] for case in cases])),
        "conv_id",
    )
    for conv_id, (_, layout, turns) in enumerate(cases):
        assert (rows[conv_id]["layout"], get_turns(rows[conv_id])) == (layout, turns)


def test_schema_fingerprint_ignores_key_order_and_values(spark):
    reordered = {"messages": [{"content": None, "role": "x"}]}
    profile = profile_schemas(
        make_single_record_chats(
            spark, [messages(*EXCHANGE), reordered, {"a": {"b": [{"c": 1}]}}]
        )
    )
    assert collect_rows(profile, "records", "layout", "paths") == [
        (1, None, ["a", "a.b"]),
        (2, "messages", ["messages", "messages[].content", "messages[].role"]),
    ]


def test_supports_custom_field_layout(spark):
    fields = {"user": ["data.qa.ask.body"], "assistant": ["reply"]}
    layouts = [*LAYOUTS, FieldLayout("deep", fields, ["data.qa.ask.body"])]
    record = {"data": {"qa": {"ask": {"body": "Q"}}}, "reply": "A"}
    assert (
        get_turns(
            normalize_turns(make_single_record_chats(spark, [record]), layouts).first()
        )
        == EXCHANGE
    )


def test_formats_text_and_loss_mask_without_udfs(spark):
    turns = normalize_turns(
        make_single_record_chats(
            spark, [messages(("user", "😀"), ("assistant", r"\ </turn>"))]
        )
    )
    formatted = format_conversations(turns)
    (row,) = formatted.collect()
    assert (
        row.text
        == "<turn>user<text>😀</turn>\n<turn>assistant<text>\\ <\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"\ <\/turn>"]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(formatted))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[$B]", "[SAY]", "[END].")]
)
def test_adversarial_texts_round_trip_exactly(spark, template):
    markers = [template.start, template.separator, template.end]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        *"<[\\\\\n$😀\ufeff",
        "assistant",
    ]
    texts = random_sequences(5, fragments, 1500, longest=6)
    chats = [
        [
            (role, "hi"),
            ("assistant", first_text),
            ("user", second_text),
            ("assistant", second_text),
        ]
        for role, first_text, second_text in zip(texts[::3], texts[1::3], texts[2::3])
    ]
    chats += [[("assistant", "é" * 10**6)], [("assistant", "é")] * 30_000]
    parts = normalize_turns(
        make_single_record_chats(spark, [messages(*chat) for chat in chats])
    )
    parsed = format_conversations(parts, template).select(
        "conv_id",
        "text",
        template.parse(col("text")).alias("turns"),
        template.trained_texts(col("text"), col("loss_spans")).alias("trained"),
    )
    rows = collect_by_id(parsed, "conv_id")
    for conv_id, chat in enumerate(chats):
        assert get_turns(rows[conv_id]) == chat
        assert rows[conv_id]["trained"] == [
            text for role, text in chat if role == "assistant"
        ]
        assert [rows[conv_id]["text"].count(marker) for marker in markers] == [
            len(chat)
        ] * 3


def test_orders_and_segments_parts_with_ties_and_nulls(spark):
    keyed_texts = [
        (1, None, "z"),
        (1, 5, "d"),
        (1, 1, "c"),
        (1, 1, "b"),
        (1, 0, "a"),
        (1, 0, "a"),
    ]
    keyed_texts += [(None, 0, "y")]
    rows = [
        (*key, json.dumps({"role": "user", "text": text})) for *key, text in keyed_texts
    ]
    parts = normalize_turns(make_chat_records(spark, rows))
    joined_text = array_join(ChatTemplate().parse(col("text"))["text"], "")
    for segment_size, expected in [
        (None, ["y", "aabcdz"]),
        (2, ["y", "aabc", "d", "z"]),
    ]:
        segments = format_conversations(parts, parts_per_row=segment_size)
        assert [
            row[2] for row in collect_rows(segments, "conv_id", "segment", joined_text)
        ] == expected


def test_counts_records_with_unknown_layout(spark):
    parts = normalize_turns(
        make_chat_records(spark, [(1, 0, "{"), (1, 1, json.dumps(messages(*EXCHANGE)))])
    )
    assert collect_rows(format_conversations(parts), "unread_parts") == [(1,)]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(normalize_turns(make_chat_records(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "markers", [("##", "#a", "#b"), ("<a", "[b", "<c"), ("<a", "<ab", "<c")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
