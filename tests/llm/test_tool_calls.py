"""Tests for chat formatting. All turns, tools and results are synthetic."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from headway.llm.jobs import chat_transcripts
from headway.llm.json_schema import conforms_to_schema, parse_json_strict
from headway.llm.tool_calls import TOOL_CALLS_TYPE, format_chats
from headway.sources.small import create_small_df
from tests.llm.documents import CLASHING_NAMES, read_sample_rows

FORECAST_SCHEMA = {
    "type": "object",
    "description": "The weather to come",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "hours": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": ["number", "boolean"]},
        },
        "near": {"anyOf": [{"const": {"b": 1, "a": 2}}, {"type": "string"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}

ARGUMENT_CASES = {
    '{"city": "Oslo"}': True,
    '{"city": "Oslo", "days": 7.0, "unit": null, "hours": [1.5, true]}': True,
    '{"city": "Oslo", "near": {"a": 2, "b": 1}}': True,
    '{"city": "Oslo", "near": {"a": 2}}': False,
    '{"city": "oslo"}': False,
    '{"city": "O"}': False,
    '{"city": null}': False,
    '{"city": "Oslo", "days": "3"}': False,
    '{"city": "Oslo", "days": 1.5}': False,
    '{"city": "Oslo", "days": 8}': False,
    '{"city": "Oslo", "unit": "K"}': False,
    '{"city": "Oslo", "hours": [1, "2"]}': False,
    '{"city": "Oslo", "hours": [1, 2, 3]}': False,
    '{"city": "Oslo", "other": 1}': False,
    "{}": False,
    "[]": False,
    '{"city": "Oslo"} and more': None,
    '{"city": "Oslo"}, 1': None,
    '{"city": "Oslo", "city": "Bonn"}': None,
    '{"city": ': None,
    "": None,
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_messages_df(spark, *rows):
    schema = f"""
        conv_id BIGINT, turn BIGINT, role STRING, text STRING,
        tool_calls {TOOL_CALLS_TYPE}, tool_call_id STRING
    """
    df = create_small_df(
        spark, [(*row, None, None)[:6] for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: lit(0) for name in (*CLASHING_NAMES, "id", "calls", "json")}
    )


def test_validates_arguments_against_schema(spark):
    raw_df = create_small_df(spark, [(text,) for text in ARGUMENT_CASES], "text STRING")
    parsed_df = raw_df.withColumn("value", parse_json_strict(col("text")))
    is_valid = when(
        isnotnull("value"), conforms_to_schema(col("value"), FORECAST_SCHEMA)
    )
    assert dict(parsed_df.select("text", is_valid).collect()) == ARGUMENT_CASES
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("value"), {"oneOf": []})


def test_tool_results_follow_calls_in_dependency_order(spark):
    forecast_call = make_tool_call(
        "a", name="forecast", arguments='{ "days": 2,\n"city": "Osl\\u00f8" }'
    )
    messages_df = make_messages_df(
        spark,
        (1, 0, "user", 'Say "hi"\n'),
        (1, 1, "tool", "early", None, "c"),
        (
            1,
            2,
            "assistant",
            None,
            [make_tool_call("c", "b", "a"), make_tool_call("b", "a"), forecast_call],
        ),
        (1, 3, "tool", "second", None, "b"),
        (1, 4, "assistant", "Done"),
        (1, 5, "tool", "late", None, "a"),
        (2, 0, "tool", "of another chat", None, "a"),
    )
    calls = [
        {"id": "a", "name": "forecast", "arguments": {"days": 2, "city": "Oslø"}},
        {"id": "b", "name": "any", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "any", "arguments": {}, "depends_on": ["a", "b"]},
    ]
    results = {"a": "late", "b": "second", "c": "early"}
    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "tool_calls": calls},
        *(
            {"role": "tool", "tool_call_id": key, "content": text}
            for key, text in results.items()
        ),
        {"role": "assistant", "content": "Done"},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}

    first, second = sorted(format_chats(messages_df, TOOLS).collect())

    assert first == (1, 0, 6, 3, [], json.dumps({"messages": expected}, **json_options))
    assert second.faults == ["orphan_result:a"]


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = {
        "unknown_tool:a": ([make_tool_call("a", name=None)], "a"),
        "invalid_arguments:a": ([make_tool_call("a", name="forecast")], "a"),
        "malformed_arguments:a": ([make_tool_call("a", arguments="{")], "a"),
        "missing_id:": ([make_tool_call(None)], ""),
        "repeated_id:a": ([make_tool_call("a"), make_tool_call("a")], "a"),
        "unanswered:a": ([make_tool_call("a")], ""),
        "repeated_result:a": ([make_tool_call("a")], "aa"),
        "cycle:a cycle:b": (
            [make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")],
            "abc",
        ),
        "missing_dependency:a": ([make_tool_call("a", "z")], "a"),
    }
    rows = []
    for conv_id, (calls, result_call_ids) in enumerate(cases.values()):
        rows.append((conv_id, 0, "assistant", None, calls))
        rows += [
            (conv_id, 1, "tool", "ok", None, call_id) for call_id in result_call_ids
        ]

    chats = sorted(format_chats(make_messages_df(spark, *rows), TOOLS).collect())

    assert [" ".join(chat.faults) for chat in chats] == list(cases)
    assert sum(len(json.loads(chat.chat)["messages"]) for chat in chats) == len(rows)
    assert '"arguments":"{"' in chats[2].chat


def test_splits_long_conversation_with_edge_case_rows_into_parts(spark):
    long_text = "word " * 400_000
    rows = [(None, turn, "user", str(turn)) for turn in range(500)]
    rows += [(None, 500, None, None), *[(None, 501, "user", "")] * 2]
    rows.append((None, None, "user", long_text))

    parts = sorted(
        format_chats(make_messages_df(spark, *rows), {}, 200).collect(),
        key=lambda r: r.part,
    )

    assert [part[:3] for part in parts] == [
        (None, 0, 200),
        (None, 1, 200),
        (None, 2, 104),
    ]
    parsed_messages = [
        message for part in parts for message in json.loads(part.chat)["messages"]
    ]
    assert [message.get("content") for message in parsed_messages] == [
        row[3] for row in rows
    ]


def test_tie_breaking_is_deterministic_and_empty_input_returns_no_rows(spark):
    rows = [(1, 0, "user", text) for text in "abcdef"]
    original, reordered = (
        format_chats(make_messages_df(spark, *r), {}).collect()
        for r in (rows, rows[::-1])
    )
    assert original == reordered
    assert format_chats(make_messages_df(spark), {}).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = defaultdict(list)
    turns = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        expected[conv_id].append({"role": role, "content": text})
    chats = chat_transcripts(spark, sample_dir).collect()
    assert {row.conv_id: json.loads(row.chat)["messages"] for row in chats} == expected
