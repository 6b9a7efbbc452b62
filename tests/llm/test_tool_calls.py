"""All chat messages in this file are synthetic test data."""

import json
import random

import pytest

from beatbook.llm.json_values import canonical, check_schema, parse, find_violations
from beatbook.llm.tool_calls import TOOL_CALLS_SCHEMA, format_chats
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns
from tests.made_up import make_df
from tests.plans import (
    assert_scalable,
    recorded_writes,
    shuffled_columns,
    find_plan_operators,
)

_PLAIN_MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_TOOL_MESSAGES_SCHEMA = (
    f"{_PLAIN_MESSAGES_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
_TOOL_SCHEMAS = {"add": {"properties": {"n": {"type": "integer"}}, "type": "object"}}


def _make_tool_call_message(conv_id, turn, *calls):
    tool_calls = [
        call and dict(zip(("id", "name", "arguments"), call)) for call in calls
    ]
    return conv_id, turn, "assistant", None, tool_calls, None


def _make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def _make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "add",
        json.dumps({"of": [{"$result": dep_id} for dep_id in dependency_ids]}),
    )


def _group_events_by_conversation(records):
    """Map each conversation ID to its events, concatenated in part order."""
    events_by_conv_id = {}
    for row in sorted(records, key=lambda row: row.part):
        events_by_conv_id.setdefault(row.conv_id, []).extend(
            json.loads(row.json)["events"]
        )
    return events_by_conv_id


def test_equal_json_values_have_same_canonical_form():
    json_texts = [
        '{"b": [1.0, -0.0, 25e-1], "a": "\\u00e9\\n"}',
        '{"a":"é\\n","b":[1,0,2.5]}',
    ]
    assert {canonical(parse(text)) for text in json_texts} == {json_texts[1]}


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 99_999,
    ],
    ids=lambda text: text[:12],
)
def test_rejects_malformed_or_unsafe_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    "schema, good, bad, message",
    [
        ({"type": "integer"}, 1, True, "$: type"),
        ({"type": ["number", "null"], "minimum": 0}, None, -0.5, "$: minimum"),
        ({"enum": [1.0, "a"]}, 1, True, "$: enum"),
        ({"pattern": "^a", "maxLength": 2}, "a😀", "abc", "$: maxLength"),
        ({"items": {"required": ["a"]}}, [{"a": 1}], [{"a": 1}, {}], "$[1]: required"),
        ({"additionalProperties": False}, {}, {"b": 1}, "$.b: not allowed"),
        ({"anyOf": [{"type": "string"}, {"const": 2}]}, 2, 3, "$: anyOf"),
    ],
)
def test_schemas_are_enforced(schema, good, bad, message):
    check_schema(schema)
    assert not list(find_violations(good, schema, exempt=lambda _: False))
    assert list(find_violations(bad, schema, exempt=lambda _: False)) == [message]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_orders_calls_links_results_and_flags_problems(spark):
    rows = [
        _make_tool_result_message(1, 0, "b"),
        _make_tool_call_message(
            1,
            1,
            _make_dependent_call("b", "a"),
            ("a", "add", '{ "n": 2.0 }'),
            ("c", "add", None),
        ),
        *[_make_tool_result_message(1, 2, "a", "first")] * 2,
        _make_tool_result_message(1, 3, "a", "second"),
        _make_tool_call_message(
            1,
            4,
            _make_dependent_call("d", "a"),
            _make_dependent_call("e", "f"),
            _make_dependent_call("b"),
        ),
        _make_tool_call_message(1, 5, ("f", "add", '{"n": {"$result": "a"}}')),
        *(_make_tool_result_message(1, 6, call_id) for call_id in "def"),
        _make_tool_result_message(2, 0, "c"),
        _make_tool_call_message(
            2,
            1,
            _make_dependent_call("x", "y"),
            _make_dependent_call("y", "x"),
            ("z", "add", '{"n": "2"}'),
        ),
        *(_make_tool_result_message(2, 2, call_id) for call_id in "xyz"),
        _make_tool_call_message(None, 0, None, (None, None, "{")),
        _make_tool_result_message(None, None, None),
    ]
    records = format_chats(
        add_conflicting_columns(make_df(spark, _TOOL_MESSAGES_SCHEMA, rows), "json"),
        _TOOL_SCHEMAS,
    ).collect()
    summaries = {
        conv_id: [
            " ".join(
                [event["type"], event.get("id") or "-", *event.get("problems", [])]
            )
            for event in events
        ]
        for conv_id, events in _group_events_by_conversation(records).items()
    }
    assert summaries[1] == [
        *(
            "message -",
            "call a",
            "result a",
            "call b",
            "result b",
            "call c missing_result",
        ),
        "result a duplicate_result",
        *("message -", "call d", "result d", "call e unmet_dependency", "result e"),
        *("call b duplicate_call", "message -", "call f", "result f"),
    ]
    assert summaries[2] == [
        *(
            "result c orphan_result",
            "message -",
            "call z invalid_arguments $.n: type",
            "result z",
        ),
        *("call x dependency_cycle", "result x", "call y dependency_cycle", "result y"),
    ]
    assert summaries[None] == [
        "message -",
        "call - unknown_tool malformed_arguments missing_id",
        "result - missing_id",
    ]
    (record,) = (row for row in records if row.conv_id == 1)
    assert (record.n_events, record.n_calls, record.n_linked) == (16, 7, 5)
    expected_call = (
        '{"arguments":{"n":2},"id":"a","name":"add","role":"assistant","type":"call"}'
    )
    assert expected_call in record.json


def test_splits_large_conversation_into_bounded_parts(spark, strained):
    rng, rows = random.Random(1), []
    for i in range(150):
        call_ids = [f"{i}-{j}" for j in range(4)]
        calls = [
            _make_dependent_call(call_id, *rng.sample(call_ids[:j], j // 2))
            for j, call_id in enumerate(call_ids)
        ]
        rows.append(
            _make_tool_call_message(1, max(i, 100) * 5000, *rng.sample(calls, 4))
        )
        rows += [
            _make_tool_result_message(1, rng.randrange(10**6), call_id)
            for call_id in call_ids
        ]
    with recorded_writes() as writes:
        chats_df = format_chats(
            make_df(spark, _TOOL_MESSAGES_SCHEMA, rows),
            _TOOL_SCHEMAS,
            events_per_record=100,
        )
    assert_scalable(chats_df, *writes)
    records = chats_df.collect()
    assert sorted(row.n_events for row in records) == [50] + [100] * 13
    tool_events = [
        event
        for event in _group_events_by_conversation(records)[1]
        if event["type"] != "message"
    ]
    completed_ids = set()
    for call, result in zip(tool_events[::2], tool_events[1::2]):
        assert {
            dependency["$result"] for dependency in call["arguments"]["of"]
        } <= completed_ids
        assert (result["type"], result["id"]) == (
            "result",
            call["id"],
        ) and "problems" not in call
        completed_ids.add(call["id"])


def test_deduplicates_messages_when_most_rows_are_duplicates(spark, strained):
    hot_key_rows = [
        (1, 0, "user", "hi"),
        _make_tool_call_message(1, 1, _make_dependent_call("a")),
        _make_tool_result_message(1, 2, "a"),
    ]
    other_rows = [(conv_id, 0, "user", "hi") for conv_id in range(2, 20)]
    expected_df = format_chats(
        make_df(spark, _TOOL_MESSAGES_SCHEMA, hot_key_rows + other_rows), _TOOL_SCHEMAS
    )
    actual_df = format_chats(
        make_df(spark, _TOOL_MESSAGES_SCHEMA, 400 * hot_key_rows + 3 * other_rows),
        _TOOL_SCHEMAS,
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_texts_are_shuffled_and_sorted_once(spark):
    messages_df = make_df(
        spark,
        _TOOL_MESSAGES_SCHEMA,
        2
        * [
            _make_tool_call_message(1, 1, _make_dependent_call("a")),
            _make_tool_result_message(1, 2, "a"),
        ],
    )
    with recorded_writes() as writes:
        chats_df = format_chats(messages_df, _TOOL_SCHEMAS)
    assert not any({"text", "body"} & shuffled_columns(df) for df in writes)
    assert (
        len(
            [
                exchange
                for exchange in find_plan_operators(chats_df, "Exchange")
                if "turn" not in exchange
            ]
        )
        == 1
    )
    assert len(find_plan_operators(chats_df, "Sort ")) == 1


def test_plain_chats_do_not_require_tool_columns(spark):
    long_text = 'é"\n' * 200_000
    rows = [(1, None, None, None), (1, 1, "assistant", long_text), (1, 0, "user", "")]
    messages_df = make_df(spark, _PLAIN_MESSAGES_SCHEMA, rows)
    expected_messages = [("user", ""), ("assistant", long_text), (None, None)]
    events = [
        {"content": text, "role": role, "type": "message"}
        for role, text in expected_messages
    ]
    assert_rows_equal(
        format_chats(messages_df, {}),
        [(1, 0, 3, 0, 0, [], canonical({"events": events}))],
    )


def test_empty_input_returns_no_records(spark):
    assert format_chats(
        make_df(spark, _TOOL_MESSAGES_SCHEMA, []), _TOOL_SCHEMAS
    ).isEmpty()
