"""Format chat logs as canonical JSON records, with each tool call followed by its result.

Each message and each tool call is an *event*. Calls and results are hash-joined on conversation and
call ID, so a result may appear anywhere in the log. An argument `{"$result": ID}` declares a
dependency on another call. Calls within a message are sorted topologically, and any other
dependency must refer to an earlier message. Invalid events are flagged rather than dropped.

Plain messages are shuffled only once, by conversation, and are deduplicated in that same shuffle.
"""

import heapq
import json
from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    posexplode,
    rank,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from beatbook.llm import json_values
from beatbook.llm.json_values import Schema, canonical
from beatbook.llm.rows import null_safe_key
from beatbook.operators.running import (
    integer_range_buckets,
    running,
    with_hot_key_range_buckets,
)
from beatbook.operators.skew import find_hot_keys, join_lookup, sample_rows
from beatbook.workspace import materialize

REFERENCE_KEY = "$result"
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

_STRING_LIST_TYPE = pa.list_(pa.string())
_CHECKED_CALL_TYPE = pa.struct(
    [(name, pa.string()) for name in ("id", "name", "body")]
    + [("needs", _STRING_LIST_TYPE), ("problems", _STRING_LIST_TYPE)]
)
_CALL_KEYS = ["conversation", "id"]
_POSITION_COLUMNS = ["turn", "digest", "step"]
_EVENT_KEYS = ["conversation", *_POSITION_COLUMNS]
_LAST_TURN = 2**63 - 1


def _validate_call(call: dict, tools: Mapping[str, Schema]) -> dict:
    """Return the call with its canonical arguments (`body`), dependencies (`needs`) and `problems`."""
    problems = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError:
        body, problems = canonical(call["arguments"]), [
            *problems,
            "malformed_arguments",
        ]
        return call | {"body": body, "needs": [], "problems": problems}

    def is_reference(value: object) -> bool:
        return (
            isinstance(value, dict)
            and isinstance(value.get(REFERENCE_KEY), str)
            and len(value) == 1
        )

    violations = json_values.find_violations(
        arguments, tools.get(call["name"], True), exempt=is_reference
    )
    problems += [f"invalid_arguments {violation}" for violation in violations]
    dependencies = {
        value[REFERENCE_KEY]
        for value in filter(is_reference, json_values.walk_values(arguments))
    }
    return call | {
        "body": canonical(arguments),
        "needs": sorted(dependencies),
        "problems": problems,
    }


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort calls with Kahn's algorithm, breaking ties by input order.

    Calls blocked by a dependency cycle are flagged and placed last, in input order.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = TopologicalSorter()
    for index, call in enumerate(calls):
        graph.add(
            index,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
    with suppress(CycleError):
        graph.prepare()
    order, ready = [], sorted(graph.get_ready())
    while ready:
        order.append(heapq.heappop(ready))
        graph.done(order[-1])
        for index in graph.get_ready():
            heapq.heappush(ready, index)
    blocked = sorted(set(range(len(calls))) - set(order))
    for index in blocked:
        calls[index]["problems"].append("dependency_cycle")
    return [calls[index] for index in order + blocked]


def _validate_calls(messages: pa.Array, tools: Mapping[str, Schema]) -> pa.Array:
    validated = [
        (
            _topological_sort([_validate_call(call, tools) for call in calls if call])
            if calls
            else []
        )
        for calls in messages.to_pylist()
    ]
    return pa.array(validated, pa.list_(_CHECKED_CALL_TYPE))


def _explode_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode each message into events: the message itself at step 0, then its tool calls."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name)
            if name in messages.columns
            else lit(None).cast(data_type).alias(name)
        )

    payload_columns = [
        make_valid_utf8("role").alias("role"),
        make_valid_utf8("text").alias("text"),
        column_or_null("tool_calls", TOOL_CALLS_SCHEMA),
        column_or_null("tool_call_id", "string"),
    ]
    keyed = messages.select(
        null_safe_key("conv_id").alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(_LAST_TURN)).alias("turn"),
        xxhash64(to_json(struct(*payload_columns))).alias("digest"),
        *payload_columns,
    )

    return_type = from_arrow_type(pa.list_(_CHECKED_CALL_TYPE))
    calls = arrow_udf(lambda batch: _validate_calls(batch, tools), return_type)(
        "tool_calls"
    )
    empty = array().cast("array<string>")
    message_event = struct("tool_call_id", lit(None), "text", empty, empty).cast(
        return_type.elementType
    )
    is_result = col("tool_call_id").isNotNull() | (col("role") == "tool")
    kind = when(col("step") > 0, "call").when(is_result, "result").otherwise("message")
    return keyed.select(
        "*", posexplode(array_prepend(calls, message_event)).alias("step", "event")
    ).select(*_EVENT_KEYS, kind.alias("kind"), "role", "event.*")


def _deduplicate_skewed_events(events: DataFrame) -> DataFrame:
    """Deduplicate hot event keys early so their duplicates do not overload a single task."""
    hot_keys = find_hot_keys(sample_rows(events), _EVENT_KEYS)
    if not hot_keys:
        return events
    hot_events, other_events = hot_keys.split(events)
    return other_events.union(hot_events.dropDuplicates(_EVENT_KEYS))


def _links(events: DataFrame) -> DataFrame:
    """Return the positions of the first `call` and first `result` per conversation and call ID."""

    def get_first_positions(kind: str) -> DataFrame:
        events_with_id = events.where((col("kind") == kind) & col("id").isNotNull())
        return events_with_id.groupBy(*_CALL_KEYS).agg(
            F.min(struct(*_POSITION_COLUMNS)).alias(kind)
        )

    return materialize(
        join_lookup(
            get_first_positions("call"),
            get_first_positions("result"),
            _CALL_KEYS,
            "left",
        ),
        "tool-links",
    )


def _find_unmet_dependencies(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the event keys of calls that depend on a call not found in any earlier message."""
    dependencies = events.select(*_EVENT_KEYS, explode("needs").alias("id"))
    return (
        join_lookup(dependencies, links.drop("result"), _CALL_KEYS, "left")
        .where(col("call").isNull() | (col("call") > struct(*_POSITION_COLUMNS)))
        .select(*_EVENT_KEYS, lit("unmet_dependency").alias("unmet"))
        .distinct()
    )


def _position_events(events: DataFrame) -> DataFrame:
    """Flag link and dependency problems, and move each linked result directly after its call."""
    links = _links(events)
    position = struct(*_POSITION_COLUMNS)
    is_call = col("kind") == "call"
    is_linked = col("is_linked")
    problem = (
        when(col("id").isNull(), "missing_id")
        .when(is_call & (position != col("call")), "duplicate_call")
        .when(is_call & col("result").isNull(), "missing_result")
        .when(~is_call & col("call").isNull(), "orphan_result")
        .when(~is_call & ~is_linked, "duplicate_result")
    )
    new_position = when(is_linked, col("call")).otherwise(position)
    linked = join_lookup(events.where("kind != 'message'"), links, _CALL_KEYS, "left")
    tool_events = (
        join_lookup(
            linked, _find_unmet_dependencies(events, links), _EVENT_KEYS, "left"
        )
        .withColumn("is_linked", position.eqNullSafe(col("result")))
        .withColumn(
            "problems", concat("problems", array_compact(array(problem, "unmet")))
        )
        .withColumns({name: new_position[name] for name in _POSITION_COLUMNS})
        .drop("call", "result", "unmet")
    )
    message_events = events.where("kind = 'message'").withColumn(
        "is_linked", lit(False)
    )
    return message_events.unionByName(tool_events).drop("needs")


def _deduplicate_events(
    events: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    """Keep one event per partition and sort key, sharing the shuffle and sort used for numbering."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    is_first = row_number().over(window) == rank().over(window)
    return events.withColumn("is_first", is_first).where("is_first").drop("is_first")


def _event_to_entry(event: dict) -> dict:
    entry = {"role": event["role"], "type": event["kind"]}
    if event["kind"] == "call":
        entry |= {"name": event["name"], "arguments": json.loads(event["body"])}
    else:
        entry["content"] = event["body"]
    if event["kind"] != "message":
        entry["id"] = event["id"]
    if event["problems"]:
        entry["problems"] = event["problems"]
    return entry


def _serialize(records: pa.Array) -> pa.Array:
    json_strings = [
        canonical({"events": list(map(_event_to_entry, events.as_py()))})
        for events in records
    ]
    return pa.array(json_strings, pa.string())


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], events_per_record: int = 1000
) -> DataFrame:
    """Format each conversation as a row of `conv_id`, `part`, counts, distinct `problems` and `json`.

    `messages` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls` (see
    `TOOL_CALLS_SCHEMA`) and `tool_call_id`, which links a result to its call. `tools` maps each tool
    name to the JSON Schema of its arguments. Conversations with more than `events_per_record`
    events are split into multiple parts, so no task has to hold an entire one.

    Duplicate rows are removed. Distinct messages in the same turn are ordered by hash, and null
    turns sort last. Messages with a null `conv_id` form a single conversation. Null roles and texts
    are preserved, and null arguments default to `{}`. If several calls or results share an ID, only
    the first call and the first result are linked.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    events = _deduplicate_skewed_events(
        materialize(_explode_events(messages, tools), "chat-events")
    )
    bucket_levels = [
        *integer_range_buckets("turn"),
        col("turn"),
        shiftright("digest", 48),
    ]
    bucketed, bucket_columns = with_hot_key_range_buckets(
        _position_events(events), sample_rows(events), ["conversation"], bucket_levels
    )
    order_by = [*_POSITION_COLUMNS, "is_linked"]
    deduplicated = _deduplicate_events(
        bucketed, ["conversation", *bucket_columns], order_by
    )
    numbered = running(
        deduplicated,
        ["conversation"],
        bucket_columns,
        order_by,
        totals={"position": lit(1)},
    )

    event = struct("position", "kind", "role", "id", "name", "body", "problems")
    part = floor(col("position") / events_per_record)
    problem_codes = transform(
        flatten("events.problems"), lambda problem: split(problem, " ")[0]
    )
    return (
        numbered.groupBy("conversation", part.alias("part"))
        .agg(
            count("*").alias("n_events"),
            count_if(col("kind") == "call").alias("n_calls"),
            count_if("is_linked").alias("n_linked"),
            sort_array(collect_list(event)).alias("events"),
        )
        .select(
            col("conversation.value").alias("conv_id"),
            *("part", "n_events", "n_calls", "n_linked"),
            sort_array(array_distinct(problem_codes)).alias("problems"),
            arrow_udf(_serialize, "string")("events").alias("json"),
        )
    )
