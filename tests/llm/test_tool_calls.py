"""Tests for tool call linking, dependency ordering, validation and canonical JSON output.

All chat turns are synthetic.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from forumlake.llm import call_order
from forumlake.llm.jobs import SCHEMAS
from forumlake.llm.json_schema import parse_schema, find_violations
from forumlake.llm.tool_calls import (
    CALL_ROLE,
    RESULT_ROLE,
    link_tool_calls,
    build_transcripts,
)
from tests.llm.corpus import with_extra_columns
from tests.support import make_df

FIND_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string"},
        "limit": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["fast", 2, None]},
        "note": {"type": ["string", "null"]},
        "filters": {
            "type": "array",
            "items": {"required": ["on"], "additionalProperties": {"type": "boolean"}},
        },
    },
}


def make_tool_call(id, *dependencies, name="any", arguments=None) -> tuple[str, str]:
    return CALL_ROLE, json.dumps(
        {"name": name, "id": id, "arguments": arguments, "after": dependencies}
    )


def result(id, content="ok") -> tuple[str, str]:
    return RESULT_ROLE, json.dumps({"id": id, "content": content})


def run_link_tool_calls(spark, rows: list[tuple]):
    tools = [
        ("find", json.dumps(FIND_TOOL_SCHEMA)),
        ("any", "{}"),
        ("any", "{}"),
        (None, None),
    ]
    turns_df = with_extra_columns(
        make_df(spark, rows, SCHEMAS["conversations"]), "link", "json"
    )
    return link_tool_calls(
        turns_df, make_df(spark, tools, "name string, parameters string")
    )


def make_conversation(conv_id, *messages: tuple) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_reports_schema_violations_at_any_depth(spark):
    cases = {
        '{"query":"a","limit":9.0,"mode":2,"note":null,"filters":[{"on":true}]}': [],
        '{"query":"a","mode":null,"limit":1}': [],
        "{}": ["required:$.query"],
        '["query"]': ["type:$"],
        '{"query":7,"limit":"3"}': ["type:$.limit", "type:$.query"],
        '{"query":null,"limit":1.5,"note":0}': [
            "type:$.limit",
            "type:$.note",
            "type:$.query",
        ],
        '{"query":"","limit":0,"mode":"2"}': ["enum:$.mode", "minimum:$.limit"],
        '{"query":"","limit":10,"a.b":null}': ["maximum:$.limit", "unexpected:$.a.b"],
        '{"query":"","filters":[{"on":1},{}]}': [
            "required:$.filters[1].on",
            "type:$.filters[0].on",
        ],
    }
    values_df = make_df(spark, [(value,) for value in cases], "value string")
    schema = parse_schema(F.lit(json.dumps(FIND_TOOL_SCHEMA)))
    violations_df = values_df.select("value", find_violations(F.col("value"), schema))
    assert dict(violations_df.collect()) == cases


def test_bounds_apply_per_type_and_unsupported_constraints_are_reported(spark):
    length_schema = {"minLength": 2, "maxLength": 3, "minItems": 1, "maxItems": 2}
    range_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
    cases = [
        (length_schema, "😀😀😀", []),
        (length_schema, "😀", ["minLength:$"]),
        (length_schema, "[1,2,3]", ["maxLength:$"]),
        (length_schema, ["long", "words"], []),
        (length_schema, [], ["minItems:$"]),
        (length_schema, [1, 2, 3], ["maxItems:$"]),
        (length_schema, 12345, []),
        (range_schema, 0.5, []),
        (range_schema, 0, ["exclusiveMinimum:$"]),
        (range_schema, 1, ["exclusiveMaximum:$"]),
        (range_schema, "1", []),
        ({"const": {"a": 1, "b": None}}, {"b": None, "a": 1}, []),
        ({"const": None}, 0, ["const:$"]),
        ({"items": {"$ref": "#/$defs/tag"}}, ["a"], ["unchecked:$[0]"]),
        ({"description": "not", "properties": {"pattern": True}}, {"pattern": "("}, []),
    ]
    rows = [(n, *map(json.dumps, case[:2])) for n, case in enumerate(cases)]
    values_df = make_df(spark, rows, "n int, schema string, value string")
    violations_df = values_df.select(
        "n", find_violations(F.col("value"), parse_schema(F.col("schema")))
    )
    assert dict(violations_df.collect()) == {
        n: violations for n, (_, _, violations) in enumerate(cases)
    }


def test_transcript_is_serialized_as_canonical_json(spark):
    raw_call = '{ "name":"find", "id":"b", "after":["a","a"],'
    raw_call += ' "arguments":"{\\"query\\": \\"\\\\u00e9\\", \\"limit\\": 2}"}'
    rows = make_conversation(
        1,
        ("user", 'say "hi"\n'),
        result("a", {"z": [1.50, None], "y": {"b": 1, "a": 2}}),
        (CALL_ROLE, raw_call),
        make_tool_call("a"),
        ("assistant", "done"),
        result("b"),
    )
    (transcript,) = build_transcripts(run_link_tool_calls(spark, rows * 2)).collect()
    assert transcript[:5] == (1, 0, 6, 2, [])
    assert transcript.json == (
        '{"messages":[{"content":"say \\"hi\\"\\n","role":"user"},'
        '{"arguments":{},"id":"a","name":"any","role":"tool_call"},'
        '{"content":{"y":{"a":2,"b":1},"z":[1.5,null]},"id":"a","role":"tool_result"},'
        '{"after":["a"],"arguments":{"limit":2,"query":"é"},"id":"b","name":"find",'
        '"role":"tool_call"},'
        '{"content":"ok","id":"b","role":"tool_result"},'
        '{"content":"done","role":"assistant"}]}'
    )


def test_invalid_messages_are_retained_and_flagged(spark):
    cases = [
        (make_tool_call("twice"), []),
        (
            make_tool_call("twice", name="find", arguments={"query": "q"}),
            ["repeated_id"],
        ),
        (result("twice"), []),
        (result("twice", "again"), ["repeated_id"]),
        (result("elsewhere"), ["no_call"]),
        (
            make_tool_call("lonely", "ghost", name="nope"),
            ["no_result", "unknown_dependency", "unknown_tool"],
        ),
        (
            make_tool_call("bad", name="find", arguments="{oops"),
            ["no_result", "unreadable_arguments"],
        ),
        (make_tool_call("short", name="find"), ["no_result", "required:$.query"]),
        (make_tool_call("self", "self"), ["no_result", "circular_dependency"]),
        (make_tool_call("hen", "egg"), ["no_result", "circular_dependency"]),
        (make_tool_call("egg", "hen"), ["no_result", "circular_dependency"]),
        ((CALL_ROLE, '{"id": "cut'), ["malformed"]),
        ((CALL_ROLE, "[" * 5000), ["malformed"]),
        ((RESULT_ROLE, None), ["malformed"]),
        (make_tool_call(None), ["malformed"]),
        ((None, None), []),
        (("user", ""), []),
        (("user", "long " * 200_000), []),
    ]
    rows = make_conversation(None, *(message for message, _ in cases))
    rows += [
        (None, None, "user", "tied"),
        (None, None, "user", "too"),
        (2, 0, *make_tool_call("elsewhere")),
    ]
    actual = (
        run_link_tool_calls(spark, rows)
        .where("conv_id IS NULL")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in actual] == list(range(len(cases) + 2))
    assert [row.turn for row in actual[-2:]] == [None, None]
    assert {row.turn: row.problems for row in actual[:-2]} == dict(
        enumerate(p for _, p in cases)
    )
    assert all(isinstance(json.loads(row.json), dict) for row in actual)


def test_calls_are_sorted_in_topological_order(spark, no_broadcast):
    rng = random.Random(7)
    layers = [[f"{level}-{n}" for n in range(30)] for level in range(4)]
    graph = {
        id: rng.sample(layers[level - 1], 2) + ["0-0"] if level else []
        for level, layer in enumerate(layers)
        for id in layer
    }
    messages = [make_tool_call(id, *deps) for id, deps in graph.items()] + [
        result(id) for id in graph
    ]
    messages += [("user", str(n)) for n in range(60)]
    rng.shuffle(messages)
    linked_df = run_link_tool_calls(
        spark, [(1, 40 * turn, *message) for turn, message in enumerate(messages)]
    )
    parts = build_transcripts(linked_df, 128).orderBy("part").collect()
    assert [(part.problems, part.continues) for part in parts] == [
        ([], n < 2) for n in range(3)
    ]
    assert sum(part.n_messages for part in parts) == len(messages)
    assert all(abs(part.n_messages - 128) <= 1 for part in parts[:2])

    actual = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    positions = {
        (message["role"], message.get("id")): n for n, message in enumerate(actual)
    }
    assert all(
        positions[RESULT_ROLE, id] == positions[CALL_ROLE, id] + 1 for id in graph
    )
    assert all(
        positions[RESULT_ROLE, dep] < positions[CALL_ROLE, id]
        for id in graph
        for dep in graph[id]
    )
    user_texts = [text for role, text in messages if role == "user"]
    assert [
        message["content"] for message in actual if message["role"] == "user"
    ] == user_texts


def reference_call_order(graph: list[list[int]]) -> list[tuple[int, bool]]:
    """Return (turn, is_circular) pairs in call order, given each turn's dependencies."""

    def find_reachable(start: int) -> set[int]:
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(graph[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return visited

    effective_turns = [max(find_reachable(n)) for n in range(len(graph))]
    depths: dict[int, int] = {}
    for _ in graph:
        for n, deps in enumerate(graph):
            dep_depths = [
                depths.get(dep)
                for dep in deps
                if effective_turns[dep] == effective_turns[n]
            ]
            if None not in dep_depths:
                depths[n] = max(dep_depths, default=-1) + 1
    order = sorted(
        range(len(graph)),
        key=lambda n: (effective_turns[n], depths.get(n, len(graph)), n),
    )
    return [(n, n not in depths) for n in order]


def test_random_graphs_and_reversed_chain_converge_to_reference_order_in_few_passes(
    spark, monkeypatch
):
    rng = random.Random(3)
    calls = range(12)
    graphs = [
        [rng.sample(calls, rng.choice([0, 1, 1, 2])) for _ in calls] for _ in range(60)
    ]
    graphs += [[[n + 1] for n in range(199)] + [[]], [[]] + [[n] for n in range(199)]]
    rows = [
        (conv_id, n, *make_tool_call(str(n), *map(str, deps)))
        for conv_id, graph in enumerate(graphs)
        for n, deps in enumerate(graph)
    ]
    passes = []
    original_fn = call_order.materialize_measured
    monkeypatch.setattr(
        call_order,
        "materialize_measured",
        lambda *a, **k: passes.append(1) or original_fn(*a, **k),
    )
    actual = run_link_tool_calls(spark, rows).orderBy("conv_id", "position").collect()
    expected = [entry for graph in graphs for entry in reference_call_order(graph)]
    assert [
        (row.turn, "circular_dependency" in row.problems) for row in actual
    ] == expected
    assert len(passes) <= 20


def test_transcript_is_not_split_between_call_and_result(spark):
    rows = make_conversation(
        1,
        ("user", "hi"),
        make_tool_call("a"),
        result("a"),
        make_tool_call("b"),
        result("b"),
    )
    parts = (
        build_transcripts(run_link_tool_calls(spark, rows), 2).orderBy("part").collect()
    )
    assert [(p.part, p.n_messages, p.continues) for p in parts] == [
        (0, 3, True),
        (1, 2, False),
    ]


def test_preserves_numeric_literals_beyond_double_range_or_precision(spark):
    big_int = "1234567890" * 4 + "12"
    numbers = (
        f'[1e400, -{big_int}, 1.2345678901234567890e5, 2.5e-999, 1e2, "1e400", 1.50]'
    )
    expected = f'[1e400,-{big_int},1.2345678901234567890e5,2.5e-999,100,"1e400",1.5]'
    rows = make_conversation(
        1,
        (
            CALL_ROLE,
            f'{{"id": {big_int}, "name": "any", "arguments": {{"n": {numbers}}}}}',
        ),
        (RESULT_ROLE, f'{{"id": "{big_int}", "content": {numbers}}}'),
        make_tool_call("b", name="find", arguments='{"query": "q", "limit": 1e400}'),
    )
    actual = run_link_tool_calls(spark, rows).orderBy("position").collect()
    assert [row.json for row in actual] == [
        f'{{"arguments":{{"n":{expected}}},"id":"{big_int}","name":"any","role":"tool_call"}}',
        f'{{"content":{expected},"id":"{big_int}","role":"tool_result"}}',
        '{"arguments":{"limit":1e400,"query":"q"},"id":"b","name":"find","role":"tool_call"}',
    ]
    assert actual[0].problems == actual[1].problems == []
    assert "maximum:$.limit" in actual[2].problems


def test_empty_log_produces_no_transcripts(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).isEmpty()
