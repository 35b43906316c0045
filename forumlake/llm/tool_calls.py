"""Convert chat logs with tool use into ordered, validated, canonical JSON.

A log is a table of turns `(conv_id, turn, role, text)`. For two roles, the text is a JSON object:

- `tool_call`: `{"id": …, "name": …, "arguments": …, "after": [ids of the calls it depends on]}`.
  The arguments are an object or a JSON-encoded string of one, and `after` is optional.
- `tool_result`: `{"id": the id of its call, "content": any value}`.

Turns are logged in arrival order, so results may be out of order, and a call may precede its
dependencies. No step collects a conversation into a single task, so its length is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.call_order import CYCLE_DEPTH, order_calls_by_dependency
from forumlake.llm.json_numbers import (
    clamp_overflowing_numbers,
    quote_unsafe_numbers,
    unsealed,
)
from forumlake.llm.json_schema import parse_schema, find_violations
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize

CALL_ROLE = "tool_call"
RESULT_ROLE = "tool_result"

_MAX_LONG = 2**63 - 1
_BLOCK_TURN_BITS = 10
_JSON_OMIT_NULLS = {"ignoreNullFields": "true"}


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return `(conv_id, position, turn, role, call_id, tool, problems, json, is_last)` per message.

    `position` is zero-based within each conversation. Messages stay in turn order, except that a
    call moves after its dependencies, and a result directly after its call. `json` has sorted keys,
    no whitespace and no top-level null fields, so equal messages are byte-identical. Numbers that
    Spark can't represent exactly keep their original literal. Invalid messages are never dropped;
    `problems` lists their validation errors:

    - `malformed`: a call or result isn't a JSON object with an id. It is kept as plain content.
    - `repeated_id`: the id duplicates an earlier one with the same role in the conversation.
    - `no_call`, `no_result`, `unknown_dependency`, `unknown_tool`: that counterpart is missing.
    - `circular_dependency`: the call is in a cycle or depends on one, and is ordered with it.
    - `unreadable_arguments`, or schema violations such as `required:$.query`.

    Rows are deduplicated, and other columns are ignored. A null `conv_id` is treated as a regular
    key, null turns sort last, and a hash of role and text breaks ties. A null role or text is
    omitted from the JSON. Texts may be of any length. Empty input produces empty output.

    Args:
        tools: `(name, parameters)`, with the JSON Schema of each tool's arguments. If a name has
            multiple schemas, the first in sort order is used.
    """
    with prompt_shuffle_cleanup(turns.sparkSession):
        messages = materialize(_parse_turns(turns))
        calls = materialize(
            _first_message_per_link(
                messages, CALL_ROLE, F.min_by("after", "place").alias("after")
            )
        )
        results = _first_message_per_link(messages, RESULT_ROLE).toDF(
            "link", "result_place"
        )
        links = materialize(
            _order_by_dependencies(calls).join(
                results.hint("shuffle_hash"), "link", "left"
            )
        )

        schemas = tools.groupBy(F.col("name").alias("tool")).agg(
            parse_schema(F.coalesce(F.min("parameters"), F.lit("{}"))).alias("schema")
        )
        linked = lookup_join(messages, links, "link", "left")
        validated = materialize(
            _validate_messages(
                lookup_join(linked, schemas, "tool", "left", keys_like=messages)
            )
        )
    return _number_messages(validated).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "call_id",
        "tool",
        "problems",
        "json",
        "is_last",
    )


def build_transcripts(messages: DataFrame, messages_per_part: int = 512) -> DataFrame:
    """Aggregate messages into `(conv_id, part, n_messages, n_calls, problems, json, continues)`.

    `json` is `{"messages":[…]}`. Conversations with more than `messages_per_part` linked messages
    are split into parts to bound row size; `continues` is true for all but the last. A part that
    would end on a call also includes that call's result.
    """
    ordered_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    problems = F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems"))))
    is_matched_result = F.col("role").eqNullSafe(RESULT_ROLE) & (
        F.size("problems") == 0
    )
    part = F.floor(
        (F.col("position") - is_matched_result.cast("int")) / messages_per_part
    )
    return messages.groupBy("conv_id", part.alias("part")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL_ROLE).alias("n_calls"),
        problems.alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered_json, ","), F.lit("]}")
        ).alias("json"),
        (~F.bool_or("is_last")).alias("continues"),
    )


def _link(conv_id: Column, call_id: Column) -> Column:
    return F.when(
        call_id.isNotNull(),
        F.struct(conv_id.alias("conv_id"), call_id.alias("call_id")),
    )


def _parse_turns(turns: DataFrame) -> DataFrame:
    def get_field(name: str, data_type: str, *roles: str) -> Column:
        return F.when(
            F.col("role").isin(*roles),
            F.try_variant_get("payload", f"$.{name}", data_type),
        )

    call_id = unsealed(get_field("id", "string", CALL_ROLE, RESULT_ROLE))
    payload = F.when(
        F.col("role").isin(CALL_ROLE, RESULT_ROLE),
        F.try_parse_json(quote_unsafe_numbers(F.col("text"))),
    )
    turn = F.coalesce(F.col("turn"), F.lit(_MAX_LONG))
    dependency_ids = F.array_distinct(
        F.array_compact(get_field("after", "array<string>", CALL_ROLE))
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("payload", payload)
        .select(
            *("conv_id", "turn", "role"),
            F.when(call_id.isNull(), F.col("text")).alias("text"),
            F.struct(turn.alias("turn"), F.xxhash64("role", "text").alias("tie")).alias(
                "place"
            ),
            _link(F.col("conv_id"), call_id).alias("link"),
            unsealed(get_field("name", "string", CALL_ROLE)).alias("tool"),
            unsealed(get_field("arguments", "string", CALL_ROLE)).alias("arguments"),
            F.sort_array(F.transform(dependency_ids, unsealed)).alias("after"),
            F.to_json(get_field("content", "variant", RESULT_ROLE)).alias("content"),
        )
    )


def _first_message_per_link(
    messages: DataFrame, role: str, *extra_aggs: Column
) -> DataFrame:
    messages_with_id = messages.where(
        (F.col("role") == role) & F.col("link").isNotNull()
    )
    return messages_with_id.groupBy("link").agg(
        F.min("place").alias("place"), *extra_aggs
    )


def _order_by_dependencies(calls: DataFrame) -> DataFrame:
    dependencies = calls.select("link", "place", F.explode("after").alias("id"))
    dependency_key = _link(F.col("link.conv_id"), F.col("id"))
    return order_calls_by_dependency(
        calls.drop("after"), dependencies.withColumn("needs", dependency_key).drop("id")
    )


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Compute each message's sort key `rank`, validation errors and canonical JSON."""
    log_position = F.col("place")
    has_call_id = F.col("link").isNotNull()
    is_call, is_result = (
        has_call_id & (F.col("role") == role) for role in (CALL_ROLE, RESULT_ROLE)
    )
    is_first = log_position == F.when(is_call, F.col("call_place")).otherwise(
        F.col("result_place")
    )
    arguments_json = F.when(is_call, F.coalesce("arguments", F.lit("{}")))
    arguments = F.try_parse_json(quote_unsafe_numbers(arguments_json))

    error_conditions = {
        "malformed": F.col("role").isin(CALL_ROLE, RESULT_ROLE) & ~has_call_id,
        "repeated_id": ~is_first,
        "no_call": is_result & F.isnull("call_place"),
        "no_result": is_call & F.isnull("result_place"),
        "unknown_dependency": is_call & is_first & F.col("is_dangling"),
        "circular_dependency": is_call & is_first & (F.col("depth") == CYCLE_DEPTH),
        "unknown_tool": is_call & F.isnull("schema"),
        "unreadable_arguments": is_call & arguments.isNull(),
    }
    violations = F.when(
        arguments.isNotNull(),
        find_violations(clamp_overflowing_numbers(arguments_json), F.col("schema")),
    )
    problems = F.concat(
        F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in error_conditions.items()
                )
            )
        ),
        F.coalesce(violations, F.array()),
    )
    sort_key = F.struct(
        F.when(is_first, F.col("slot")).otherwise(log_position).alias("slot"),
        F.zeroifnull(F.when(is_first, F.col("depth"))).alias("depth"),
        F.when(is_first, F.col("call_place")).alias("call_place"),
        is_result.alias("is_result"),
    )
    canonical = F.struct(
        F.when(is_call & (F.size("after") > 0), F.col("after")).alias("after"),
        F.coalesce(arguments, arguments_json.cast("variant")).alias("arguments"),
        F.coalesce(F.col("text").cast("variant"), F.parse_json("content")).alias(
            "content"
        ),
        F.col("link.call_id").alias("id"),
        F.when(is_call, F.col("tool")).alias("name"),
        "role",
    )
    return messages.select(
        *("conv_id", "turn", "role", "link.call_id", "tool"),
        sort_key.alias("rank"),
        problems.alias("problems"),
        F.to_json(canonical, _JSON_OMIT_NULLS).alias("json"),
    ).withColumn("json", unsealed(F.col("json")))


def _number_messages(messages: DataFrame) -> DataFrame:
    """Assign positions from row numbers within blocks of turns, plus cumulative block offsets."""
    block_index = F.shiftright("rank.slot.turn", _BLOCK_TURN_BITS).alias("span")
    with_blocks = messages.withColumn("block", F.struct("conv_id", block_index))
    conv_window = Window.partitionBy("block.conv_id")
    block_offset = F.sum("count").over(conv_window.orderBy("block.span")) - F.col(
        "count"
    )
    offsets = (
        with_blocks.groupBy("block")
        .count()
        .select(
            "block",
            block_offset.alias("offset"),
            F.sum("count").over(conv_window).alias("length"),
        )
    )
    block_row_number = F.row_number().over(Window.partitionBy("block").orderBy("rank"))
    return (
        with_blocks.join(offsets, "block")
        .withColumn("position", F.col("offset") + block_row_number - 1)
        .withColumn("is_last", F.col("position") == F.col("length") - 1)
    )
