"""Check JSON values against JSON Schemas that are themselves data, with built-in functions only.

The keywords are those that tool definitions use, to any depth: `type`, `enum`, `const`, `required`,
`properties`, `additionalProperties`, `items`, `uniqueItems`, `pattern`, `allOf`, `anyOf`, `oneOf`,
`not`, a `$ref` into the same schema, and the bounds of numbers, strings, arrays and objects. Any
other constraint is reported as `unchecked`, so that its value doesn't pass for valid.

A fault inside an alternative only rules out that alternative. So each fault is first noted as
`scope/keyword:path`, with the path in hexadecimal. The scope is empty at the top. In an
alternative it is the note that its choice would leave on failing, followed by `#` and its number.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.llm.json_patterns import safe_regex_search

_NODES_TYPE = """array<struct<
    path: string, value: variant, schema: variant, scope: string, followed: array<string>
>>"""
_MAX_RECURSION_DEPTH = 64
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
# For each bound, the kind of value that it applies to and how it compares with one that breaks it.
_BOUNDS = {
    "minimum": ("number", operator.gt),
    "maximum": ("number", operator.lt),
    "exclusiveMinimum": ("number", operator.ge),
    "exclusiveMaximum": ("number", operator.le),
    "minLength": ("string", operator.gt),
    "maxLength": ("string", operator.lt),
    "minItems": ("array", operator.gt),
    "maxItems": ("array", operator.lt),
    "minProperties": ("object", operator.gt),
    "maxProperties": ("object", operator.lt),
}
# The other keywords by which JSON Schema constrains a value.
_UNSUPPORTED_KEYWORDS = """
    $dynamicRef if multipleOf prefixItems contains unevaluatedItems patternProperties propertyNames
    dependentRequired dependentSchemas unevaluatedProperties
""".split()


def parse_schema(schema: Column) -> Column:
    """Parse a schema's text, once for all the values that `violations` checks against it."""
    return F.struct(
        F.try_parse_json(schema).alias("root"),
        (F.regexp_count(schema, F.lit(r"\{|true|false")) + 1).alias("n_parts"),
        schema.contains('"$ref"').alias("has_references"),
    )


def find_violations(value: Column, schema: Column) -> Column:
    """Return a JSON text's sorted faults against a `parsed_schema`, such as `type:$.tags[0]`.

    The value is walked one level at a time. A reference is `unchecked` if it leads nowhere or in a
    circle, and so is what remains if references nest over 64 levels or multiply the work without
    bound. An alternative with an unchecked part counts as met, and that part is reported.
    """

    def descend(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        following = _make_state(
            F.flatten(
                F.transform(nodes, lambda node: _next_nodes(node, schema["root"]))
            ),
            F.concat(state["notes"], F.flatten(F.transform(nodes, _validate_node))),
            F.array_union(state["scopes"], nodes["scope"]),
        )
        most_nodes = (
            F.length(value).cast("long") * schema["n_parts"] * schema["n_parts"]
        )
        return F.when(F.size(nodes).between(1, most_nodes), following).otherwise(state)

    no_names = F.array().cast("array<string>")
    root = _make_node(
        F.lit("$"), F.try_parse_json(value), schema["root"], F.lit(""), no_names
    )
    nesting = (
        F.least(F.regexp_count(value, F.lit(r"[\[{]")), F.lit(_MAX_RECURSION_DEPTH)) + 1
    )
    n_levels = schema["n_parts"] * F.when(schema["has_references"], nesting).otherwise(
        1
    )
    start = _make_state(F.array(root), no_names, no_names)
    return F.aggregate(
        F.sequence(F.lit(1), n_levels), start, descend, _report_violations
    )


def _make_state(nodes: Column, notes: Column, scopes: Column) -> Column:
    return F.struct(
        nodes.cast(_NODES_TYPE).alias("nodes"),
        notes.cast("array<string>").alias("notes"),
        scopes.cast("array<string>").alias("scopes"),
    )


def _make_node(
    path: Column, value: Column, schema: Column, scope: Column, followed: Column
) -> Column:
    """Pair a value with a schema. `followed` has the references taken since reaching the value."""
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "scope": scope,
        "followed": followed,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _make_annotation(node: Column, keyword: str, path: Column | None = None) -> Column:
    path = node["path"] if path is None else path
    return F.concat(node["scope"], F.lit(f"/{keyword}:"), F.hex(path))


def _matches_keyword(note: Column, keyword: str) -> Column:
    return F.substring_index(note, "/", -1).startswith(f"{keyword}:")


def _scope_depth(note: Column) -> Column:
    return F.regexp_count(note, F.lit("/"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value a single time, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def _report_violations(state: Column) -> Column:
    """Settle the choices from the innermost outwards, and spell the faults that reach the top."""

    def choice_of(scope: Column) -> Column:
        return F.regexp_replace(scope, r"#\d+\z", "")

    def settle(notes: Column, depth: Column) -> Column:
        scopes = F.filter(state["scopes"], lambda scope: _scope_depth(scope) == depth)
        faults = F.filter(notes, lambda note: ~_matches_keyword(note, "unchecked"))
        failed = F.transform(
            faults, lambda note: F.regexp_replace(note, r"/[^/]*+\z", "")
        )

        def broken(met: Column) -> Column:
            never = F.array_except(F.transform(scopes, choice_of), met)
            twice = F.filter(met, lambda choice, place: choice == F.get(met, place - 1))
            return F.concat(
                F.filter(never, lambda choice: ~_matches_keyword(choice, "not")),
                F.filter(twice, lambda choice: _matches_keyword(choice, "oneOf")),
                F.filter(met, lambda choice: _matches_keyword(choice, "not")),
            )

        met = F.sort_array(F.transform(F.array_except(scopes, failed), choice_of))
        return F.concat(notes, _evaluate_once(met, broken))

    def spelled(note: Column) -> Column:
        keyword, path = (
            F.regexp_extract(note, r"/(\w+:)(\w*)[^/]*+\z", n) for n in (1, 2)
        )
        return F.concat(keyword, F.unhex(path).cast("string"))

    unvisited = F.transform(
        state["nodes"], lambda node: _make_annotation(node, "unchecked")
    )
    depths = F.array_remove(
        F.array_distinct(F.transform(state["scopes"], _scope_depth)), 0
    )
    notes = F.aggregate(
        F.sort_array(depths, False), F.concat(state["notes"], unvisited), settle
    )
    shown = F.filter(
        notes,
        lambda note: (_scope_depth(note) == 1) | _matches_keyword(note, "unchecked"),
    )
    return F.sort_array(F.array_distinct(F.transform(shown, spelled)))


def _get_keyword(node: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", kind)


def _members(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "map<string, variant>")


def _items(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "array<variant>")


def _member_path(node: Column, key: Column) -> Column:
    return F.concat(node["path"], F.lit("."), key)


def _json_type(spelled: Column) -> Column:
    kind = F.when(spelled == "null", "null")
    for initial, name in _TYPE_BY_FIRST_CHAR.items():
        kind = kind.when(spelled.startswith(initial), name)
    return kind.otherwise("number")


def _validate_node(node: Column) -> Column:
    spelled = F.to_json(node["value"])
    number = spelled.try_cast("double")
    types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    is_whole = (number % 1).eqNullSafe(0) & F.array_contains(types, "integer")
    choices = F.transform(
        _get_keyword(node, "enum", "array<variant>"), lambda one: F.to_json(one)
    )
    text = F.when(spelled.startswith('"'), node["value"].cast("string"))
    sizes = {
        "number": number,
        "string": F.length(text),
        "array": F.json_array_length(spelled),
        "object": F.array_size(F.map_keys(_members(node))),
    }
    pattern = _get_keyword(node, "pattern", "string")
    is_patterned = pattern.isNotNull() & text.isNotNull()
    different = F.array_distinct(
        F.transform(_items(node), lambda item: F.to_json(item))
    )
    keywords = F.map_keys(
        F.try_variant_get(node["schema"], "$", "map<string, variant>")
    )
    broken = {
        "unchecked": F.exists(keywords, lambda name: name.isin(_UNSUPPORTED_KEYWORDS))
        | (is_patterned & safe_regex_search(pattern, F.lit("")).isNull()),
        "pattern": is_patterned & ~safe_regex_search(pattern, text),
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"),
            F.array_size(different) < sizes["array"],
        ),
        "unexpected": F.to_json(node["schema"]) == "false",
        "type": ~(F.array_contains(types, _json_type(spelled)) | is_whole),
        "enum": ~F.array_contains(choices, spelled),
        "const": F.to_json(_get_keyword(node, "const", "variant")) != spelled,
    }
    for name, (kind, breaks) in _BOUNDS.items():
        broken[name] = breaks(_get_keyword(node, name, "double"), sizes[kind])
    own = (F.when(test, _make_annotation(node, name)) for name, test in broken.items())
    absent = F.array_except(
        _get_keyword(node, "required", "array<string>"), F.map_keys(_members(node))
    )
    missing = F.transform(
        absent, lambda key: _make_annotation(node, "required", _member_path(node, key))
    )
    return F.array_compact(F.concat(F.array(*own), F.coalesce(missing, F.array())))


def _next_nodes(node: Column, root: Column) -> Column:
    """Return what has to be checked next, leaving out the values that no schema speaks of."""
    following = F.concat(_children(node), *_expand_subschemas(node, root))
    return F.filter(following, lambda one: one["schema"].isNotNull())


def _children(node: Column) -> Column:
    """Pair a value's members or items with their schemas."""

    def child(path: Column, value: Column, schema: Column) -> Column:
        return _make_node(
            path, value, schema, node["scope"], F.array().cast("array<string>")
        )

    def member(entry: Column) -> Column:
        properties = _get_keyword(node, "properties", "map<string, variant>")
        listed = F.try_element_at(properties, entry["key"])
        schema = F.coalesce(
            listed, _get_keyword(node, "additionalProperties", "variant")
        )
        return child(_member_path(node, entry["key"]), entry["value"], schema)

    def item(value: Column, place: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], place)
        return child(path, value, _get_keyword(node, "items", "variant"))

    members = F.transform(F.map_entries(_members(node)), member)
    return F.coalesce(members, F.transform(_items(node), item), F.array())


def _expand_subschemas(node: Column, root: Column) -> list[Column]:
    """Pair the same value with the schemas that its own refers to, combines or offers as choices."""

    def again(
        schema: Column, scope: Column, followed: Column = node["followed"]
    ) -> Column:
        return _make_node(node["path"], node["value"], schema, scope, followed)

    def alternatives(keyword: str, schemas: Column) -> Column:
        choice = F.concat_ws(
            ".", _make_annotation(node, keyword), F.xxhash64(F.to_json(node["schema"]))
        )
        return F.transform(
            schemas, lambda schema, n: again(schema, F.concat_ws("#", choice, n))
        )

    def listed(keyword: str) -> Column:
        return _get_keyword(node, keyword, "array<variant>")

    pointer = _get_keyword(node, "$ref", "string")
    negated = _get_keyword(node, "not", "variant")
    target = F.when(
        ~F.array_contains(node["followed"], pointer), _resolve_pointer(pointer, root)
    )
    # A reference that can't be followed stands for a schema that can't be checked.
    target = F.coalesce(
        target, F.parse_json(F.lit(f'{{"{_UNSUPPORTED_KEYWORDS[0]}":null}}'))
    )
    referred = again(target, node["scope"], F.array_append(node["followed"], pointer))
    further = [
        F.when(pointer.isNotNull(), F.array(referred)),
        F.transform(listed("allOf"), lambda schema: again(schema, node["scope"])),
        alternatives("anyOf", listed("anyOf")),
        alternatives("oneOf", listed("oneOf")),
        alternatives("not", F.when(negated.isNotNull(), F.array(negated))),
    ]
    return [F.coalesce(nodes, F.array()) for nodes in further]


def _resolve_pointer(pointer: Column, root: Column) -> Column:
    """Follow a JSON pointer such as `#/$defs/tag`. One into another document gives null."""

    def step(part: Column, token: Column) -> Column:
        key = F.regexp_replace(F.regexp_replace(token, "~1", "/"), "~0", "~")
        return F.coalesce(
            F.try_element_at(F.try_variant_get(part, "$", "map<string, variant>"), key),
            F.get(
                F.try_variant_get(part, "$", "array<variant>"), token.try_cast("int")
            ),
        )

    tokens = F.regexp_extract_all(pointer, F.lit("/([^/]*)"))
    return F.when(pointer.rlike(r"\A#(?:/|\z)"), F.aggregate(tokens, root, step))
