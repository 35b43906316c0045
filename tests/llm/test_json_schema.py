"""Test $ref, combinator and pattern validation against a recursive reference validator."""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F

from forumlake.llm.json_patterns import safe_regex_search
from forumlake.llm.json_schema import parse_schema, find_violations
from tests.support import make_df

TYPES = {
    str: "string",
    int: "integer",
    list: "array",
    dict: "object",
    type(None): "null",
}


def judged(spark, cases: list[tuple]) -> list[list[str]]:
    rows = [
        (n, json.dumps(schema), json.dumps(value))
        for n, (schema, value) in enumerate(cases)
    ]
    cases_df = make_df(spark, rows, "n int, schema string, value string")
    result = cases_df.select(
        "n", find_violations(F.col("value"), parse_schema(F.col("schema")))
    )
    return [violations for _, violations in sorted(result.collect())]


def reference_validation_errors(
    schema: dict, value, root: dict, path: str = "$"
) -> set[str]:
    def count_matching(schemas: list[dict]) -> int:
        return sum(
            not reference_validation_errors(subschema, value, root)
            for subschema in schemas
        )

    checks = {
        "type": lambda name: TYPES[type(value)] == name,
        "pattern": lambda pattern: not isinstance(value, str)
        or re.search(pattern, value),
        "minProperties": lambda n: not isinstance(value, dict) or len(value) >= n,
        "uniqueItems": lambda _: not isinstance(value, list)
        or all(value.count(item) == 1 for item in value),
        "anyOf": lambda schemas: count_matching(schemas) > 0,
        "oneOf": lambda schemas: count_matching(schemas) == 1,
        "not": lambda negated: count_matching([negated]) == 0,
    }
    errors = {
        f"{name}:{path}"
        for name in checks.keys() & schema
        if not checks[name](schema[name])
    }
    nested = [(subschema, value, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        nested.append((root["$defs"][schema["$ref"][-1]], value, path))
    if "items" in schema and isinstance(value, list):
        nested += [
            (schema["items"], item, f"{path}[{n}]") for n, item in enumerate(value)
        ]
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        nested += [
            (properties[key], value[key], f"{path}.{key}")
            for key in properties.keys() & value
        ]
    return errors.union(
        *(
            reference_validation_errors(subschema, subvalue, root, subpath)
            for subschema, subvalue, subpath in nested
        )
    )


def random_schema(rng: random.Random, depth: int, ref_names: str) -> dict:
    def subschema() -> dict:
        return random_schema(rng, depth - 1, ref_names)

    factories = {
        "type": lambda: rng.choice(list(TYPES.values())),
        "pattern": lambda: rng.choice(["^a", "b+$", "^[a-c]{2}$"]),
        "minProperties": lambda: 2,
        "uniqueItems": lambda: True,
    }
    if ref_names:
        factories["$ref"] = lambda: f"#/$defs/{rng.choice(ref_names)}"
    if depth:
        factories |= dict.fromkeys(
            ["anyOf", "oneOf", "allOf"], lambda: [subschema(), subschema()]
        )
        factories |= {
            "not": subschema,
            "items": subschema,
            "properties": lambda: {"é/#": subschema()},
        }
    return {name: factories[name]() for name in rng.sample(sorted(factories), 2)}


def random_value(rng: random.Random, depth: int):
    kind = rng.randrange(3) if depth else 0
    if kind == 1:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == 2:
        return {
            key: random_value(rng, depth - 1)
            for key in ("é/#", "b")
            if rng.random() < 0.7
        }
    return rng.choice([None, 1, 2, "ab", "c", "abb"])


def test_violations_match_reference_validator_on_random_schemas(spark):
    rng, cases = random.Random(3), []
    for _ in range(600):
        defs = {"a": random_schema(rng, 1, ""), "b": random_schema(rng, 1, "a")}
        cases.append(
            ({"$defs": defs, **random_schema(rng, 3, "ab")}, random_value(rng, 2))
        )
    expected = [
        sorted(reference_validation_errors(schema, value, schema))
        for schema, value in cases
    ]
    assert 100 < expected.count([]) < 500
    assert judged(spark, cases) == expected


def test_resolves_recursive_refs_and_reports_unchecked_values(spark):
    recursive_schema = {"type": "array", "items": {"$ref": "#"}}
    branching_schema = {"items": {"anyOf": [{"$ref": "#"}, {"$ref": "#"}]}}
    escaped_ref_schema = {"a/b": [{"type": "null"}], "$ref": "#/a~1b/0"}
    cases = [
        (recursive_schema, json.loads("[" * 30 + "]" * 30), []),
        (recursive_schema, [[], [[1]]], ["type:$[1][0][0]"]),
        (escaped_ref_schema, 1, ["type:$"]),
        ({"$ref": "#"}, 1, ["unchecked:$"]),
        ({"$ref": "other.json#/a", "a": {}}, 1, ["unchecked:$"]),
        ({"anyOf": [{"type": "null"}, {"multipleOf": 2}]}, 1, ["unchecked:$"]),
        ({"anyOf": [False, True]}, 1, []),
        ({"pattern": "("}, "a", ["unchecked:$"]),
        ({"pattern": "^(a+)+$"}, "a" * 50 + "b", ["unchecked:$"]),
        ({"pattern": "^[a-z]+$"}, "a" * 500_000, []),
        ({"pattern": "^[a-z$]+$"}, "a$\n", ["pattern:$"]),
    ]
    *actual, branching_errors = judged(
        spark, [*(case[:2] for case in cases), (branching_schema, cases[0][1])]
    )
    assert actual == [errors for _, _, errors in cases]
    assert [error.partition(":")[0] for error in branching_errors] == ["unchecked"]


def test_regex_search_never_raises_and_matches_python_re_on_safe_patterns(spark):
    fragments = [
        *"ab1-^$.*+?|()[]{}\\&",
        "[a-c]",
        "[c-a]",
        "[^1]",
        r"\d",
        "{1,2}",
        "{2,1}",
        "(?:",
    ]
    rng = random.Random(4)
    patterns = {
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(6000)
    }
    rows = [
        (pattern, "".join(rng.choices("ab1-", k=3))) for pattern in sorted(patterns)
    ]
    result = make_df(spark, rows, "pattern string, text string")
    result = (
        result.withColumn("found", safe_regex_search(F.col("pattern"), F.col("text")))
        .dropna()
        .collect()
    )
    assert len(result) > 500
    for pattern, text, is_match in result:
        assert is_match == bool(re.search(pattern, text)), pattern
