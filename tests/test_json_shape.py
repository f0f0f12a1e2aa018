"""Field inventory of responses against a plain walk."""

from __future__ import annotations

import json
from collections import defaultdict

from starload.operators.json_shape import LEVELS, json_paths
from starload.operators.responses import parse_documents
from starload.plans.responses import response_schema_inventory
from tests.helpers import body, profile, responses_df

DEEP = json.dumps({"a": None}).replace("null", '{"b": [' * LEVELS + "[1.5]" + "]}" * LEVELS)
BODIES = [
    body(profile("u-1"), profile("u-2", **{"dob.age": 3.5})), body(), DEEP, '{"a": 1, "a": "two"}', "[1, 2]", "not json", '{"a": tru',
    '{"x": [[], [1, 2.0, 1e3, 2.5e0, -0.25, null, true], {"X": {}, "": 0, "y.z": [false]}], "x[]": 1, "é": {"é": ""}}', " {} ",
    '{"a.b": 1, "a": {"b": 2}}', '{"big": 12345678901234567890123, "small": 0.000000000001}']


def _walk(value, path: str | None, found: set) -> None:
    if path is not None:
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value))
        found.add((path, kind or ("integer" if value == int(value) else "fraction")))
    if isinstance(value, dict):
        for name, inner in value.items():
            _walk(inner, name if path is None else f"{path}.{name}", found)
    elif isinstance(value, list):
        for inner in value:
            _walk(inner, f"{path}[]", found)


def test_inventory(spark, scratch):
    responses_df(spark, BODIES).union(responses_df(spark, BODIES[:1])).write.parquet(f"{scratch}/api_responses.parquet")
    expected: dict = defaultdict(int)
    for text in BODIES:
        try:
            document = json.loads(text)
        except ValueError:
            continue
        found: set = set()
        if isinstance(document, dict):
            _walk(document, None, found)
        for entry in found:
            expected[entry] += 1
    rows = response_schema_inventory(spark, scratch).collect()
    assert {(r["path"], r["json_type"]): r["responses"] for r in rows} == expected and len(rows) == len(expected)


def test_no_documents(spark):
    assert json_paths(parse_documents(responses_df(spark, ["x"])).filter("is_object"), ["response_id"]).count() == 0
