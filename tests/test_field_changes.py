"""Field changes between stored versions, and the comparison of JSON values behind them."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jsonstrata import tables
from jsonstrata.functions.json_values import canonical_json
from tests.builders import fetch, write_inputs
from tests.conftest import data_dir, spark


def plain(value):
    """A value that equals another exactly when the JSON values do."""
    if isinstance(value, dict):
        return ("object", tuple(sorted((k, plain(v)) for k, v in value.items())))
    if isinstance(value, list):
        return ("list", tuple(map(plain, value)))
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return ("number", str(Decimal(value).normalize() + 0))
    return (type(value).__name__, str(value))


def parsed(text: str):
    return json.loads(text, parse_float=Decimal)


VALUES = [
    "1", "1.0", "1e0", "10E-1", '"1"', "true", "null", "0", "-0.0", "1e7", "10000000", "1.5e-20", "0.000000000000000000015",
    "1e-40", "12345678.5", "1.23456785e7", "0.1", "[1, 2]", "[2, 1]", "[1.0,2e0]", '{"a": 1, "b": {"c": 2, "d": null}}',
    '{"b":{"d":null,"c":2.0},"a":1e0}', '{"a": 1, "b": {"c": 2}}', '"1.0E7 \\" 1.0E8"', '"\\u0031.0E7 \\u0022 1.0E8"', '"10000000 \\" 1.0E8"',
    '"é"', '"e\\u0301"', '""', "[]", "{}", '"A"', '"a"', "100.10", "100.1",
]


def test_equal_json_values_have_one_text(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string").select("v", canonical_json(F.parse_json("v")).alias("text"))
    text = {r.v: r.text for r in df.collect()}
    for a in VALUES:
        for b in VALUES:
            assert (text[a] == text[b]) == (plain(parsed(a)) == plain(parsed(b))), (a, b)


# Bodies made up for the test, one URL in order of observation.
BODIES = [
    '{"id": 1, "name": "a", "gone": null, "links": [{"x": 1, "y": 2}]}',
    '{ "links":[{"y":2.0,"x":1}], "gone":null, "name":"\\u0061", "id":1.0 }',
    '{"id": "1", "name": "a", "links": [{"x": 1, "y": 3}], "new": null}',
    '[{"id": 1}]',
    '{"id": 1, "new": null}',
]


def test_changes_between_versions(spark):
    rows = [fetch("move", 7, body, minute=i, run_id=f"run-{i}") for i, body in enumerate(BODIES)]
    got = tables.payload_field_changes(spark, write_inputs(spark, responses=rows)).collect()
    by_minute = defaultdict(dict)
    for r in got:
        by_minute[r.changed_at.minute][r.key_name] = r.change
    assert by_minute == {
        2: {"id": "changed", "gone": "removed", "links": "changed", "new": "added"},
        3: {"id": "removed", "name": "removed", "links": "removed", "new": "removed"},
        4: {"id": "added", "new": "added"},
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_equal_a_plain_comparison(spark, name):
    history = tables.raw_history(spark, data_dir(name)).collect()
    urls = defaultdict(list)
    for r in history:
        urls[r.source_url].append(r)
    want = set()
    for url, versions in urls.items():
        versions.sort(key=lambda r: (r.source_observed_at, r.ingested_at, r.payload_sha256))
        bodies = [parsed(r.payload_json) for r in versions]
        fields = [{k: plain(v) for k, v in b.items()} if isinstance(b, dict) else {} for b in bodies]
        for before, now, r in zip(fields, fields[1:], versions[1:]):
            for key in before.keys() | now.keys():
                if before.get(key) != now.get(key):
                    change = "added" if key not in before else "removed" if key not in now else "changed"
                    want.add((url, r.payload_sha256, key, r.endpoint, change, r.source_observed_at))
    got = [tuple(r) for r in tables.payload_field_changes(spark, data_dir(name)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
