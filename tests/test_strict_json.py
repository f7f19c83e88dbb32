"""What counts as one strict JSON document."""

from jsonstrata.functions.columns import is_strict_json
from tests.conftest import spark


def test_text_after_the_document_is_rejected(spark):
    # Deliberately broken bodies, made up for the test.
    cases = {
        '{"a": 1}': True, " [1, 2] ": True, '{"a": "]"}': True, "3": True,
        '{"a": 1} xyz': False, '{"a": 1}{"b": 2}': False, '{"a": 1}] x': False, '{"a": 1}, 2': False,
        '{"a": NaN}': False, "": False, '{"a"': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    got = {r[0]: bool(r[1]) for r in df.select("body", is_strict_json("body")).collect()}
    assert got == cases
