"""Properties of the generic operators on generated rows (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jsonstrata.operators.merge import ACTION, sync_changed
from jsonstrata.operators.validation import in_range, required, validate
from jsonstrata.operators.versioning import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
rows = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c", None]), st.integers(-2, 3)), min_size=0, max_size=25
)


def _df(spark, data):
    return spark.createDataFrame(data, "k int, h string, v int")


@SETTINGS
@given(target=rows, source=rows)
def test_merge_then_rerun_changes_nothing(spark, target, source):
    source = list({r[0]: r for r in source}.values())  # unique source keys
    target = list({r[0]: r for r in target}.values())
    t, s = _df(spark, target), _df(spark, source)
    first = sync_changed(t, s, ["k"], "h")
    state = first.where(F.col(ACTION) != "delete").drop(ACTION)
    assert sorted(state.collect()) == sorted(s.collect()) or any(
        r[ACTION] == "unchanged" for r in first.collect()
    )
    again = sync_changed(state, s, ["k"], "h")
    assert {r[ACTION] for r in again.collect()} <= {"unchanged"}


@SETTINGS
@given(data=rows)
def test_valid_plus_rejected_is_source(spark, data):
    staged = validate(_df(spark, data), [required("h"), in_range("v", 0, 2, "bad_v")])
    counts = staged.agg(F.count("*"), F.count_if("is_valid"), F.count_if(~F.col("is_valid"))).collect()[0]
    assert counts[0] == counts[1] + counts[2] == len(data)


@SETTINGS
@given(data=rows)
def test_newest_per_key_ignores_partitioning(spark, data):
    df = _df(spark, data)
    a = latest_per_key(df, ["k"], ["v", "h"]).collect()
    b = latest_per_key(df.repartition(7), ["k"], ["v", "h"]).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
    assert len(a) == len({r[0] for r in data})
