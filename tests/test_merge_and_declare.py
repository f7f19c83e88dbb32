"""Merges, declared tables and message texts on small made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import error_summary
from jsonstrata.operators.merge import ACTION, action_counts, sync_changed, sync_snapshot, upsert
from jsonstrata.operators.quality import check_cardinality, find_orphans, rule_report
from jsonstrata.operators.schema import add_missing_columns, backfill_defaults, declare_table, with_comments
from tests.conftest import spark


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(1, "a", "old"), (2, "b", None), (3, "c", "old")], "k int, h string, v string")


@pytest.fixture
def source(spark):
    return spark.createDataFrame([(1, "a", "new"), (2, "B", None), (4, "d", "new")], "k int, h string, v string")


def rows(df) -> list:
    return sorted(map(tuple, df.collect()))


def test_only_changed_rows_are_replaced(target, source):
    assert rows(sync_changed(target, source, ["k"], "h")) == [
        (1, "a", "old", "unchanged"), (2, "B", None, "update"), (3, "c", "old", "delete"), (4, "d", "new", "insert"),
    ]


def test_a_snapshot_replaces_everything(target, source):
    merged = sync_snapshot(target, source, ["k"])
    assert rows(merged) == [(1, "a", "new", "update"), (2, "B", None, "update"), (4, "d", "new", "insert")]
    assert rows(sync_snapshot(None, source, ["k"]).select(ACTION)) == [("insert",)] * 3
    assert action_counts(merged).first().asDict() == {
        "inserted_count": 1, "updated_count": 2, "deleted_count": 0, "unchanged_count": 0, "published_count": 3,
    }


def test_upsert_keeps_what_the_source_does_not_have(target, source):
    assert rows(upsert(target, source, ["k"])) == [(1, "a", "new"), (2, "B", None), (3, "c", "old"), (4, "d", "new")]
    assert rows(upsert(None, source, ["k"])) == rows(source)


def test_declared_table(spark):
    path = tempfile.mkdtemp(prefix="declared-")
    schema = with_comments(T.StructType.fromDDL("id BIGINT, name STRING"), {"id": "Identifier of the resource"})
    declare_table(spark, "declared_resources", schema, path, required=["id"], description="Resources by id")
    declare_table(spark, "declared_resources", T.StructType.fromDDL("other INT"), path)  # it exists, so nothing changes
    spark.createDataFrame([(5, "five")], schema).write.mode("append").parquet(path)
    spark.catalog.refreshTable("declared_resources")
    assert rows(spark.table("declared_resources")) == [(5, "five")]
    described = {r.col_name: r for r in spark.sql("DESCRIBE EXTENDED declared_resources").collect()}
    assert (described["id"].data_type, described["id"].comment) == ("bigint", "Identifier of the resource")
    assert described["Comment"].data_type == "Resources by id"


def test_old_rows_get_new_columns_and_defaults(spark):
    old = spark.createDataFrame([(1, None), (2, 7)], "id int, tries int")
    wide = add_missing_columns(old, T.StructType.fromDDL("id INT, tries INT, etag STRING"))
    assert rows(backfill_defaults(wide, {"tries": 1, "etag": F.lit("none")})) == [(1, 1, "none"), (2, 7, "none")]


def test_error_summary(spark):
    df = spark.createDataFrame([("Timeout", "x" * 30), ("Timeout", None), (None, "why"), (None, None)], "t string, m string")
    assert [r[0] for r in df.select(error_summary("t", "m", 12)).collect()] == ["Timeout: xxx", "Timeout", "why", ""]


def test_referential_checks(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    children = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (9, "d"), (9, "e"), (None, "f")], "parent long, v string")
    lost = find_orphans(children, parents, ["parent"], ["id"])
    assert sorted(r.v for r in lost.collect()) == ["d", "e", "f"]
    assert sorted(r.v for r in find_orphans(children, parents, ["parent"], ["id"], skip_nulls=True).collect()) == ["d", "e"]
    odd = check_cardinality(parents, children.withColumnRenamed("parent", "id"), "id", 2)
    assert rows(odd) == [(2, 0), (3, 1)]
    assert rows(rule_report({"lost": lost, "odd": odd, "kept": lost.limit(0)})) == [("lost", 3), ("odd", 2)]
