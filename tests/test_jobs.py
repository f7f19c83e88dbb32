"""Publishing jobs: storage, ledgers, idempotent reruns, gates before publication."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from jsonstrata import tables
from jsonstrata.operators.bucketed import load_snapshot, merge_buckets
from jsonstrata.operators.layout import clustered


def test_a_changed_row_rewrites_one_bucket(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    rows = spark.range(1000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("h"), F.lit("first").alias("run"))
    first = merge_buckets(None, rows, ["k"], "h", f"{root}/1", rows_per_bucket=100)
    assert first.counts == {"insert": 1000, "update": 0, "delete": 0, "unchanged": 0} and first.snapshot.buckets == 11
    first.snapshot.save(spark, f"{root}/snapshot")
    again = rows.withColumn("run", F.lit("second"))
    assert merge_buckets(load_snapshot(spark, f"{root}/snapshot"), again, ["k"], "h", f"{root}/2", 100).written == []
    changed = again.withColumn("h", F.when(F.col("k") == 7, "new").otherwise(F.col("h")))
    second = merge_buckets(first.snapshot, changed, ["k"], "h", f"{root}/3", 100)
    assert second.counts == {"insert": 0, "update": 1, "delete": 0, "unchanged": 999} and len(second.written) == 1
    assert [r.k for r in second.snapshot.read(spark).where("run = 'second'").collect()] == [7]
    # A row less and one more: at most two buckets; the others are still those of the first run.
    third = merge_buckets(second.snapshot, changed.where("k != 8").union(changed.limit(1).withColumn("k", F.lit(5000).cast("long"))), ["k"], "h", f"{root}/4", 100)
    assert (third.counts["insert"], third.counts["delete"]) == (1, 1) and len(third.written) <= 2
    assert third.snapshot.read(spark).count() == 1000 and first.snapshot.read(spark).where("run = 'first'").count() == 1000
    # A table that outgrows its buckets gets more of them.
    grown = merge_buckets(third.snapshot, rows.union(rows.withColumn("k", F.col("k") + 10_000)), ["k"], "h", f"{root}/5", 20)
    assert grown.snapshot.buckets > 11 and grown.snapshot.read(spark).count() == 2000


def test_lookups_by_either_id_skip_most_files(spark):
    path = tempfile.mkdtemp(prefix="layout-") + "/t"
    pairs = spark.range(40_000).select((F.col("id") * 7919 % 2000).alias("a"), (F.xxhash64("id") % 3000).alias("b"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        clustered(pairs, ["a", "b"]).write.parquet(path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for column, value in (("a", 700), ("b", 1234)):
        files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min(column), F.max(column)).collect()
        assert len(files) > 50 and sum(low <= value <= high for _, low, high in files) <= len(files) / 3
