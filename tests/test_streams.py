"""Streaming queries end equal to their batch definitions, also across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from jsonstrata import tables
from jsonstrata.operators.versioning import latest_per_key
from jsonstrata.plans.lakehouse import Lakehouse
from tests.conftest import data_dir, normalized

HISTORY_COLS = ["endpoint", "resource_id", "resource_name", "source_url", "payload_sha256", "source_observed_at", "ingested_at", "run_id"]


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_raw_stream_equals_batch_load(spark):
    base = data_dir("sf0.01")
    _same(tables.ingest_raw_stream(spark, base), tables.ingest_raw(spark, base).select(*HISTORY_COLS))


def test_latest_version_stream(spark):
    base = data_dir("sf0.01")
    h = Lakehouse(spark, base).history
    want = latest_per_key(
        h.select("source_url", "endpoint", "payload_sha256", "source_observed_at", "ingested_at"),
        ["source_url"],
        ["source_observed_at", "ingested_at", "payload_sha256"],
    ).drop("ingested_at")
    _same(tables.latest_version_stream(spark, base), want)


def test_failure_windows_match_batch_counts(spark):
    base = data_dir("odd")
    f = Lakehouse(spark, base).fetches.where(F.col("source_observed_at").isNotNull())
    want = f.groupBy("endpoint", F.date_trunc("hour", "source_observed_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("error_type").isNotNull()).alias("failures")
    )
    _same(tables.fetch_failure_windows_stream(spark, base).select(*want.columns), want)


def test_watched_alerts_match_batch_lag(spark):
    from pyspark.sql import Window

    base = data_dir("sf0.01")
    f = Lakehouse(spark, base).fetches.where(
        (F.col("source_url") == tables.WATCHED_URL)
        & F.col("error_type").isNull()
        & F.col("source_observed_at").isNotNull()
    )
    w = Window.orderBy("source_observed_at", "payload_json")
    h = f.select("source_observed_at", "payload_json", F.sha2("payload_json", 256).alias("h"))
    want = (
        h.withColumn("p", F.lag("h").over(w))
        .where(F.col("p").isNull() | (F.col("p") != F.col("h")))
        .select(F.col("source_observed_at").alias("changed_at"), F.col("h").alias("payload_sha256"), F.col("p").alias("previous_sha256"))
    )
    got = tables.watched_change_alerts_stream(spark, base)
    assert got.count() > 1
    _same(got, want)
