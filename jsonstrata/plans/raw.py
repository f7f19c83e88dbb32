"""Raw layer: from fetch outcomes to an append-only history of payload versions.

A *batch* is the set of successful fetches of one endpoint in one run.  A
batch is checked as a whole before anything of it is stored; an accepted
batch stores each ``(source_url, payload_sha256)`` version not stored by an
earlier batch.  Batches apply in order of ``run_started_at`` then ``run_id``,
so the stored copy of a version is its first sighting in an accepted batch.

All of it is expressed as aggregations and joins: the batch verdict is a
two-level grouped count (pair, then batch), and the first sighting of a version
is a grouped ``min`` on narrow columns, semi-joined back to the full rows, so
payload text crosses the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import (
    any_null,
    content_hash,
    is_strict_json,
    json_string_field,
    url_id,
    utf8_length,
)
from jsonstrata.operators.versioning import fetch_late, first_per_key

BATCH_KEYS = ["run_id", "endpoint"]
VERSION_KEYS = ["source_url", "payload_sha256"]
# Columns a successful fetch must carry before it can be stored.
REQUIRED_FETCH_COLUMNS = ["source_url", "http_status", "payload_json", "source_observed_at"]
# Columns of the raw history that may never be NULL.
TECHNICAL_COLUMNS = [
    "endpoint",
    "source_url",
    "http_status",
    "payload_json",
    "payload_sha256",
    "source_observed_at",
    "response_bytes",
    "duration_ms",
    "attempt_count",
    "ingested_at",
    "run_id",
]
HISTORY_COLUMNS = [
    "endpoint",
    "resource_id",
    "resource_name",
    "source_url",
    "http_status",
    "payload_json",
    "payload_sha256",
    "source_observed_at",
    "response_bytes",
    "duration_ms",
    "attempt_count",
    "etag",
    "last_modified",
    "ingested_at",
    "run_id",
]
# Batch rules in the order they are reported: (count column, message when broken).
BATCH_RULES = [
    ("null_count", "technical column is NULL"),
    ("status_count", "HTTP status is not 200"),
    ("metric_count", "response metrics out of range"),
    ("json_count", "payload is not valid JSON"),
    ("repeat_count", "repeated (source_url, payload_sha256) in batch"),
]


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Successful fetches with old-client metrics filled in and the payload hash.

    Clients that recorded no bytes, duration or attempts get the payload's UTF-8
    length, 0 and 1; rows with any of the three recorded are left as they are.
    """
    old_client = any_null("response_bytes") & any_null("duration_ms") & any_null("attempt_count")
    return (
        fetches.where(F.col("error_type").isNull())
        .withColumns(
            {
                "response_bytes": F.when(old_client, utf8_length("payload_json")).otherwise(F.col("response_bytes")),
                "duration_ms": F.when(old_client, F.lit(0).cast(T.LongType())).otherwise(F.col("duration_ms")),
                "attempt_count": F.when(old_client, F.lit(1)).otherwise(F.col("attempt_count")),
                "payload_sha256": content_hash("payload_json"),
            }
        )
    )


def _rule_flags() -> dict:
    def broken(cond):
        return F.coalesce(cond, F.lit(False)).cast(T.LongType())

    return {
        "null_count": any_null(*REQUIRED_FETCH_COLUMNS).cast(T.LongType()),
        "status_count": broken(F.col("http_status") != 200),
        "metric_count": broken(
            (F.col("response_bytes") <= 0) | (F.col("duration_ms") < 0) | (F.col("attempt_count") < 1)
        ),
        "json_count": broken(F.col("payload_json").isNotNull() & ~is_strict_json("payload_json")),
    }


def batch_checks(success: DataFrame) -> DataFrame:
    """One row per (run_id, endpoint) batch with each rule's violation count.

    Counts are first summed per version within the batch (which also gives the
    repeat count), then per batch; both levels aggregate partially, so a batch
    holding a large share of all rows is still spread over many tasks.
    """
    flags = _rule_flags()
    per_version = (
        success.select(*BATCH_KEYS, "run_started_at", *VERSION_KEYS, *[v.alias(k) for k, v in flags.items()])
        .groupBy(*BATCH_KEYS, *VERSION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("run_started_at").alias("run_started_at"),
            *[F.sum(k).alias(k) for k in flags],
        )
    )
    per_batch = per_version.groupBy(*BATCH_KEYS).agg(
        F.sum("n").alias("row_count"),
        F.min("run_started_at").alias("run_started_at"),
        *[F.sum(k).alias(k) for k in flags],
        F.sum(F.col("n") - 1).alias("repeat_count"),
    )
    all_zero = None
    for name, _ in BATCH_RULES:
        cond = F.col(name) == 0
        all_zero = cond if all_zero is None else all_zero & cond
    return per_batch.withColumn("passed", all_zero)


def first_broken_rule(checks: DataFrame) -> F.Column:
    """Message naming the first broken rule of a checked batch; NULL when it passed."""
    expr = None
    for name, message in reversed(BATCH_RULES):
        expr = F.when(F.col(name) > 0, F.lit(message)) if expr is None else F.when(F.col(name) > 0, F.lit(message)).otherwise(expr)
    return expr


# Columns a stored version carries besides its key and batch.
VERSION_PAYLOAD = [
    "http_status",
    "payload_json",
    "source_observed_at",
    "response_bytes",
    "duration_ms",
    "attempt_count",
    "etag",
    "last_modified",
]


def stored_versions(success: DataFrame, checks: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The raw history: each version's first sighting in an accepted batch.

    ``success`` comes from :func:`successful_fetches` and ``checks`` from
    :func:`batch_checks`.  Rows of accepted batches are reduced to one row per
    version with a grouped ``min`` over ``(run_started_at, run_id, ...)``,
    which combines partially on the map side.  Bodies stay out of it and are
    fetched for the stored versions only.  The endpoint is part of the
    grouping (a URL belongs to one endpoint), so a filter on it reaches the
    scan.

    ``carry`` limits the non-key columns kept (default: all history
    columns); readers that need only the payload pass a short list, so the
    other columns are neither read nor shuffled.
    """
    carry = VERSION_PAYLOAD if carry is None else [c for c in VERSION_PAYLOAD if c in carry]
    accepted = checks.where("passed").select(*BATCH_KEYS)
    late = carry if "payload_json" in carry else []
    rows = success.join(accepted, BATCH_KEYS, "left_semi").select(
        "endpoint", "source_url", "payload_sha256", "run_started_at", "run_id", *[c for c in carry if c not in late]
    )
    first = first_per_key(rows, ["endpoint", *VERSION_KEYS], ["run_started_at", "run_id"])
    if late:
        # An accepted batch holds a version once, so its run tells the rows of a version apart.
        first = fetch_late(first, success, [*BATCH_KEYS, *VERSION_KEYS], late)
    out = {
        "endpoint": F.col("endpoint"),
        "resource_id": url_id("source_url"),
        "resource_name": json_string_field("payload_json", "name") if "payload_json" in carry else None,
        "source_url": F.col("source_url"),
        **{c: F.col(c) for c in carry if c in ("http_status", "payload_json", "source_observed_at")},
        "payload_sha256": F.col("payload_sha256"),
        **{c: F.col(c) for c in carry if c not in ("http_status", "payload_json", "source_observed_at")},
        "ingested_at": F.col("run_started_at"),
        "run_id": F.col("run_id"),
    }
    order = [c for c in HISTORY_COLUMNS if c in out and out[c] is not None]
    return first.select(*[out[c].alias(c) for c in order])


def raw_history(fetches: DataFrame) -> DataFrame:
    """All stored versions from a set of fetch outcomes (batch rules applied)."""
    success = successful_fetches(fetches)
    return stored_versions(success, batch_checks(success))


def failure_log(fetches: DataFrame, message_limit: int = 1000) -> DataFrame:
    """One row per failed fetch, with the message cut to ``message_limit`` characters."""
    return fetches.where(F.col("error_type").isNotNull()).select(
        "endpoint",
        "source_url",
        "error_type",
        F.substring("error_message", 1, message_limit).alias("error_message"),
        "http_status",
        F.coalesce("attempt_count", F.lit(1)).alias("attempt_count"),
        F.coalesce("duration_ms", F.lit(0).cast(T.LongType())).alias("duration_ms"),
        "is_retriable",
        F.col("source_observed_at").alias("attempted_at"),
        "run_id",
    )


def history_gate(history: DataFrame) -> DataFrame:
    """Per endpoint: rows with a technical NULL and surplus repeated versions.

    Three copies of one ``(source_url, payload_sha256)`` count 2.  ``passed`` is
    true when both counts are 0.
    """
    per_version = history.groupBy("endpoint", *VERSION_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null(*TECHNICAL_COLUMNS)).alias("nulls"),
    )
    return (
        per_version.groupBy("endpoint")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum("nulls").alias("technical_null_count"),
            F.sum(F.col("n") - 1).alias("surplus_count"),
        )
        .withColumn("passed", (F.col("technical_null_count") == 0) & (F.col("surplus_count") == 0))
    )
