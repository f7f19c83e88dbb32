"""Fetching detail URLs on executors with bounded concurrency and retries.

``fetch_resources`` spreads URLs over ``concurrency`` partitions and runs a
transport function inside ``mapInPandas``: each task fetches its URLs one
after another, so at most ``concurrency`` requests are in flight.  The
transport is injected (a function of the URL and the row), which keeps the
operator testable without a network and lets deployments plug in any HTTP
client.

Retries follow the fetch policy: HTTP 429, 5xx and failures without a status
(network errors, timeouts, bodies that are not UTF-8 or not JSON) are retried
up to ``max_attempts`` in total, waiting ``min(2**attempt + jitter, cap)``
seconds; other statuses fail at once.  URLs outside the allowed scheme and
host are never requested and are recorded as non-retriable failures.

Results should be written once and then read back: a task retried by Spark
repeats its requests, and the raw-history load absorbs such repeats.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.sources.tables import FETCH_SCHEMA


@dataclass
class Reply:
    """What a transport returns for one request."""

    status: int
    body: bytes
    headers: dict = field(default_factory=dict)


class TransportError(Exception):
    """A request that produced no HTTP status (connection error, timeout, ...)."""

    def __init__(self, kind: str, message: str):
        super().__init__(message)
        self.kind = kind


@dataclass(frozen=True)
class FetchPolicy:
    allowed_host: str
    scheme: str = "https"
    max_attempts: int = 4
    backoff_cap_s: float = 10.0
    error_message_limit: int = 1000


def _allowed(url: str, policy: FetchPolicy) -> bool:
    try:
        parts = urlsplit(url)
    except ValueError:
        return False
    return (parts.scheme or "").lower() == policy.scheme and (parts.hostname or "").lower() == policy.allowed_host.lower()


def _retriable_status(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_one(
    url: str,
    context: dict,
    transport: Callable[[str, dict], Reply],
    policy: FetchPolicy,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> dict:
    """Fetch one URL with retries; returns one fetch-outcome row."""
    out = {"source_url": url, "http_status": None, "payload_json": None, "response_bytes": None, "etag": None,
           "last_modified": None, "error_type": None, "error_message": None, "is_retriable": None}
    if not _allowed(url, policy):
        out.update(error_type="DisallowedUrl", error_message=f"URL not allowed: {url}"[: policy.error_message_limit],
                   is_retriable=False, attempt_count=0, duration_ms=0, source_observed_at=clock())
        return out
    started = time.monotonic()
    attempt = 0
    while True:
        attempt += 1
        retriable, error = False, None
        try:
            reply = transport(url, context)
            out["http_status"] = reply.status
            if 200 <= reply.status < 300:
                text = reply.body.decode("utf-8")
                json.loads(text, parse_constant=_reject_constant)
                out.update(payload_json=text, response_bytes=len(reply.body),
                           etag=reply.headers.get("ETag"), last_modified=reply.headers.get("Last-Modified"))
            else:
                retriable = _retriable_status(reply.status)
                error = ("HTTPStatusError", f"HTTP {reply.status} for {url}")
        except Exception as exc:
            # Matched by attribute, not class: the module may be shipped to executors by value.
            if getattr(exc, "kind", None) is not None:
                kind = exc.kind
            elif isinstance(exc, UnicodeDecodeError):
                kind = "UnicodeDecodeError"
            elif isinstance(exc, json.JSONDecodeError):
                kind = "JSONDecodeError"
            else:
                raise
            out["http_status"] = None
            retriable, error = True, (kind, str(exc))
        if error is None or not retriable or attempt >= policy.max_attempts:
            break
        sleep(min(2**attempt + random.random(), policy.backoff_cap_s))
    out["attempt_count"] = attempt
    out["duration_ms"] = int((time.monotonic() - started) * 1000)
    out["source_observed_at"] = clock()
    if error is not None:
        out.update(error_type=error[0], error_message=error[1][: policy.error_message_limit], is_retriable=retriable,
                   payload_json=None, response_bytes=None)
    return out


def _reject_constant(name: str):
    raise json.JSONDecodeError("not JSON", name, 0)


def fetch_resources(
    urls: DataFrame,
    transport: Callable[[str, dict], Reply],
    policy: FetchPolicy,
    run_id: str | None,
    run_started_at: dt.datetime | None,
    collector_version: str,
    concurrency: int = 8,
    url_col: str = "url",
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every URL of ``urls`` (which must have ``endpoint`` and ``url_col``); one outcome row each.

    Other columns of ``urls`` are handed to the transport as the row context.
    When ``run_id`` and ``run_started_at`` are None they are taken from the
    rows' own columns of those names (several runs fetched in one pass).
    """
    # Ship this module's code with the task so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    context_cols = [c for c in urls.columns if c not in (url_col,)]
    out_cols = [f.name for f in FETCH_SCHEMA]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            # pandas marks missing values as NaN or NaT; the transport gets None.
            for rec in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                ctx = {c: rec.get(c) for c in context_cols}
                row = fetch_one(rec[url_col], ctx, transport, policy, sleep=sleep)
                row.update(
                    run_id=run_id if run_id is not None else rec.get("run_id"),
                    run_started_at=run_started_at if run_started_at is not None else rec.get("run_started_at"),
                    collector_version=collector_version,
                    endpoint=rec["endpoint"],
                )
                rows.append(row)
            frame = pd.DataFrame(rows, columns=out_cols)
            for c in ("http_status", "response_bytes", "duration_ms", "attempt_count"):
                frame[c] = frame[c].astype("Int64")
            yield frame

    return urls.repartition(concurrency).mapInPandas(run, schema=FETCH_SCHEMA)


def endpoint_summary(outcomes: DataFrame) -> DataFrame:
    """Per endpoint: fetched and failed counts and a status (PARTIAL when anything failed)."""
    failed = F.col("error_type").isNotNull()
    return outcomes.groupBy("endpoint").agg(
        F.count_if(~failed).alias("fetched_count"), F.count_if(failed).alias("failed_count")
    ).withColumn("status", F.when(F.col("failed_count") > 0, "PARTIAL").otherwise("SUCCESS"))
