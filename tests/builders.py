"""Builders of small raw input folders for tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from jsonstrata.sources.tables import FETCH_SCHEMA, LIST_PAGE_SCHEMA, RULESET_SCHEMA

HOST = "https://dexapi.example.test/api/v2"
RUN_START = dt.datetime(2026, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def link(kind: str, ident, name: str | None = None, slash: bool = True) -> dict:
    return {"name": name if name is not None else f"{kind}-{ident}", "url": f"{HOST}/{kind}/{ident}{'/' if slash else ''}"}


def fetch(endpoint: str, ident, payload, minute: int = 0, run_id: str = "run-1", run_start=RUN_START, **extra) -> dict:
    body = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    row = {
        "run_id": run_id,
        "run_started_at": run_start,
        "collector_version": "0.8.0",
        "endpoint": endpoint,
        "source_url": f"{HOST}/{endpoint}/{ident}/",
        "http_status": 200,
        "payload_json": body,
        "source_observed_at": run_start + dt.timedelta(minutes=minute),
        "response_bytes": len(body.encode()) if body else None,
        "duration_ms": 12,
        "attempt_count": 1,
        "etag": None,
        "last_modified": None,
        "error_type": None,
        "error_message": None,
        "is_retriable": None,
    }
    row.update(extra)
    return row


def write_inputs(spark, responses=(), lookups=(), pages=(), rulesets=()) -> str:
    folder = tempfile.mkdtemp(prefix="inputs-")
    for name, rows, schema in [
        ("responses", responses, FETCH_SCHEMA),
        ("lookup_responses", lookups, FETCH_SCHEMA),
        ("list_pages", pages, LIST_PAGE_SCHEMA),
        ("rulesets", rulesets, RULESET_SCHEMA),
    ]:
        data = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
