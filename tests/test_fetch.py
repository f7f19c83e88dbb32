"""The fetch operator against a stub transport (all replies made up for the tests)."""

from __future__ import annotations

import datetime as dt

from jsonstrata.sources.fetch import FetchPolicy, Reply, TransportError, fetch_one, fetch_resources

POLICY = FetchPolicy(allowed_host="api.test")


class Stub:
    """Replies chosen by the URL's last path segment; counts calls per URL."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, ctx):
        key = url.rstrip("/").rsplit("/", 1)[1]
        n = self.calls[url] = self.calls.get(url, 0) + 1
        if key == "ok":
            return Reply(200, b'{"id": 1}', {"ETag": "x"})
        if key == "flaky":
            return Reply(429, b"") if n == 1 else Reply(200, b'{"id": 2}')
        if key == "missing":
            return Reply(404, b"")
        if key == "down":
            return Reply(500, b"")
        if key == "badjson":
            return Reply(200, b'{"id": NaN}')
        if key == "timeout":
            raise TransportError("TimeoutError", "timed out")
        raise AssertionError(url)


def _one(key, stub=None):
    stub = stub or Stub()
    return fetch_one(f"https://api.test/x/{key}/", {}, stub, POLICY, sleep=lambda s: None), stub


def test_outcomes_and_attempts():
    ok, _ = _one("ok")
    assert (ok["http_status"], ok["attempt_count"], ok["error_type"], ok["etag"]) == (200, 1, None, "x")
    flaky, _ = _one("flaky")
    assert (flaky["http_status"], flaky["attempt_count"], flaky["error_type"]) == (200, 2, None)
    missing, _ = _one("missing")
    assert (missing["attempt_count"], missing["error_type"], missing["is_retriable"]) == (1, "HTTPStatusError", False)
    down, _ = _one("down")
    assert (down["attempt_count"], down["http_status"], down["is_retriable"]) == (4, 500, True)
    bad, _ = _one("badjson")
    assert (bad["attempt_count"], bad["error_type"], bad["payload_json"]) == (4, "JSONDecodeError", None)
    slow, _ = _one("timeout")
    assert (slow["attempt_count"], slow["error_type"], slow["http_status"]) == (4, "TimeoutError", None)


def test_off_host_url_is_never_requested():
    stub = Stub()
    row = fetch_one("https://example.com/x/ok/", {}, stub, POLICY)
    assert row["error_type"] == "DisallowedUrl" and row["is_retriable"] is False and stub.calls == {}
    row = fetch_one("http://api.test/x/ok/", {}, stub, POLICY)
    assert row["error_type"] == "DisallowedUrl"


def test_distributed_fetch(spark):
    keys = ["ok", "flaky", "missing", "down", "badjson", "timeout"]
    urls = spark.createDataFrame([("e", f"https://api.test/x/{k}/") for k in keys] + [("e", "https://evil.test/x/ok/")],
                                 "endpoint string, url string")
    out = fetch_resources(urls, Stub(), POLICY, "run-x", dt.datetime(2026, 1, 1), "0.9.0", concurrency=3,
                          sleep=lambda s: None)
    rows = {r["source_url"].rstrip("/").rsplit("/", 1)[1] if "evil" not in r["source_url"] else "evil": r
            for r in out.collect()}
    assert len(rows) == 7
    assert rows["ok"]["payload_json"] == '{"id": 1}' and rows["ok"]["response_bytes"] == 9
    assert rows["down"]["attempt_count"] == 4 and rows["evil"]["error_type"] == "DisallowedUrl"
    assert all(r["run_id"] == "run-x" and r["endpoint"] == "e" for r in rows.values())
