"""URL discovery from list pages (bodies made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from jsonstrata import tables
from jsonstrata.plans import listing
from jsonstrata.sources.tables import read_list_pages
from tests.builders import HOST, write_inputs
from tests.conftest import data_dir

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def page(run, offset, count, results, nxt=None):
    body = {"count": count, "next": nxt, "previous": None, "results": results}
    return {
        "run_id": run,
        "endpoint": "pokemon",
        "page_url": f"{HOST}/pokemon/?offset={offset}&limit=2",
        "http_status": 200,
        "fetched_at": T0,
        "body": json.dumps(body),
    }


def res(i, host=HOST):
    return {"name": f"p{i}", "url": f"{host}/pokemon/{i}/"}


def test_overlapping_pages_and_host_allow_list(spark):
    rows = [
        page("r1", 0, 3, [res(1), res(2)], nxt=f"{HOST}/pokemon/?offset=2&limit=2"),
        page("r1", 2, 3, [res(2), res(3, "http://dexapi.example.test/api/v2")]),
        page("r2", 0, "3", [res(1), {"name": "x", "url": 5}]),
    ]
    lp = read_list_pages(spark, write_inputs(spark, pages=rows))
    urls = listing.discovered_urls(lp, "dexapi.example.test").where("run_id = 'r1'").orderBy("page_offset", "position")
    got = [(r["url"].rsplit("/", 2)[1], r["page_offset"], r["position"], r["allowed"]) for r in urls.collect()]
    assert got == [("1", 0, 0, True), ("2", 0, 1, True), ("3", 2, 1, False)]
    summary = {r["run_id"]: r for r in listing.discover_urls(lp, "dexapi.example.test").collect()}
    assert (summary["r1"]["list_count"], summary["r1"]["page_count"], summary["r1"]["discovered_count"]) == (3, 2, 3)
    assert summary["r1"]["rejected_count"] == 1 and summary["r1"]["is_valid"]
    # A count given as a string and a non-string url make the listing invalid.
    assert summary["r2"]["list_count"] is None and not summary["r2"]["is_valid"]
    assert summary["r2"]["discovered_count"] == 1


def test_every_discovered_url_has_an_outcome(spark):
    base = data_dir("sf0.01")
    rows = tables.fetch_outcomes(spark, base).collect()
    urls = tables.discovered_urls(spark, base).collect()
    assert sorted((r.run_id, r.endpoint, r.url) for r in rows) == sorted((r.run_id, r.endpoint, r.url) for r in urls)
    gaps = {(r.run_id, r.endpoint, r.source_url): r.gap for r in tables.listing_gaps(spark, base).collect()}
    for r in rows:
        assert r.outcome == gaps.get((r.run_id, r.endpoint, r.url), "fetched" if r.error_type is None else "failed")
    assert {"fetched", "failed", "not_allowed"} <= {r.outcome for r in rows}
