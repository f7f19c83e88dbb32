"""Approximate reports stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from jsonstrata import tables
from tests.conftest import data_dir, duck

FETCHES = "(SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_latency_quantiles_within_one_percent_of_rank(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    got = {r["endpoint"]: r for r in tables.fetch_latency_quantiles(spark, base).collect()}
    for endpoint in got:
        values = sorted(v for (v,) in con.execute(
            f"SELECT duration_ms FROM {FETCHES} WHERE endpoint = ? AND duration_ms IS NOT NULL", [endpoint]).fetchall())
        n = len(values)
        assert got[endpoint]["samples"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            value = got[endpoint][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (endpoint, col, value)
            closest = min(ranks, key=lambda r: abs(r - exact_rank))
            assert abs(closest - exact_rank) <= max(1, 0.01 * n), (endpoint, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_counts_within_five_percent(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    exact = {
        e: (u, b)
        for e, u, b in con.execute(
            f"SELECT endpoint, count(DISTINCT source_url), count(DISTINCT (source_url, payload_json)) "
            f"FROM {FETCHES} WHERE error_type IS NULL GROUP BY endpoint").fetchall()
    }
    got = {r["endpoint"]: (r["urls"], r["bodies"]) for r in tables.distinct_resources_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for e, (u, b) in exact.items():
        assert abs(got[e][0] - u) <= 0.05 * u and abs(got[e][1] - b) <= 0.05 * b, e
