"""Run-by-run replay of the creature table against a plain-Python brute force."""

from __future__ import annotations

import json

import pytest

from jsonstrata import tables
from jsonstrata.plans.lakehouse import Lakehouse
from tests.conftest import data_dir

INT64 = (-(2**63), 2**63 - 1)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1] else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _published(rows):
    """Brute-force creature table: {id: sha} from a list of stored versions."""
    newest = {}
    for r in rows:
        key = (r["source_observed_at"], r["ingested_at"], r["payload_sha256"])
        if r["source_url"] not in newest or key > newest[r["source_url"]][0]:
            newest[r["source_url"]] = (key, r)
    kept = []
    for _, r in newest.values():
        p = json.loads(r["payload_json"])
        p = p if isinstance(p, dict) else {}
        pid, name = _int(p.get("id")), _str(p.get("name"))
        h, w, d, be = _int(p.get("height")), _int(p.get("weight")), _bool(p.get("is_default")), _int(p.get("base_experience"))
        ok = pid is not None and name is not None and h is not None and h >= 0 and w is not None and w >= 0
        ok = ok and d is not None and (be is None or be >= 0)
        kept.append((pid, ok, r["payload_sha256"]))
    counts = {}
    for pid, _, _ in kept:
        counts[pid] = counts.get(pid, 0) + 1
    return {pid: sha for pid, ok, sha in kept if ok and counts[pid] == 1 and pid is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_brute_force(spark, folder):
    base = data_dir(folder)
    history = [r.asDict() for r in Lakehouse(spark, base).history.where("endpoint = 'pokemon'").collect()]
    runs = sorted(
        {(r["run_started_at"], r["run_id"]) for r in spark.read.parquet(f"{base}/responses.parquet").collect()}
    )
    want, before = {}, {}
    for started, run_id in runs:
        now = _published([h for h in history if (h["ingested_at"], h["run_id"]) <= (started, run_id)])
        ins = sum(1 for k in now if k not in before)
        dele = sum(1 for k in before if k not in now)
        upd = sum(1 for k in now if k in before and now[k] != before[k])
        unch = sum(1 for k in now if k in before and now[k] == before[k])
        want[run_id] = (ins, upd, dele, unch, len(now))
        before = now
    got = {
        r["run_id"]: (r["inserted_count"], r["updated_count"], r["deleted_count"], r["unchanged_count"], r["published_count"])
        for r in tables.silver_pokemon_replay(spark, base).collect()
    }
    assert got == want
    assert any(v[1] for v in want.values()) or folder == "odd"
