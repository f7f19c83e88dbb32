"""Battle features against a recomputation for every single battle."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from math import prod

import pytest
from pyspark.sql import functions as F

from jsonstrata import tables
from jsonstrata.plans.battles import battle_features
from jsonstrata.plans.outcomes import battle_outcomes, log_loss
from jsonstrata.sources.tables import read_battles
from tests.conftest import data_dir, normalized, spark

STATS = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]
WEIGHTS = {"double_damage_to": 2.0, "half_damage_to": 0.5, "no_damage_to": 0.0}


def is_int(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def link(entry) -> tuple[int | None, str | None]:
    """Id and name of a link; a number given as a name reads as its text."""
    entry = entry if isinstance(entry, dict) else {}
    found = re.search(r"/([0-9]+)/?$", entry.get("url") or "")
    name = entry.get("name")
    return int(found[1]) if found else None, None if name is None else str(name)


def described(versions: list, at) -> dict:
    """Newest body of each URL at an instant."""
    newest = {}
    for r in versions:
        if r.source_observed_at <= at:
            order = (r.source_observed_at, r.ingested_at, r.payload_sha256)
            newest[r.source_url] = max(newest.get(r.source_url, (order, r)), (order, r), key=lambda v: v[0])
    return [bodies[r.payload_json] for _, r in newest.values()]


bodies: dict[str, dict] = {}


def features_of(battle, creatures: dict, types: list) -> tuple:
    sides = []
    for pokemon_id in (battle.first_pokemon_id, battle.second_pokemon_id):
        stats, own_types = defaultdict(list), []
        for body in described(creatures.get(pokemon_id, []), battle.fought_at):
            if body.get("id") != pokemon_id:
                continue
            for s in body.get("stats") or []:
                stat_id, name = link(s.get("stat"))
                values = s.get("base_stat"), s.get("effort")
                if stat_id is not None and name is not None and all(is_int(v) and v >= 0 for v in values):
                    stats[name].append(values[0])
            for t in body.get("types") or []:
                type_id, name = link(t.get("type"))
                if is_int(t.get("slot")) and type_id is not None and name is not None:
                    own_types.append(type_id)
        sides.append(([max(stats[n], default=None) for n in STATS], own_types))
    edges = defaultdict(list)
    for body in described(types, battle.fought_at):
        relations = body.get("damage_relations") or {}
        for name, weight in WEIGHTS.items():
            for target in relations.get(name) or []:
                target_id, target_name = link(target)
                if is_int(body.get("id")) and isinstance(body.get("name"), str) and target_id is not None and target_name is not None:
                    edges[body["id"], target_id].append(weight)
    row = [battle.battle_id, battle.fought_at, battle.ruleset_id]
    for pokemon_id, (stats, own), (_, other) in (
        (battle.first_pokemon_id, sides[0], sides[1]), (battle.second_pokemon_id, sides[1], sides[0])
    ):
        advantage = max(prod(prod(edges[t, o]) for o in other) for t in own) if own and other else None
        row += [pokemon_id, *stats, advantage]
    day = battle.fought_at.strftime("%Y-%m")
    return (*row, battle.first_won, "train" if day < "2026-05" else "validation" if day < "2026-06" else "test")


@pytest.mark.parametrize("name, broadcast", [("sf0.001", 10_000), ("sf0.001", 0), ("odd", 10_000), ("odd", 0)])
def test_features_equal_a_recomputation(spark, name, broadcast):
    history = tables.raw_history(spark, data_dir(name))
    battles = read_battles(spark, data_dir(name))
    creatures, types = defaultdict(list), []
    for r in history.where("endpoint in ('pokemon', 'type')").collect():
        body = bodies.setdefault(r.payload_json, json.loads(r.payload_json))
        types.append(r) if r.endpoint == "type" else None
    urls = defaultdict(set)
    versions = history.where("endpoint = 'pokemon'").collect()
    for r in versions:
        urls[bodies[r.payload_json].get("id")].add(r.source_url)
    of_url = defaultdict(list)
    for r in versions:
        of_url[r.source_url].append(r)
    creatures = {i: [r for u in found for r in of_url[u]] for i, found in urls.items()}
    want = [features_of(b, creatures, types) for b in battles.collect() if b.first_won is not None]
    got = battle_features(tables._stored_history(spark, data_dir(name)), battles, broadcast)
    got, want = normalized(got.collect()), normalized(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
    assert name == "odd" or any(r[10] not in (None, 1.0) for r in want)


def test_later_versions_change_nothing(spark):
    base = data_dir("sf0.001")
    history, battles = tables._stored_history(spark, base), read_battles(spark, base)
    early = battles.where("fought_at < '2026-03-01'")
    known = history.where("source_observed_at < '2026-03-01'")
    assert normalized(battle_features(known, early).collect()) == normalized(battle_features(history, early).collect())


def test_forecast_beats_the_base_rate_on_later_battles(spark):
    features = tables.battle_features(spark, data_dir("sf0.01")).checkpoint()
    forecasts = battle_outcomes(features).checkpoint()
    assert forecasts.count() == features.count()
    base_rate = forecasts.where("split = 'train'").agg(F.avg(F.col("first_won").cast("double"))).first()[0]
    later = forecasts.where("split = 'test'")
    assert log_loss(later) < log_loss(later.withColumn("first_win_probability", F.lit(base_rate))) - 0.1

    # Outcomes of the test period must not reach the model.
    changed = features.withColumn("first_won", F.when(F.col("split") == "test", ~F.col("first_won")).otherwise(F.col("first_won")))
    again = {r.battle_id: r.first_win_probability for r in battle_outcomes(changed).collect()}
    assert all(abs(again[r.battle_id] - r.first_win_probability) < 1e-9 for r in forecasts.collect())


def test_forecast_without_battles(spark):
    features = tables.battle_features(spark, data_dir("sf0.01")).limit(0)
    assert battle_outcomes(features).count() == 0
