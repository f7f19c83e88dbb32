"""Move sets and chance-free battles against plain recomputations over whole small tables."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import prod

import pytest

from jsonstrata import tables
from jsonstrata.plans.lakehouse import Lakehouse
from jsonstrata.sources.tables import read_battles
from tests.conftest import data_dir, spark


@pytest.fixture(scope="module")
def world(spark):
    lh = Lakehouse(spark, data_dir("sf0.01"), materialize=True)
    edges = defaultdict(list)
    for r in lh.silver("type_damage_relation").collect():
        edges[r.source_type_id, r.target_type_id].append(Fraction(r.damage_multiplier))
    moves = defaultdict(dict)
    for r in lh.gold("bridge_pokemon_move").collect():
        if r.expected_power:
            moves[r.ruleset_key, r.pokemon_id][r.move_id] = r
    builds = defaultdict(list)
    for r in lh.silver("pokemon_type").collect():
        builds[r.pokemon_id].append(r.type_id)
    return lh, edges, moves, builds


def test_best_movesets(spark, world):
    lh, edges, moves, _ = world
    types = sorted({r.type_id for r in lh.silver("type").collect()})
    got = {(r.ruleset_key, r.pokemon_id): (r.move_ids, r.coverage) for r in tables.best_movesets(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == moves.keys()
    compared = 0
    for key, known in moves.items():
        if len(known) > 14:
            continue  # the plain search tries every set
        forces = {m: [float(Fraction(r.expected_power) * prod(edges[r.type_id, t])) for t in types] for m, r in known.items()}
        sets = (s for n in range(1, 5) for s in combinations(sorted(known), n))
        best = min(sets, key=lambda s: (-sum(map(max, zip(*(forces[m] for m in s)))), len(s), s))
        assert got[key] == (list(best), sum(map(max, zip(*(forces[m] for m in best))))), key
        compared += 1
    assert compared > 10


def test_simulated_battles(spark, world):
    lh, edges, moves, builds = world
    names = ["hp", "attack", "defense", "special_attack", "special_defense", "speed"]
    stats = {(r.ruleset_key, r.pokemon_id): {n: r[n] for n in names} for r in lh.gold("fact_pokemon_battle_stats").collect()}
    rules = {r.ruleset_id: r for r in lh.rulesets.collect()}
    got = {r.battle_id: (r.first_wins, r.turn_count) for r in tables.simulate_battles(spark, data_dir("sf0.01")).collect()}
    want = {}
    for b in read_battles(spark, data_dir("sf0.01")).collect():
        rule, ids = rules.get(b.ruleset_id), (b.first_pokemon_id, b.second_pokemon_id)
        if not rule or (rule.battle_format, rule.ev_policy, rule.nature_policy) != ("singles-1v1", "neutral", "neutral"):
            continue
        base = [stats.get((f"ruleset|{b.ruleset_id}", i)) for i in ids]
        if any(s is None or None in s.values() for s in base):
            continue
        own = [{n: (2 * v + rule.iv) * rule.level // 100 + (rule.level + 10 if n == "hp" else 5) for n, v in s.items()} for s in base]
        hits = []
        for me, it in ((0, 1), (1, 0)):
            best = Fraction(0)
            for r in moves[f"ruleset|{b.ruleset_id}", ids[me]].values():
                if r.damage_class_name in ("physical", "special"):
                    kind = "" if r.damage_class_name == "physical" else "special_"
                    force = (Fraction(2 * rule.level, 5) + 2) * Fraction(r.expected_power) * own[me][f"{kind}attack"] / own[it][f"{kind}defense"] / 50 + 2
                    best = max(best, force * prod(m for t in builds[ids[it]] for m in edges[r.type_id, t]))
            hits.append(best)
        want[b.battle_id] = (None, None)
        health, turn = [own[0]["hp"], own[1]["hp"]], 0
        order = (0, 1) if own[0]["speed"] >= own[1]["speed"] else (1, 0)
        while any(hits) and min(health) > 0:
            turn += 1
            for me in order:
                health[1 - me] -= hits[me]
                if health[1 - me] <= 0:
                    want[b.battle_id] = (me == 0, turn)
                    break
    assert got == want and len(want) > 100
