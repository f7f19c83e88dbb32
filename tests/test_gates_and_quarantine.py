"""Quarantine and gate reports on hand-built payloads with known faults (made up for the tests)."""

from __future__ import annotations

import pytest

from jsonstrata import tables
from tests.builders import fetch, link, write_inputs
from tests.conftest import spark
from tests.test_publishing import RULESET, texts
from tests.test_silver_cases import creature

ZERO = {"technical_null_count": 0, "range_violation_count": 0, "duplicate_count": 0}


@pytest.fixture(scope="module")
def base(spark):
    twice = [{"slot": 1, "type": link("type", 2)}] * 2
    responses = [
        fetch("pokemon", 1, creature(1, types=twice)),
        fetch("pokemon", 2, creature(2, name=None, height=-1)),
        fetch("pokemon", 3, creature(3)), fetch("pokemon", 33, creature(3)),  # two URLs with one id
        fetch("move", 9, {"id": 9, "name": "move-9", "priority": 0, "accuracy": 101, "pp": -1, **texts("Nine")}),
        fetch("move", 10, {"id": 10, "name": "move-10", "priority": 0, "accuracy": 101, "pp": -1}),
        fetch("ability", 3, {"id": 3, "name": "ability-3", "is_main_series": None, **texts("Three")}),
    ]
    # Type 1 names type 2 as a target twice.
    relations = {"double_damage_to": [link("type", 2)] * 2, "half_damage_to": None, "no_damage_to": []}
    lookups = [fetch("type", i, {"id": i, "name": f"type-{i}", "damage_relations": relations if i == 1 else None}) for i in (1, 2)]
    return write_inputs(spark, responses, lookups, rulesets=[RULESET])


def test_quarantined_rows_and_their_summary(spark, base):
    rejected = tables.quarantine_rows(spark, base).collect()
    found = sorted((r.entity, r.source_url.rsplit("/", 2)[1], r.validation_errors) for r in rejected)
    assert found == [
        ("ability", "3", "null_is_main_series"),
        ("move", "10", "invalid_accuracy_pct; negative_pp"), ("move", "9", "invalid_accuracy_pct; negative_pp"),
        ("pokemon", "2", "null_pokemon_name; invalid_height_dm"),
        ("pokemon", "3", "duplicate_pokemon_id"), ("pokemon", "33", "duplicate_pokemon_id"),
        # One of every creature's two ways to learn a move has a negative level.
        *[("pokemon_move", i, "invalid_level_learned_at") for i in ("1", "2", "3", "33")],
    ]
    summary = [tuple(r) for r in tables.quarantine_summary(spark, base).collect()]
    assert sorted(n for *_, n in summary) == [1, 1, 2, 2, 4] and sum(n for *_, n in summary) == len(found)


def test_normalised_table_gates(spark, base):
    gates = {r.table_name: r for r in tables.check_silver_tables(spark, base).collect()}
    assert len(gates) == 16
    for name, row in gates.items():
        # Creature 1 has its slot twice, creature 3 all rows twice; type 1 has its edge twice.
        repeated = {"pokemon_type": 2, "pokemon_stat": 1, "pokemon_ability": 1, "pokemon_move": 1, "type_damage_relation": 1}.get(name, 0)
        assert {k: row[k] for k in ZERO} == ZERO | {"duplicate_count": repeated}, name
        assert row.status == ("FAILED" if repeated else "SUCCESS")


def test_product_gates(spark, base):
    gates = {r["product"]: r for r in tables.check_gold_tables(spark, base).collect()}
    assert len(gates) == 8
    assert (gates["fact_type_matchup"].duplicate_count, gates["fact_type_matchup"].status) == (1, "FAILED")
    # The only stat is hp, so the other five are missing.
    assert (gates["fact_pokemon_battle_stats"].technical_null_count, gates["fact_pokemon_battle_stats"].status) == (1, "FAILED")
    assert all(r.status == "SUCCESS" for name, r in gates.items() if not name.startswith("fact_"))
