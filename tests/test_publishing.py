"""Publishing jobs on a small clean world, and with one product broken (all payloads are made up for the tests)."""

from __future__ import annotations

import tempfile

import pytest
from jsonstrata.plans.lakehouse import Lakehouse
from tests.builders import fetch, link, write_inputs
from tests.test_silver_cases import creature

ENGLISH = link("language", 9, "en")
STATS = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]
RULESET = {
    "ruleset_id": "scarlet-violet|singles|level-50|v1", "version_group_name": "scarlet-violet", "battle_format": "singles",
    "level": 50, "iv": 31, "ev_policy": "none", "nature_policy": "neutral", "terastalization_enabled": False, "rule_version": 1,
}


def texts(name: str) -> dict:
    return {
        "names": [{"name": name, "language": ENGLISH}],
        "flavor_text_entries": [{"flavor_text": f"About {name}.", "language": ENGLISH}],
        "effect_entries": [{"effect": f"Effect of {name}.", "short_effect": "Short.", "language": ENGLISH}],
        "genera": [{"genus": "Test kind", "language": ENGLISH}],
        "generation": link("generation", 1),
    }


def world(spark, strong_against: tuple[int, ...] = (2,), stats: int = 6, name: object = "mon1") -> Lakehouse:
    learned = {"level_learned_at": 5, "order": None, "move_learn_method": link("move-learn-method", 1),
               "version_group": link("version-group", 25, "scarlet-violet")}
    own_stats = [{"base_stat": 50, "effort": 0, "stat": link("stat", i, n)} for i, n in enumerate(STATS[:stats], 1)]
    pokemon = creature(1, name=name, stats=own_stats, moves=[{"move": link("move", 9), "version_group_details": [learned]}])
    flags = ["is_baby", "is_legendary", "is_mythical", "has_gender_differences", "forms_switchable"]
    species = {"id": 1, "name": "mon1", "order": 1, "gender_rate": 4, "capture_rate": 45, "base_happiness": 70, "hatch_counter": 20,
               "growth_rate": link("growth-rate", 1), "color": link("pokemon-color", 1), **dict.fromkeys(flags, False), **texts("Mon")}
    move = {"id": 9, "name": "move-9", "accuracy": 100, "pp": 10, "priority": 0, "power": 40,
            "damage_class": link("move-damage-class", 2, "physical"), "type": link("type", 2), **texts("Nine")}
    responses = [
        fetch("pokemon", 1, pokemon),
        fetch("pokemon-species", 1, species),
        fetch("move", 9, move),
        fetch("ability", 3, {"id": 3, "name": "ability-3", "is_main_series": True, **texts("Three")}),
    ]
    relations = {"double_damage_to": [link("type", i) for i in strong_against], "half_damage_to": [], "no_damage_to": []}
    lookups = [
        fetch("type", i, {"id": i, "name": f"type-{i}", "damage_relations": relations, **texts(f"Type {i}")}) for i in (1, 2)
    ]
    lookups += [fetch("stat", i, {"id": i, "name": n, "is_battle_only": False}) for i, n in enumerate(STATS, 1)]
    lookups.append(fetch("language", 9, {"id": 9, "name": "en", "official": True, "iso639": "en", "iso3166": "us"}))
    return Lakehouse(spark, write_inputs(spark, responses, lookups, rulesets=[RULESET]), materialize=True)


@pytest.mark.parametrize("name", [5, {"text": "mon1"}, ["mon1"], True])
def test_a_name_of_another_type_is_no_name(spark, name):
    lakehouse = world(spark, name=name)
    assert lakehouse.silver("pokemon").count() == 0
    assert [r["validation_errors"] for r in lakehouse.quarantine("pokemon").select("validation_errors").collect()] == ["null_pokemon_name"]


@pytest.mark.parametrize("name", [5, {"text": "kind"}, ["kind"], False])
def test_a_link_name_of_another_type_reads_null(spark, name):
    odd = {"name": name, "url": link("type", 2)["url"]}
    species = fetch("pokemon", 1, creature(1, species=odd))
    move = fetch("move", 9, {"id": 9, "name": "move-9", "priority": 0, "type": odd, "damage_class": odd, "generation": link("generation", 1)})
    lakehouse = Lakehouse(spark, write_inputs(spark, [species, move]))
    assert [tuple(r) for r in lakehouse.silver("pokemon").select("species_id", "species_name").collect()] == [(2, None)]
    columns = ["type_id", "type_name", "damage_class_id", "damage_class_name", "generation_name"]
    assert [tuple(r) for r in lakehouse.silver("move").select(*columns).collect()] == [(2, None, 2, None, "generation-1")]
