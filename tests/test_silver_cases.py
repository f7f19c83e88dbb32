"""Decoding and validation of the normalised tables on hand-built payloads.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from jsonstrata.plans.lakehouse import Lakehouse
from tests.builders import fetch, link, write_inputs


def creature(ident, **over):
    body = {
        "id": ident,
        "name": f"mon{ident}",
        "base_experience": 10,
        "height": 7,
        "weight": 69,
        "is_default": True,
        "order": ident,
        "species": link("pokemon-species", ident),
        "types": [{"slot": 1, "type": link("type", 2)}],
        "stats": [{"base_stat": 0, "effort": 1, "stat": link("stat", 1, "hp")}],
        "abilities": [{"is_hidden": False, "slot": 1, "ability": link("ability", 3)}],
        "moves": [
            {
                "move": link("move", 9),
                "version_group_details": [
                    {"level_learned_at": 5, "order": None, "move_learn_method": link("move-learn-method", 1),
                     "version_group": link("version-group", 25, "scarlet-violet")},
                    {"level_learned_at": -1, "order": 1, "move_learn_method": link("move-learn-method", 1),
                     "version_group": link("version-group", 25, "scarlet-violet")},
                ],
            }
        ],
    }
    body.update(over)
    return body


@pytest.fixture(scope="module")
def lakehouse(spark):
    rows = [
        fetch("pokemon", 1, creature(1, height=3), minute=1),
        fetch("pokemon", 1, creature(1), minute=5),  # newer version of the same URL wins
        fetch("pokemon", 2, '{"id": 2, "name": "two", "height": "67", "weight": 1, "is_default": true}'),
        fetch("pokemon", 3, creature(3)),
        fetch("pokemon", 33, creature(3, name="copy")),  # second URL carrying id 3
        fetch("pokemon", 4, creature(4, is_default=None, base_experience=-1)),
        fetch("pokemon", 5, creature(5, species=link("pokemon-species", 5, slash=False), types=[], stats=None)),
        fetch("pokemon", 6, creature(6, species=link("pokemon-species", "abc"))),
    ]
    return Lakehouse(spark, write_inputs(spark, responses=rows))


def test_newest_version_and_metric_units(lakehouse):
    row = lakehouse.silver("pokemon").where("pokemon_id = 1").collect()
    assert len(row) == 1
    assert row[0]["height_dm"] == 7 and row[0]["height_m"] == Decimal("0.70")
    assert row[0]["weight_kg"] == Decimal("6.90") and row[0]["species_id"] == 1


def test_error_codes_in_rule_order(lakehouse):
    rejected = {
        r["source_url"].rstrip("/").rsplit("/", 1)[1]: r["validation_errors"]
        for r in lakehouse.quarantine("pokemon").collect()
    }
    assert rejected["2"] == "invalid_height_dm"  # a number given as a string reads NULL
    assert rejected["3"] == rejected["33"] == "duplicate_pokemon_id"
    assert rejected["4"] == "null_is_default; negative_base_experience"
    published = sorted(r["pokemon_id"] for r in lakehouse.silver("pokemon").collect())
    assert published == [1, 5, 6]


def test_link_ids(lakehouse):
    ids = {r["pokemon_id"]: r["species_id"] for r in lakehouse.silver("pokemon").collect()}
    assert ids[5] == 5  # no trailing slash
    assert ids[6] is None  # non-numeric last segment


def test_children_from_newest_versions(lakehouse):
    types = lakehouse.silver("pokemon_type").collect()
    # id 5 has an empty types array and gives no row; copies of id 3 both give rows.
    assert sorted(r["pokemon_id"] for r in types) == [1, 3, 3, 4, 6]
    stats = lakehouse.silver("pokemon_stat").collect()
    assert all(r["base_stat"] == 0 for r in stats)  # a stat of 0 is valid
    assert 5 not in {r["pokemon_id"] for r in stats}  # NULL stats array
    moves = lakehouse.staged("pokemon_move").collect()
    bad = [r for r in moves if not r["is_valid"]]
    assert bad and all(r["validation_errors"] == "invalid_level_learned_at" for r in bad)


def test_gate_counts_repeated_keys(lakehouse):
    from jsonstrata.plans import silver

    g = silver.gate(silver.SPECS["pokemon_type"], lakehouse.silver("pokemon_type")).collect()[0]
    assert g["duplicate_count"] == 1  # (3, slot 1) twice


def test_translations_pick_first_english_entry(spark):
    ability = {
        "id": 7,
        "name": "calm",
        "is_main_series": True,
        "generation": link("generation", 3),
        "names": [{"name": "Ruhig", "language": link("language", 6, "de")},
                  {"name": " Calm ", "language": link("language", 9, "en")}],
        "flavor_text_entries": [{"flavor_text": "Line one.\r\nLine\ftwo.\n\nEnd", "language": link("language", 9, "en")},
                                {"flavor_text": "second", "language": link("language", 9, "en")}],
        "effect_entries": [{"effect": "Long\neffect", "short_effect": None, "language": link("language", 9, "en")}],
    }
    lh = Lakehouse(spark, write_inputs(spark, responses=[fetch("ability", 7, ability)]))
    (row,) = lh.silver("ability_translation").collect()
    assert row["localized_name"] == " Calm " and row["language_id"] == 9
    assert row["flavor_text"] == "Line one. Line two. End"
    assert row["effect_text"] == "Long effect" and row["short_effect_text"] is None
    (dim,) = lh.gold("dim_ability").collect()
    assert dim["description"] == "Long effect" and dim["ability_name"] == " Calm "


def test_rejected_batch_stores_nothing(spark):
    ok = fetch("move", 1, {"id": 1, "name": "a", "priority": 0}, run_id="r1")
    nan = fetch("move", 2, '{"id": 2, "name": "b", "priority": NaN}', run_id="r2",
                run_start=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    good_same_run = fetch("move", 3, {"id": 3, "name": "c", "priority": 0}, run_id="r2",
                          run_start=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    lh = Lakehouse(spark, write_inputs(spark, responses=[ok, nan, good_same_run]))
    assert sorted(r["resource_id"] for r in lh.history.collect()) == [1]
    verdicts = {r["run_id"]: (r["passed"], r["json_count"]) for r in lh.batch_checks.collect()}
    assert verdicts == {"r1": (True, 0), "r2": (False, 1)}
