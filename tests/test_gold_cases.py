"""Products on a small worked example of types, edges and creatures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from jsonstrata.functions.columns import expected_value
from jsonstrata.plans import gold

EDGES = [(1, 2, "2.0"), (1, 3, "2.0"), (2, 2, "0.5"), (2, 3, "0.5"), (3, 2, "2.0"), (3, 3, "0.5"), (4, 3, "0.0")]


def _inputs(spark):
    types = spark.createDataFrame([(i, f"t{i}") for i in range(1, 5)], "type_id long, type_name string")
    damage = spark.createDataFrame(
        [(a, d, Decimal(w)) for a, d, w in EDGES], "source_type_id long, target_type_id long, damage_multiplier decimal(3,1)"
    )
    rulesets = spark.createDataFrame([("rs-a",), ("rs-b",)], "ruleset_id string")
    return types, damage, rulesets


def test_dense_matrix(spark):
    types, damage, rulesets = _inputs(spark)
    m = gold.fact_type_matchup(types, damage, rulesets).where(F.col("ruleset_key") == "ruleset|rs-a")
    classes = {r["matchup_class"]: r["n"] for r in m.groupBy("matchup_class").agg(F.count("*").alias("n")).collect()}
    assert classes == {"super_effective": 3, "resisted": 3, "immune": 1, "neutral": 9}
    key = m.where("attacking_type_id = 4 and defending_type_id = 3").collect()[0]["matchup_key"]
    assert key == "matchup|rs-a|4|3"


def test_combined_multipliers(spark):
    types, damage, _ = _inputs(spark)
    members = spark.createDataFrame([(10, 2), (10, 3), (20, 2), (30, 1)], "pokemon_id long, type_id long")
    got = {r["pokemon_id"]: r for r in gold.creature_matchups(members, types, damage).collect()}

    def simple(items):
        return [(i["type_id"], i["multiplier"]) for i in items]

    assert simple(got[10]["weaknesses"]) == [(1, 4.0)]
    assert simple(got[10]["resistances"]) == [(2, 0.25)]
    assert simple(got[10]["immunities"]) == [(4, 0.0)]
    assert simple(got[20]["weaknesses"]) == [(1, 2.0), (3, 2.0)]
    assert simple(got[20]["resistances"]) == [(2, 0.5)]
    assert got[20]["immunities"] == []
    assert got[30]["weaknesses"] == got[30]["resistances"] == got[30]["immunities"] == []


def test_combined_multipliers_against_dense_brute_force(spark):
    """The sparse edge join equals the product over a fully densified matrix."""
    types, damage, _ = _inputs(spark)
    members = spark.createDataFrame([(10, 2), (10, 3), (20, 2), (30, 1), (40, 3), (40, 4)], "pokemon_id long, type_id long")
    dense = (
        members.crossJoin(types.select(F.col("type_id").alias("a")))
        .join(damage, (F.col("a") == F.col("source_type_id")) & (F.col("type_id") == F.col("target_type_id")), "left")
        .groupBy("pokemon_id", "a")
        .agg(F.product(F.coalesce(F.col("damage_multiplier").cast("double"), F.lit(1.0))).alias("m"))
    )
    want = {}
    for r in dense.collect():
        if r["m"] != 1.0:
            want.setdefault(r["pokemon_id"], []).append((r["a"], r["m"]))
    got = {}
    for r in gold.creature_matchups(members, types, damage).collect():
        items = [(i["type_id"], i["multiplier"]) for k in ("weaknesses", "resistances", "immunities") for i in r[k]]
        if items:
            got[r["pokemon_id"]] = items
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_expected_power(spark):
    df = spark.createDataFrame([(110, 70), (90, None), (None, 50), (0, 0)], "power int, acc int")
    got = [r[0] for r in df.select(expected_value("power", "acc")).collect()]
    assert got == [Decimal("77.00"), Decimal("90.00"), None, Decimal("0.00")]
