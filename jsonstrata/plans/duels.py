"""What battles between two creatures come to when nothing is left to chance.

Both use their most damaging move every turn, so each needs a fixed number of turns to
bring the other down.  Comparing the two numbers decides the battle; no turn has to be
played.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonstrata.functions.columns import surrogate_key
from jsonstrata.plans.counters import CLASS_STATS, NO_TYPE, type_multipliers
from jsonstrata.plans.gold import BATTLE_STATS

# Rulesets whose stats follow from level and base values alone.
PLAIN_RULES = "battle_format = 'singles-1v1' and ev_policy = 'neutral' and nature_policy = 'neutral'"


def fighters(bridge: DataFrame, battle_stats: DataFrame, pokemon_type: DataFrame, damage: DataFrame) -> DataFrame:
    """Per ruleset and creature: stats, the strongest move of each class and type, and what hits it harder or softer."""
    best = bridge.where("expected_power > 0 and damage_class_name in ('physical', 'special')").groupBy(
        "ruleset_key", "pokemon_id", F.col("damage_class_name").alias("class"), F.coalesce("type_id", F.lit(NO_TYPE)).alias("type_id")
    ).agg((F.max("expected_power") * 100).cast("double").alias("power"))
    moves = best.groupBy("ruleset_key", "pokemon_id").agg(F.collect_list(F.struct("class", "type_id", "power")).alias("moves"))
    builds, multipliers = type_multipliers(pokemon_type, damage)
    # A build that nothing hits harder or softer has no row here.
    against = multipliers.groupBy("build").agg(F.map_from_entries(F.collect_list(F.struct("source_type_id", "multiplier"))).alias("multipliers"))
    stats = battle_stats.select("ruleset_key", "pokemon_id", *BATTLE_STATS.values()).dropna()
    return stats.join(moves, ["ruleset_key", "pokemon_id"], "left").join(builds.join(against, "build", "left").drop("build"), "pokemon_id", "left")


def _stat(side: str, name: str) -> Column:
    """A stat at the ruleset's level."""
    grown = F.floor((2 * F.col(f"{side}.{name}") + F.col("iv")) * F.col("level") / 100)
    return (grown + (F.col("level") + 10 if name == "hp" else 5)).cast("double")


def _turns_to_win(side: str, other: str) -> Column:
    """Turns that ``side`` needs to bring ``other`` down; NULL when it can do no damage.

    Damage is a fraction of whole numbers.  Numerator and denominator are kept apart up to
    the last division, so that an exact number of turns is not rounded up to the next.
    """

    def turns(move: Column) -> Column:
        attack = F.when(move["class"] == "physical", _stat(side, CLASS_STATS["physical"][0])).otherwise(_stat(side, CLASS_STATS["special"][0]))
        defence = F.when(move["class"] == "physical", _stat(other, CLASS_STATS["physical"][1])).otherwise(_stat(other, CLASS_STATS["special"][1]))
        multiplier = F.coalesce(F.try_element_at(F.col(f"{other}.multipliers"), move["type_id"]), F.lit(1.0))
        # ((2 level / 5 + 2) power attack / defence / 50 + 2) multiplier, with the power in hundredths.
        unit = 25_000 * defence
        hurt = ((2 * F.col("level") + 10) * move["power"] * attack + 2 * unit) * multiplier
        return F.when(hurt > 0, F.ceil(_stat(other, "hp") * unit / hurt))

    return F.array_min(F.transform(f"{side}.moves", turns))


def simulate_battles(battles: DataFrame, rulesets: DataFrame, fighters: DataFrame) -> DataFrame:
    """For every recorded pairing under plain rules, who wins and in how many turns.

    The faster creature strikes first, at equal speed the one named first.  Both results
    are NULL when neither can do damage.  What really happened has no influence.
    """
    rules = rulesets.where(PLAIN_RULES).select("ruleset_id", "level", "iv", surrogate_key("ruleset", "ruleset_id").alias("ruleset_key"))
    pairs = battles.select("battle_id", "ruleset_id", "first_pokemon_id", "second_pokemon_id").join(F.broadcast(rules), "ruleset_id")
    for side in ("first", "second"):
        own = fighters.select("ruleset_key", F.col("pokemon_id").alias(f"{side}_pokemon_id"), F.struct("*").alias(side))
        pairs = pairs.join(own, ["ruleset_key", f"{side}_pokemon_id"])
    known = pairs.select("battle_id", (_stat("first", "speed") >= _stat("second", "speed")).alias("_faster"),
                         _turns_to_win("first", "second").alias("_first"), _turns_to_win("second", "first").alias("_second"))
    first_wins = (
        F.when(F.col("_first").isNull() & F.col("_second").isNull(), None)
        .when(F.col("_second").isNull() | (F.col("_first") < F.col("_second")), True)
        .when(F.col("_first").isNull() | (F.col("_first") > F.col("_second")), False)
        .otherwise(F.col("_faster"))
    )
    return known.select("battle_id", first_wins.alias("first_wins"), F.least("_first", "_second").cast("int").alias("turn_count"))
