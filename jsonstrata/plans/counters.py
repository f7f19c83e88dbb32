"""Which creatures hit a given one hardest, without trying every creature on every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonstrata.operators.modelling import group_product

# Stats that a move of each damage class sets against each other: the attacker's and the target's.
CLASS_STATS = {"physical": ("attack", "defense"), "special": ("special_attack", "special_defense")}
NO_TYPE = -1


def type_multipliers(pokemon_type: DataFrame, damage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each creature's ``build`` (its sorted types), and the multiplier of attacking types against each build.

    Few builds exist however many creatures there are.  An attacking type without an
    edge into a build has no row, which means 1; repeated types and edges count again.
    """
    builds = pokemon_type.groupBy("pokemon_id").agg(F.sort_array(F.collect_list("type_id")).alias("build"))
    parts = builds.select("build").distinct().select("build", F.posexplode("build").alias("place", "target_type_id"))
    hits = parts.join(damage.select("source_type_id", "target_type_id", "damage_multiplier"), "target_type_id")
    return builds, group_product(hits, ["build", "source_type_id"], "damage_multiplier", "multiplier")


def strongest(rows: DataFrame, group: list[str], power: str, k: int) -> DataFrame:
    """The ``k`` creatures of each group with the greatest ``power``, ties by lower id."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(power), "pokemon_id"))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def candidates(bridge: DataFrame, battle_stats: DataFrame, k: int) -> DataFrame:
    """Per ruleset, damage class and move type, the ``k`` creatures whose best move is strongest.

    Against one target all moves of a class and type are scaled alike.  So a creature
    outside this list is beaten there by at least ``k`` others on every target, and
    can be left out of all further comparisons.
    """
    stats = battle_stats.select("ruleset_key", "pokemon_id", *[own for own, _ in CLASS_STATS.values()])
    attack = F.coalesce(*[F.when(F.col("damage_class_name") == name, F.col(own)) for name, (own, _) in CLASS_STATS.items()])
    moves = bridge.where("expected_power > 0").join(stats, ["ruleset_key", "pokemon_id"]).withColumn("power", F.col("expected_power").cast("double") * attack)
    # Equally strong moves: the lowest id.
    best = moves.where("power > 0").groupBy(
        "ruleset_key", F.col("damage_class_name").alias("class"), F.coalesce("type_id", F.lit(NO_TYPE)).alias("type_id"), "pokemon_id"
    ).agg(F.max(F.struct("power", (-F.col("move_id")).alias("move"))).alias("best"))
    return strongest(best.select("*", "best.*").drop("best"), ["ruleset_key", "class", "type_id"], "power", k)


def creature_counters(
    bridge: DataFrame, battle_stats: DataFrame, pokemon_type: DataFrame, damage: DataFrame, counters: int = 10
) -> DataFrame:
    """For every creature and ruleset the ``counters`` others whose best available move does most damage.

    Damage is a move's expected power times its type multiplier times attack over
    defence.  The search narrows in three steps, none of which can lose a counter: the
    strongest creatures for each move type, of those the strongest against each build of
    types, and of those the strongest against the target's own defences.
    """
    k = counters + 1  # a creature is no counter of its own
    builds, multipliers = type_multipliers(pokemon_type, damage)
    targets = battle_stats.select("ruleset_key", "pokemon_id", *[d for _, d in CLASS_STATS.values()]).join(builds, "pokemon_id")

    scaled = targets.select("ruleset_key", "build").distinct().join(candidates(bridge, battle_stats, k), "ruleset_key")
    scaled = scaled.join(multipliers.withColumnRenamed("source_type_id", "type_id"), ["build", "type_id"], "left")
    scaled = scaled.withColumn("power", F.col("power") * F.coalesce("multiplier", F.lit(1.0))).where("power > 0")
    per_class = scaled.groupBy("ruleset_key", "build", "class", "pokemon_id").agg(F.max(F.struct("power", "move")).alias("best"))
    per_class = strongest(per_class.select("*", "best.*").drop("best"), ["ruleset_key", "build", "class"], "power", k)
    attacker = F.struct("class", F.col("pokemon_id").alias("counter_pokemon_id"), "power", "move")
    lists = per_class.groupBy("ruleset_key", "build").agg(F.collect_list(attacker).alias("attackers"))

    pairs = targets.join(lists, ["ruleset_key", "build"]).select("*", F.inline("attackers")).where("counter_pokemon_id != pokemon_id")
    defence = _by_class(lambda name: F.col(CLASS_STATS[name][1]))
    other = _by_class(lambda name: next(F.col(d) for c, (_, d) in CLASS_STATS.items() if c != name))
    # Damage over two different defences is compared without dividing, so that equal values stay equal.
    value = F.col("power") * F.when(other > 0, other).otherwise(1)
    hit = F.struct(value.alias("value"), "move", (F.col("power") / defence).alias("damage"))
    best = pairs.where(defence > 0).groupBy("ruleset_key", "pokemon_id", "counter_pokemon_id").agg(F.max(hit).alias("hit"))
    order = Window.partitionBy("ruleset_key", "pokemon_id").orderBy(F.desc("hit.value"), "counter_pokemon_id")
    ranked = best.withColumn("counter_rank", F.row_number().over(order)).where(F.col("counter_rank") <= counters)
    return ranked.select(
        "ruleset_key", "pokemon_id", "counter_rank", "counter_pokemon_id", (-F.col("hit.move")).alias("move_id"), F.col("hit.damage").alias("damage")
    )


def _by_class(column) -> Column:
    return F.coalesce(*[F.when(F.col("class") == name, column(name)) for name in CLASS_STATS])
