"""Recorded battles beside what was known about both creatures when they were fought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonstrata.functions.columns import url_id
from jsonstrata.operators.as_of import BROADCAST_VERSIONS, as_of
from jsonstrata.plans.gold import BATTLE_STATS
from jsonstrata.plans.silver import DAMAGE_LISTS, NEWEST_ORDER, with_payload

# Battles from these instants on (UTC) validate and test what is learned from the earlier ones.
VALIDATION_FROM, TEST_FROM = "2026-05-01T00:00:00Z", "2026-06-01T00:00:00Z"
SIDES = ("first", "second")


def creature_states(history: DataFrame) -> DataFrame:
    """Stored creature versions with ``state``: id, the greatest value of each named stat, and the types."""
    rows = with_payload(history.where("endpoint = 'pokemon'"), "pokemon", ["id", "stats", "types"])
    stats = F.filter(
        "payload.stats",
        lambda s: url_id(s.stat.url).isNotNull() & s.stat["name"].isNotNull() & (s.base_stat >= 0) & (s.effort >= 0),
    )
    greatest = lambda name: F.array_max(F.transform(F.filter(stats, lambda s: s.stat["name"] == name), lambda s: s.base_stat))
    types = F.filter("payload.types", lambda t: t.slot.isNotNull() & url_id(t.type.url).isNotNull() & t.type["name"].isNotNull())
    state = F.struct(
        F.col("payload.id").alias("id"),
        *[greatest(name).alias(column) for name, column in BATTLE_STATS.items()],
        F.coalesce(F.transform(types, lambda t: url_id(t.type.url)), F.array().cast("array<bigint>")).alias("types"),
    )
    return rows.select("source_url", *NEWEST_ORDER, state.alias("state"))


def type_states(history: DataFrame) -> DataFrame:
    """Stored type versions with ``state``: id and the multiplier of each listed target type, repeats included."""
    rows = with_payload(history.where("endpoint = 'type'"), "type", ["id", "name", "damage_relations"])

    def edges(name: str, multiplier: float) -> Column:
        listed = F.filter(f"payload.damage_relations.{name}", lambda t: url_id(t.url).isNotNull() & t["name"].isNotNull())
        found = F.transform(listed, lambda t: F.struct(url_id(t.url).alias("target"), F.lit(multiplier).alias("multiplier")))
        return F.coalesce(found, F.array().cast("array<struct<target: bigint, multiplier: double>>"))

    every = F.concat(*[edges(name, multiplier) for name, multiplier in DAMAGE_LISTS])
    named = F.when(F.col("payload.name").isNotNull(), every).otherwise(F.array().cast("array<struct<target: bigint, multiplier: double>>"))
    return rows.select("source_url", *NEWEST_ORDER, F.struct(F.col("payload.id").alias("id"), named.alias("edges")).alias("state"))


def _known(events: DataFrame, versions: DataFrame, id_column: str, broadcast_versions: int) -> DataFrame:
    """``events`` with each ``state`` that carried their id at ``fought_at``: one row for each URL that did."""
    urls = versions.select(F.col("state.id").alias(id_column), "source_url").where(F.col(id_column).isNotNull()).distinct()
    found = as_of(events.join(urls, id_column), versions, "source_url", "fought_at", NEWEST_ORDER, "state", broadcast_versions)
    return found.where(F.col("state.id") == F.col(id_column))


def _combined(edges: Column, targets: Column) -> Column:
    """Product of the multipliers of all ``edges`` into each of the ``targets``; 1 without any."""
    one = F.lit(1.0)
    into = lambda target: F.aggregate(F.filter(edges, lambda e: e.target == target), one, lambda product, e: product * e.multiplier)
    return F.aggregate(targets, one, lambda product, target: product * into(target))


def battle_features(history: DataFrame, battles: DataFrame, broadcast_versions: int = BROADCAST_VERSIONS) -> DataFrame:
    """One row per decided battle: both creatures' stats and type advantage as known at ``fought_at``.

    Only versions observed up to that instant count, so what is learned from the rows
    cannot know the future, and later versions change none of them.  ``history``
    holds the stored versions with their bodies.  ``advantage`` is the greatest combined
    multiplier of one of a side's types against the other side.
    """
    history = history.where("endpoint in ('pokemon', 'type')")
    creatures, types = creature_states(history).checkpoint(), type_states(history).checkpoint()
    decided = battles.where("first_won is not null").drop("turn_count")

    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_pokemon_id").alias("pokemon_id")) for s in SIDES])
    fighters = decided.select("battle_id", "fought_at", F.inline(sides))
    known = _known(fighters, creatures, "pokemon_id", broadcast_versions)
    own = lambda side, column: F.when(F.col("side") == side, F.col(f"state.{column}"))
    pairs = known.groupBy("battle_id", "fought_at").agg(
        *[F.max(own(s, c)).alias(f"{s}_{c}") for s in SIDES for c in BATTLE_STATS.values()],
        *[F.flatten(F.collect_list(own(s, "types"))).alias(f"{s}_types") for s in SIDES],
    )
    pairs = pairs.withColumn("_typed", (F.size("first_types") > 0) & (F.size("second_types") > 0))

    distinct = {s: F.array_distinct(f"{s}_types") for s in SIDES}

    def attacks_of(side: str, other: str) -> Column:
        attack = lambda t: F.struct(F.lit(side).alias("side"), t.alias("type_id"), F.col(f"{other}_types").alias("targets"))
        return F.transform(distinct[side], attack)

    attacks = F.concat(attacks_of(*SIDES), attacks_of(*SIDES[::-1]))
    attacks = _known(pairs.where("_typed").select("battle_id", "fought_at", F.inline(attacks)), types, "type_id", broadcast_versions)
    per_type = attacks.groupBy("battle_id", "side", "type_id").agg(F.product(_combined(F.col("state.edges"), F.col("targets"))).alias("m"))
    mine = lambda side: F.when(F.col("side") == side, F.col("m"))
    best = per_type.groupBy("battle_id").agg(
        *[F.max(mine(s)).alias(f"{s}_best") for s in SIDES], *[F.count(mine(s)).alias(f"{s}_known") for s in SIDES]
    )

    # A type without a version at the time has no edges, which means a multiplier of 1.
    unknown = lambda s: F.coalesce(f"{s}_known", F.lit(0)) < F.size(distinct[s])
    advantage = lambda s: F.when(F.col("_typed"), F.greatest(f"{s}_best", F.when(unknown(s), F.lit(1.0))))
    split = F.when(F.col("fought_at") < F.lit(VALIDATION_FROM).cast("timestamp"), "train")
    split = split.when(F.col("fought_at") < F.lit(TEST_FROM).cast("timestamp"), "validation").otherwise("test")
    rows = decided.join(pairs.drop("fought_at"), "battle_id", "left").join(best, "battle_id", "left")
    side_columns = lambda s: [f"{s}_pokemon_id", *[f"{s}_{c}" for c in BATTLE_STATS.values()], advantage(s).alias(f"{s}_advantage")]
    return rows.select("battle_id", "fought_at", "ruleset_id", *side_columns("first"), *side_columns("second"), "first_won", split.alias("split"))
