"""Published products: a creature catalog and battle marts per ruleset.

All products are built from published normalised tables.  Keys are
deterministic pipe-joined strings (see :func:`surrogate_key`).  Ruleset-scoped
products are built for every row of the rulesets table.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import (
    classify_weight,
    dominant_label,
    expected_value,
    first_non_null,
    latest_timestamp,
    surrogate_key,
)
from jsonstrata.operators.modelling import (
    collect_buckets,
    dense_pairs,
    group_product,
    nest_sorted,
    pivot_with_total,
)
from jsonstrata.operators.quality import check_table

# Stat names that become columns of the battle statistics, and their column names.
BATTLE_STATS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special-attack": "special_attack",
    "special-defense": "special_defense",
    "speed": "speed",
}


def _english(translations: DataFrame, id_col: str, *cols: str) -> DataFrame:
    return translations.where(F.col("language_code") == "en").select(id_col, *cols)


def dim_pokemon(
    pokemon: DataFrame,
    species: DataFrame,
    pokemon_type: DataFrame,
    pokemon_stat: DataFrame,
    pokemon_ability: DataFrame,
    species_translation: DataFrame,
    ability_translation: DataFrame,
    type_translation: DataFrame,
) -> DataFrame:
    """Catalog: one wide row per creature that has at least one ability row.

    Child lists are aggregated per creature before the joins, so the joins
    never fan out; all three aggregates are hash-partitioned by ``pokemon_id``
    and join without a further shuffle of each other.
    """
    types = nest_sorted(
        pokemon_type.join(_english(type_translation, "type_id", "localized_name"), "type_id", "left"),
        ["pokemon_id"],
        {"slot": F.col("slot"), "type_id": F.col("type_id"), "name": F.coalesce("localized_name", "type_name")},
        "types",
    )
    abilities = nest_sorted(
        pokemon_ability.join(_english(ability_translation, "ability_id", "localized_name"), "ability_id", "left"),
        ["pokemon_id"],
        {
            "slot": F.col("slot"),
            "ability_id": F.col("ability_id"),
            "name": F.coalesce("localized_name", "ability_name"),
            "is_hidden": F.col("is_hidden"),
        },
        "abilities",
    )
    stats = nest_sorted(
        pokemon_stat,
        ["pokemon_id"],
        {"stat_id": F.col("stat_id"), "name": F.col("stat_name"), "base_stat": F.col("base_stat"), "effort": F.col("effort")},
        "stats",
    )
    sp = species.select(
        "species_id", "generation_id", "generation_name", "is_baby", "is_legendary", "is_mythical",
        F.col("source_observed_at").alias("species_observed_at"),
    )
    en = _english(species_translation, "species_id", F.col("localized_name").alias("species_localized_name"), "genus",
                  F.col("flavor_text").alias("description"))
    p = pokemon.alias("p")
    return (
        p.join(abilities, "pokemon_id", "inner")
        .join(sp, "species_id", "left")
        .join(en, "species_id", "left")
        .join(types, "pokemon_id", "left")
        .join(stats, "pokemon_id", "left")
        .select(
            surrogate_key("pokemon", "pokemon_id").alias("pokemon_key"),
            "pokemon_id",
            F.coalesce("species_localized_name", "pokemon_name").alias("localized_name"),
            F.col("pokemon_name").alias("canonical_name"),
            "species_id",
            "genus",
            "description",
            "generation_id",
            "generation_name",
            "height_m",
            "weight_kg",
            "base_experience",
            "is_default",
            "is_baby",
            "is_legendary",
            "is_mythical",
            "types",
            "stats",
            "abilities",
            latest_timestamp("source_observed_at", "species_observed_at").alias("source_max_observed_at"),
        )
    )


def dim_ruleset(rulesets: DataFrame) -> DataFrame:
    """One row per ruleset with its key."""
    return rulesets.select(surrogate_key("ruleset", "ruleset_id").alias("ruleset_key"), *rulesets.columns)


def dim_type(types: DataFrame, type_translation: DataFrame) -> DataFrame:
    """Types with English display name (else canonical) and canonical name."""
    return types.join(_english(type_translation, "type_id", "localized_name"), "type_id", "left").select(
        surrogate_key("type", "type_id").alias("type_key"),
        "type_id",
        F.coalesce("localized_name", "type_name").alias("type_name"),
        F.col("type_name").alias("canonical_name"),
        "generation_id",
        "generation_name",
        "damage_class_id",
        "damage_class_name",
    )


def _description() -> Column:
    return first_non_null("short_effect_text", "effect_text", "flavor_text")


def dim_ability(abilities: DataFrame, ability_translation: DataFrame) -> DataFrame:
    """Abilities with English name and a description chosen by fallback."""
    en = _english(ability_translation, "ability_id", "localized_name", "short_effect_text", "effect_text", "flavor_text")
    return abilities.join(en, "ability_id", "left").select(
        surrogate_key("ability", "ability_id").alias("ability_key"),
        "ability_id",
        F.coalesce("localized_name", "ability_name").alias("ability_name"),
        F.col("ability_name").alias("canonical_name"),
        "is_main_series",
        "generation_id",
        "generation_name",
        _description().alias("description"),
    )


def dim_move(moves: DataFrame, move_translation: DataFrame) -> DataFrame:
    """Moves with English name, description and expected power."""
    en = _english(move_translation, "move_id", "localized_name", "short_effect_text", "effect_text", "flavor_text")
    return moves.join(en, "move_id", "left").select(
        surrogate_key("move", "move_id").alias("move_key"),
        "move_id",
        F.coalesce("localized_name", "move_name").alias("move_name"),
        _description().alias("description"),
        "damage_class_name",
        "type_id",
        "type_name",
        "power",
        "accuracy_pct",
        expected_value("power", "accuracy_pct").alias("expected_power"),
        "priority",
        "pp",
        "effect_chance_pct",
    )


def fact_type_matchup(types: DataFrame, damage: DataFrame, rulesets: DataFrame) -> DataFrame:
    """Dense attacker x defender matrix per ruleset; a missing edge means 1.0."""
    pairs = dense_pairs(types.select("type_id", "type_name"), "a_", "d_")
    edges = damage.select(
        F.col("source_type_id").alias("a_type_id"),
        F.col("target_type_id").alias("d_type_id"),
        "damage_multiplier",
    )
    cells = pairs.join(edges, ["a_type_id", "d_type_id"], "left").withColumn(
        "damage_multiplier", F.coalesce("damage_multiplier", F.lit(1.0).cast(T.DecimalType(3, 1)))
    )
    rs = rulesets.select("ruleset_id")
    return cells.crossJoin(rs).select(
        surrogate_key("matchup", "ruleset_id", "a_type_id", "d_type_id").alias("matchup_key"),
        surrogate_key("ruleset", "ruleset_id").alias("ruleset_key"),
        surrogate_key("type", "a_type_id").alias("attacking_type_key"),
        F.col("a_type_id").alias("attacking_type_id"),
        F.col("a_type_name").alias("attacking_type_name"),
        surrogate_key("type", "d_type_id").alias("defending_type_key"),
        F.col("d_type_id").alias("defending_type_id"),
        F.col("d_type_name").alias("defending_type_name"),
        F.col("damage_multiplier").cast(T.DecimalType(3, 1)).alias("damage_multiplier"),
        classify_weight("damage_multiplier").alias("matchup_class"),
    )


_MATCHUP_ITEM = T.ArrayType(
    T.StructType(
        [
            T.StructField("type_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("multiplier", T.DoubleType()),
        ]
    )
)


def creature_matchups(pokemon_type: DataFrame, types: DataFrame, damage: DataFrame) -> DataFrame:
    """Weakness, resistance and immunity arrays per creature that has type rows.

    The combined multiplier of an attacking type is the product, over the
    creature's type rows, of the edge from the attacker to that type (1.0 when
    absent).  Only existing edges are joined, so the work is proportional to
    the creature's type rows times the edges into them, never creatures times
    all types; an attacker with no edge into any of the creature's types has
    multiplier 1.0 and belongs to no bucket.
    """
    pt = pokemon_type.select("pokemon_id", F.col("type_id").alias("target_type_id"))
    edges = damage.select("source_type_id", "target_type_id", "damage_multiplier")
    attackers = types.select(F.col("type_id").alias("source_type_id"), F.col("type_name").alias("name"))
    hits = pt.join(edges, "target_type_id").join(attackers, "source_type_id")
    combined = group_product(hits, ["pokemon_id", "source_type_id", "name"], "damage_multiplier", "multiplier")
    item = F.struct(F.col("source_type_id").alias("type_id"), "name", "multiplier")
    m = F.col("multiplier")
    buckets = collect_buckets(
        combined,
        "pokemon_id",
        item,
        {"weaknesses": m > 1.0, "resistances": (m > 0.0) & (m < 1.0), "immunities": m == 0.0},
    )
    has_types = pokemon_type.select("pokemon_id").distinct()
    empty = F.array().cast(_MATCHUP_ITEM)
    return has_types.join(buckets, "pokemon_id", "left").select(
        "pokemon_id", *[F.coalesce(c, empty).alias(c) for c in ("weaknesses", "resistances", "immunities")]
    )


def fact_pokemon_battle_stats(
    catalog: DataFrame,
    pokemon_stat: DataFrame,
    pokemon_type: DataFrame,
    types: DataFrame,
    damage: DataFrame,
    rulesets: DataFrame,
) -> DataFrame:
    """Six stats as columns, their total, offence label and matchup arrays, per ruleset."""
    stats = pivot_with_total(pokemon_stat, "pokemon_id", "stat_name", "base_stat", BATTLE_STATS, "base_stat_total")
    matchups = creature_matchups(pokemon_type, types, damage)
    per_creature = (
        catalog.select("pokemon_key", "pokemon_id", F.col("localized_name").alias("pokemon_name"))
        .join(stats, "pokemon_id")
        .join(matchups, "pokemon_id")
    )
    rs = rulesets.select("ruleset_id")
    return per_creature.crossJoin(rs).select(
        surrogate_key("battle-stats", "ruleset_id", "pokemon_id").alias("pokemon_battle_stats_key"),
        surrogate_key("ruleset", "ruleset_id").alias("ruleset_key"),
        "pokemon_key",
        "pokemon_id",
        "pokemon_name",
        *[F.col(c).cast(T.IntegerType()).alias(c) for c in BATTLE_STATS.values()],
        F.col("base_stat_total").cast(T.IntegerType()).alias("base_stat_total"),
        dominant_label("attack", "special_attack", "physical", "special").alias("primary_offense"),
        "weaknesses",
        "resistances",
        "immunities",
    )


def bridge_pokemon_move(pokemon_move: DataFrame, catalog: DataFrame, moves: DataFrame, rulesets: DataFrame) -> DataFrame:
    """Ways a catalogued creature learns a published move in each ruleset's version group."""
    rs = rulesets.select("ruleset_id", F.col("version_group_name"))
    pm = pokemon_move.join(rs, "version_group_name").join(catalog.select("pokemon_id"), "pokemon_id", "left_semi")
    mv = moves.select(
        "move_key", "move_id", "move_name", "damage_class_name", "type_id", "type_name", "power", "accuracy_pct",
        "expected_power", "priority",
    )
    return pm.drop("move_name").join(mv, "move_id").select(
        surrogate_key("pokemon-move", "ruleset_id", "pokemon_id", "move_id", "learn_method_id", "level_learned_at").alias(
            "pokemon_move_key"
        ),
        surrogate_key("pokemon", "pokemon_id").alias("pokemon_key"),
        "pokemon_id",
        "move_key",
        "move_id",
        "move_name",
        "damage_class_name",
        "type_id",
        "type_name",
        "power",
        "accuracy_pct",
        "expected_power",
        "priority",
        "learn_method_id",
        "learn_method_name",
        "level_learned_at",
        surrogate_key("ruleset", "ruleset_id").alias("ruleset_key"),
        "ruleset_id",
    )


# ---------------------------------------------------------------- gates


@dataclass(frozen=True)
class ProductGate:
    required: Sequence[str]
    range_broken: Callable[[], Column | None]
    key: Sequence[str]


def _key_mismatch(key_col: str, prefix: str, id_col: str) -> Column:
    return F.col(key_col) != F.concat(F.lit(f"{prefix}|"), F.col(id_col).cast("string"))


GATES = {
    "dim_pokemon": ProductGate(
        ["pokemon_key", "pokemon_id", "localized_name", "canonical_name", "height_m", "weight_kg", "is_default",
         "types", "stats", "abilities", "source_max_observed_at"],
        lambda: _key_mismatch("pokemon_key", "pokemon", "pokemon_id")
        | (F.size("types") == 0) | (F.size("stats") == 0) | (F.size("abilities") == 0),
        ["pokemon_key"],
    ),
    "dim_ruleset": ProductGate(
        ["ruleset_key", "ruleset_id", "version_group_name", "battle_format", "level", "iv", "ev_policy",
         "nature_policy", "terastalization_enabled", "rule_version"],
        lambda: _key_mismatch("ruleset_key", "ruleset", "ruleset_id"),
        ["ruleset_key"],
    ),
    "dim_type": ProductGate(
        ["type_key", "type_id", "type_name", "canonical_name"],
        lambda: _key_mismatch("type_key", "type", "type_id"),
        ["type_key"],
    ),
    "dim_ability": ProductGate(
        ["ability_key", "ability_id", "ability_name", "canonical_name", "is_main_series"],
        lambda: _key_mismatch("ability_key", "ability", "ability_id"),
        ["ability_key"],
    ),
    "fact_type_matchup": ProductGate(
        ["matchup_key", "ruleset_key", "attacking_type_key", "attacking_type_id", "attacking_type_name",
         "defending_type_key", "defending_type_id", "defending_type_name", "damage_multiplier", "matchup_class"],
        lambda: ~F.col("damage_multiplier").isin(0, 0.5, 1, 2),
        ["matchup_key"],
    ),
    "fact_pokemon_battle_stats": ProductGate(
        ["pokemon_battle_stats_key", "ruleset_key", "pokemon_key", "pokemon_id", "pokemon_name", "hp", "attack",
         "defense", "special_attack", "special_defense", "speed", "base_stat_total", "primary_offense",
         "weaknesses", "resistances", "immunities"],
        lambda: (F.col("hp") <= 0) | (F.col("attack") <= 0) | (F.col("defense") <= 0)
        | (F.col("special_attack") <= 0) | (F.col("special_defense") <= 0) | (F.col("speed") <= 0)
        | (F.col("base_stat_total") != F.col("hp") + F.col("attack") + F.col("defense") + F.col("special_attack")
           + F.col("special_defense") + F.col("speed")),
        ["pokemon_battle_stats_key"],
    ),
    "dim_move": ProductGate(
        ["move_key", "move_id", "move_name", "priority"],
        lambda: (~F.col("accuracy_pct").between(0, 100)) | (~F.col("effect_chance_pct").between(0, 100))
        | (F.col("pp") < 0) | (F.col("power") < 0) | (F.col("expected_power") < 0),
        ["move_key"],
    ),
    "bridge_pokemon_move": ProductGate(
        ["pokemon_move_key", "pokemon_key", "pokemon_id", "move_key", "move_id", "move_name", "priority",
         "learn_method_id", "learn_method_name", "level_learned_at", "ruleset_key", "ruleset_id"],
        lambda: (F.col("level_learned_at") < 0)
        | (F.col("ruleset_key") != F.concat(F.lit("ruleset|"), F.col("ruleset_id"))),
        ["pokemon_move_key"],
    ),
}


def gate(product: str, table: DataFrame) -> DataFrame:
    """Gate counts of a product: technical NULLs, range breaches, repeated keys."""
    g = GATES[product]
    return check_table(table, g.required, g.range_broken(), g.key, duplicates="repeated")
