"""Cross-table integrity rules over the normalised tables, settled together in one pass.

Every table hands over the ids it holds, each tagged with the kind of thing it names and
the column it comes from.  One grouped count per id then answers all rules, so each
table is read once however many rules it takes part in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that name something, by table: the kind of thing is the table that describes it.
IDS = {
    "pokemon": {"pokemon_id": "pokemon", "species_id": "pokemon_species"},
    "pokemon_species": {"species_id": "pokemon_species"},
    "type": {"type_id": "type"},
    "stat": {"stat_id": "stat"},
    "ability": {"ability_id": "ability"},
    "move": {"move_id": "move"},
    "pokemon_type": {"pokemon_id": "pokemon", "type_id": "type"},
    "pokemon_stat": {"pokemon_id": "pokemon", "stat_id": "stat"},
    "pokemon_ability": {"pokemon_id": "pokemon", "ability_id": "ability"},
    "pokemon_move": {"pokemon_id": "pokemon", "move_id": "move"},
    "type_damage_relation": {"source_type_id": "type", "target_type_id": "type"},
}
DEFAULT = "pokemon.is_default"


def _own_id(kind: str) -> str:
    """The column by which a table describes its own rows."""
    return f"{kind}.{next(c for c, k in IDS[kind].items() if k == kind)}"


def _rows(source: str) -> Column:
    """Rows that hold the id in the column ``source``."""
    return F.coalesce(F.col("holders")[source], F.lit(0))


def rules() -> dict[str, Column]:
    """Violating rows that one id accounts for, by rule name; repeats count."""
    found = {}
    for table, ids in IDS.items():
        for column, kind in ids.items():
            source, parent = f"{table}.{column}", _own_id(kind)
            if source != parent:
                found[f"{source} -> {parent}"] = F.when((F.col("kind") == kind) & (_rows(parent) == 0), _rows(source))
    creature = F.col("kind") == "pokemon"
    pokemon, stats = _rows("pokemon.pokemon_id"), _rows("pokemon_stat.pokemon_id")
    return found | {
        "pokemon must have at least one type": F.when(creature & (_rows("pokemon_type.pokemon_id") == 0), pokemon),
        "pokemon must have stats": F.when(creature & (stats == 0), pokemon),
        "default pokemon must have exactly six stats": F.when(creature & (stats != 6), _rows(DEFAULT)),
    }


def check_integrity(table: Callable[[str], DataFrame]) -> DataFrame:
    """``rule_name, violation_count`` for every broken rule; ``table(name)`` returns a normalised table.

    A missing (NULL) id refers to nothing and breaks no rule.
    """

    def held(name: str) -> DataFrame:
        named = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id"), F.lit(f"{name}.{c}").alias("source")) for c, kind in IDS[name].items()]
        if name == "pokemon":
            default = F.when(F.col("is_default"), F.col("pokemon_id"))
            named.append(F.struct(F.lit("pokemon").alias("kind"), default.alias("id"), F.lit(DEFAULT).alias("source")))
        return table(name).select(F.inline(F.array(*named))).where("id is not null")

    # Counted by column first, which combines before the shuffle; an id then has a handful of rows.
    counts = reduce(DataFrame.unionByName, map(held, IDS)).groupBy("kind", "id", "source").count()
    per_id = counts.groupBy("kind", "id").agg(F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("holders"))
    totals = per_id.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"r{i}") for i, c in enumerate(rules().values())])
    rows = [F.struct(F.lit(name).alias("rule_name"), F.col(f"r{i}").alias("violation_count")) for i, name in enumerate(rules())]
    return totals.select(F.inline(F.array(*rows))).where("violation_count > 0")
