"""Reports that follow links or compare consecutive versions.

``evolution_lineage`` follows each species' evolves-from link to the root of
its chain by pointer jumping: every round replaces a node's known ancestor by
that ancestor's known ancestor, so a chain of length d settles in about
log2(d) rounds, each a join of the state with itself.  A round reads the
state twice, so the state is stored as a reliable checkpoint after every
round; otherwise the plan would double in size each round.

``type_matchup_changes`` compares each stored version of a type's damage
lists with the previous version of the same type.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import url_id
from jsonstrata.plans.silver import CONTRACTS, DAMAGE_LISTS, NEWEST_ORDER
from jsonstrata.session import checkpoint_root

def evolution_lineage(species: DataFrame) -> DataFrame:
    """Root and depth of each published species' evolves-from chain.

    A link to an unpublished or NULL parent ends the chain.  A chain that
    comes back to a visited species is a cycle: ``in_cycle`` is true and
    root and depth are NULL.
    """
    spark = species.sparkSession
    nodes = species.select("species_id", "evolves_from_species_id").where(F.col("species_id").isNotNull())
    published = nodes.select(F.col("species_id").alias("p")).distinct()
    # Parent only when it is itself published; repeated species rows keep one link (the smallest).
    links = (
        nodes.join(published, nodes["evolves_from_species_id"] == published["p"], "left")
        .groupBy("species_id")
        .agg(F.min("p").alias("parent"))
    )
    checkpoint_root(spark)
    links = links.checkpoint(eager=True)
    n = links.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    # state: node reaches ``anc`` after ``dist`` links; ``anc`` NULL-parent means settled.
    state = links.select(
        "species_id",
        F.coalesce("parent", "species_id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
    )
    parent_of = links.select(F.col("species_id").alias("anc"), F.col("parent").alias("anc_parent"))
    for i in range(rounds):
        step = state.join(parent_of, "anc", "left")
        nxt = state.select(F.col("species_id").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2"))
        # Jump: if the ancestor still has a parent, move to the ancestor's own known ancestor.
        state = step.join(nxt, "anc", "left").select(
            "species_id",
            F.when(F.col("anc_parent").isNotNull(), F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(F.col("anc_parent").isNotNull(), F.col("dist") + F.col("dist2")).otherwise(F.col("dist")).alias("dist"),
        )
        # Each round reads the state twice, so the plan would double per round: cut it.
        state = state.checkpoint(eager=True)
    final = state.join(parent_of, "anc", "left")
    # Settled nodes have reached an ancestor without a published parent; the rest loop.
    in_cycle = F.col("anc_parent").isNotNull() | (F.col("dist") > F.lit(n))
    return final.select(
        "species_id",
        F.when(~in_cycle, F.col("anc")).alias("root_species_id"),
        F.when(~in_cycle, F.col("dist").cast(T.IntegerType())).alias("depth"),
        in_cycle.alias("in_cycle"),
    )


def type_matchup_changes(history: DataFrame) -> DataFrame:
    """Type pairs whose damage multiplier changed between consecutive stored versions.

    Versions of one attacking type (its payload id) are ordered by observation
    time (then ingestion time and hash).  A missing edge counts as 1.0 and a
    target listed twice counts once (its first listing).  Only targets with a
    numeric link id are compared.
    """
    versions = history.where(F.col("endpoint") == "type").select(
        F.from_json("payload_json", CONTRACTS["type"]).alias("payload"), *NEWEST_ORDER
    )
    w = Window.partitionBy("attacking_type_id").orderBy(*NEWEST_ORDER)
    numbered = versions.select(
        F.col("payload.id").alias("attacking_type_id"),
        F.col("payload.damage_relations").alias("rel"),
        "source_observed_at",
        *[c for c in NEWEST_ORDER if c != "source_observed_at"],
    ).where(F.col("attacking_type_id").isNotNull())
    numbered = numbered.withColumn("version", F.row_number().over(w))
    listed = F.concat(
        *[
            F.transform(
                F.coalesce(F.col(f"rel.{name}"), F.array().cast("ARRAY<STRUCT<name: STRING, url: STRING>>")),
                _tagger(order, weight),
            )
            for order, (name, weight) in enumerate(DAMAGE_LISTS)
        ]
    )
    edges = (
        numbered.select("attacking_type_id", "version", F.posexplode(listed).alias("pos", "e"))
        .select(
            "attacking_type_id",
            "version",
            url_id(F.col("e.url")).alias("defending_type_id"),
            F.struct("e.list_order", "pos", "e.weight").alias("ordered"),
        )
        .where(F.col("defending_type_id").isNotNull())
        .groupBy("attacking_type_id", "version", "defending_type_id")
        .agg(F.min("ordered").getField("weight").alias("multiplier"))
    )
    prev = edges.select(
        "attacking_type_id",
        (F.col("version") + 1).alias("version"),
        "defending_type_id",
        F.col("multiplier").alias("old_multiplier"),
    )
    times = numbered.select("attacking_type_id", "version", F.col("source_observed_at").alias("changed_at"))
    one = F.lit(1.0).cast(T.DecimalType(3, 1))
    return (
        edges.join(prev, ["attacking_type_id", "version", "defending_type_id"], "full")
        .join(times.where(F.col("version") > 1), ["attacking_type_id", "version"], "inner")
        .select(
            "attacking_type_id",
            "defending_type_id",
            "changed_at",
            F.coalesce("old_multiplier", one).alias("old_multiplier"),
            F.coalesce("multiplier", one).alias("new_multiplier"),
        )
        .where(F.col("old_multiplier") != F.col("new_multiplier"))
    )


def _tagger(order: int, weight: float):
    # ``transform`` passes the index to two-argument lambdas, so bind the values here.
    return lambda x: F.struct(
        F.lit(order).alias("list_order"), F.lit(weight).cast(T.DecimalType(3, 1)).alias("weight"), x.getField("url").alias("url")
    )
