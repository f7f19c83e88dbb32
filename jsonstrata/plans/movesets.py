"""The few moves that together serve a creature best against all types."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.operators.modelling import group_product
from jsonstrata.plans.counters import NO_TYPE

MOVES = 4


def best_set(ids: np.ndarray, forces: np.ndarray, moves: int, choices: dict[tuple[int, int], np.ndarray]) -> tuple[list[int], float]:
    """The set of up to ``moves`` rows whose greatest forces add up to most, and that sum.

    ``ids`` ascend.  Ties go to fewer moves, then to the set whose ids come first.
    ``choices`` keeps the ways to choose so many of so many, in ascending order.
    """
    best: tuple[list[int], float] = ([], -1.0)
    for size in range(1, min(moves, len(ids)) + 1):
        if (len(ids), size) not in choices:
            choices[len(ids), size] = np.array(list(combinations(range(len(ids)), size)), np.intp)
        sets = choices[len(ids), size]
        covered = forces[sets[:, 0]]
        for place in range(1, size):
            covered = np.maximum(covered, forces[sets[:, place]])
        sums = covered.sum(axis=1)
        top = int(sums.argmax())  # the first of equals
        if sums[top] > best[1]:
            best = ids[sets[top]].tolist(), float(sums[top])
    return best


def best_movesets(bridge: DataFrame, types: DataFrame, damage: DataFrame, moves: int = MOVES) -> DataFrame:
    """For each creature and ruleset the moves whose expected damage, summed over all types, is greatest.

    Of the moves of one type only the strongest can be of use, so a creature's choice is
    among as many moves as there are types, however many it can learn.
    """
    strongest = bridge.where("expected_power > 0").groupBy("ruleset_key", "pokemon_id", F.coalesce("type_id", F.lit(NO_TYPE)).alias("type_id")).agg(
        F.max(F.struct("expected_power", (-F.col("move_id")).alias("move"))).alias("best")
    )
    move = F.struct((-F.col("best.move")).alias("move_id"), "type_id", F.col("best.expected_power").cast("double").alias("power"))
    creatures = strongest.groupBy("ruleset_key", "pokemon_id").agg(F.array_sort(F.collect_list(move)).alias("moves"))

    # A matrix of the types, which are few: the published matchup table holds all pairs of them too.
    targets = {r["type_id"]: i for i, r in enumerate(types.select("type_id").distinct().orderBy("type_id").collect())}
    multipliers: dict[int, np.ndarray] = {}
    for source, target, multiplier in group_product(damage, ["source_type_id", "target_type_id"], "damage_multiplier", "m").collect():
        if target in targets:
            multipliers.setdefault(source, np.ones(len(targets)))[targets[target]] = multiplier
    neutral = np.ones(len(targets))

    # The code of this module travels with the task, so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choices: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            found = []
            for known in batch.column("moves").to_pylist():
                forces = np.stack([m["power"] * multipliers.get(m["type_id"], neutral) for m in known])
                found.append(best_set(np.array([m["move_id"] for m in known]), forces, moves, choices))
            chosen = [pa.array([ids for ids, _ in found], pa.list_(pa.int64())), pa.array([total for _, total in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *chosen], names=["ruleset_key", "pokemon_id", "move_ids", "coverage"])

    return creatures.mapInArrow(choose, "ruleset_key string, pokemon_id long, move_ids array<long>, coverage double")
