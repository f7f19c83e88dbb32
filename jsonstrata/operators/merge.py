"""Merges without MERGE: next table states computed as joins.

Each function returns the next state of a keyed table as a DataFrame with an
``_action`` column, so a merge can be inspected and counted before anything
is written.  Stores such as Parquet then write the next state as a new
snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "_action"


def sync_changed(target: DataFrame | None, source: DataFrame, keys: Sequence[str], hash_col: str) -> DataFrame:
    """Insert new keys, update a key only when its hash changed, delete keys missing from source.

    Unchanged rows keep the target's values (and so their old lineage).  Rows
    are picked whole from one side: a per-column coalesce would undo an
    update to NULL.  ``_action`` is ``insert``, ``update``, ``unchanged`` or
    ``delete``; drop the ``delete`` rows to get the next state.
    """
    cols = source.columns
    if target is None:
        return source.withColumn(ACTION, F.lit("insert"))
    k = [f"__k{i}" for i in range(len(keys))]
    t = target.select(*[F.col(c).alias(a) for c, a in zip(keys, k)], F.struct(*cols).alias("t"))
    s = source.select(*[F.col(c).alias(a) for c, a in zip(keys, k)], F.struct(*cols).alias("s"))
    j = t.join(s, k, "full")
    action = (
        F.when(F.col("t").isNull(), "insert")
        .when(F.col("s").isNull(), "delete")
        .when(F.col(f"t.{hash_col}").eqNullSafe(F.col(f"s.{hash_col}")), "unchanged")
        .otherwise("update")
    )
    picked = F.when(action.isin("insert", "update"), F.col("s")).otherwise(F.col("t"))
    return j.select(picked.alias("row"), action.alias(ACTION)).select(*[F.col(f"row.{c}").alias(c) for c in cols], ACTION)


def sync_snapshot(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update every match, insert new keys, delete missing ones: the next state is the source."""
    if target is None:
        return source.withColumn(ACTION, F.lit("insert"))
    present = target.select(*keys).distinct().withColumn("__present", F.lit(True))
    return source.join(present, list(keys), "left").select(
        *source.columns, F.when(F.col("__present"), "update").otherwise("insert").alias(ACTION)
    )


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source`` and keep the others."""
    if target is None:
        return source
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(source)


def action_counts(next_state: DataFrame) -> DataFrame:
    """One row with the number of rows per merge action."""
    a = F.col(ACTION)
    return next_state.agg(
        F.count_if(a == "insert").alias("inserted_count"),
        F.count_if(a == "update").alias("updated_count"),
        F.count_if(a == "delete").alias("deleted_count"),
        F.count_if(a == "unchanged").alias("unchanged_count"),
        F.count_if(a != "delete").alias("published_count"),
    )
