"""Picking versions: newest per key, first sighting per key, new versions only.

"Newest row per key" is written as a grouped ``max`` over a struct whose
leading fields are the ordering columns.  Unlike a ``row_number`` window this
aggregates partially on the map side, so a key holding a large share of the
rows (a resource polled over and over) never lands whole in one task.

Such a ``max`` sorts everything it carries.  Wide columns such as bodies are therefore
left out while versions are picked, and fetched afterwards for the picked rows only
(:func:`fetch_late`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + others])
    agg = F.max(packed) if newest else F.min(packed)
    return (
        df.groupBy(*keys)
        .agg(agg.alias(_PICK))
        .select(*[F.col(k) for k in keys], *[F.col(f"{_PICK}.{c}").alias(c) for c in list(order) + others])
        .select(*df.columns)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (all descending).

    NULLs sort first, so a row with a NULL ordering column loses to any row
    with a value, as with ``ORDER BY ... DESC NULLS LAST``.
    """
    return _pick(df, keys, order, newest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (all ascending)."""
    return _pick(df, keys, order, newest=False)


def fetch_late(picked: DataFrame, rows: DataFrame, keys: Sequence[str], wide: Sequence[str]) -> DataFrame:
    """Add the ``wide`` columns of ``rows`` to the rows picked from them without these columns.

    ``keys`` must tell the rows apart.
    """
    return picked.join(rows.select(*keys, *wide), list(keys))


def append_new_versions(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``history`` yet (what an append stores)."""
    return batch.join(history.select(*keys), list(keys), "left_anti")
