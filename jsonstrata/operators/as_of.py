"""As-of join: each event meets the state that was current when it happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.operators.ordered import max_before

# Up to so many versions travel to every task, which saves shuffling the events.
BROADCAST_VERSIONS = 10_000


def as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    state: str,
    broadcast_versions: int = BROADCAST_VERSIONS,
) -> DataFrame:
    """Add to each event the ``state`` of the newest version of its ``key`` at ``time``; NULL before the first.

    ``order`` names the columns of ``versions`` that put those of a key in sequence; the
    first is the timestamp from which a version holds, inclusive.  A small table of
    versions is broadcast as one sorted list for each key.  A larger one is merged
    with the events by time, where a key with very many events is split over
    several tasks.  The state must be of a type that can be ordered.
    """
    ranked = F.struct(*order, F.col(state).alias("_state")).alias("_version")
    if versions.limit(broadcast_versions + 1).count() <= broadcast_versions:
        lists = versions.groupBy(key).agg(F.array_sort(F.collect_list(ranked)).alias("_versions"))
        known = F.filter("_versions", lambda v: v[order[0]] <= F.col(time))
        found = events.join(F.broadcast(lists), key, "left")
        return found.withColumn(state, F.get(known, F.size(known) - 1)["_state"]).drop("_versions")
    # Versions sort before the events of the same instant.
    merged = events.select(key, F.struct(*events.columns).alias("_event"), (F.unix_micros(time) * 2 + 1).alias("_at"))
    merged = merged.unionByName(versions.select(key, ranked, (F.unix_micros(order[0]) * 2).alias("_at")), allowMissingColumns=True)
    found = max_before(merged, [key], "_at", "_version", "_newest").where("_event is not null")
    return found.select("_event.*", F.col("_newest._state").alias(state))
