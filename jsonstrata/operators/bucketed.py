"""Keyed Parquet tables in hash buckets, of which a merge rewrites only those that change.

A snapshot is a manifest: the number of buckets and, for each bucket with rows, the
folder that holds them.  Merging a new state of the table compares keys and hashes
first.  Buckets in which a row was inserted, updated or deleted get a new folder;
the new manifest takes all others over from the old one.  Folders are never changed
after they are written, so readers of an older snapshot are not disturbed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.operators.merge import ACTION, sync_changed

ROWS_PER_BUCKET = 1_000_000
# A table is dealt into more buckets once they hold so many times the intended rows.
OVERFULL = 4
ACTIONS = ("insert", "update", "delete", "unchanged")


@dataclass(frozen=True)
class Snapshot:
    """Where the rows of a table are, by bucket."""

    buckets: int
    folders: dict[str, str]
    schema: dict

    def read(self, spark: SparkSession, only: Sequence[str] | None = None) -> DataFrame:
        """The table, or some of its buckets."""
        folders = sorted({f for b, f in self.folders.items() if only is None or b in only})
        schema = T.StructType.fromJson(self.schema)
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "manifest string").coalesce(1).write.text(path)


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    return Snapshot(**json.loads(spark.read.text(path).first()[0]))


@dataclass(frozen=True)
class Merged:
    """The outcome of a merge: the next snapshot, rows by action, and the buckets written."""

    snapshot: Snapshot
    counts: dict[str, int]
    written: list[str]


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_buckets(
    before: Snapshot | None, source: DataFrame, keys: Sequence[str], hash_col: str, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> Merged:
    """Bring a table to the state of ``source``; rows whose hash did not change stay as they are.

    New rows are written below ``folder``, which must not exist yet.  The snapshot
    returned is not saved, so the caller can check the next state first.
    """
    spark, schema = source.sparkSession, source.schema
    if before is None or before.schema != schema.jsonValue():
        return _rewritten(None, source, keys, hash_col, folder, rows_per_bucket)
    target = before.read(spark)
    narrow = [*keys, hash_col]
    actions = sync_changed(target.select(*narrow), source.select(*narrow), keys, hash_col)
    per_bucket = actions.groupBy(_bucket(keys, before.buckets).alias("bucket"), ACTION).count().collect()
    counts = {a: sum(r["count"] for r in per_bucket if r[ACTION] == a) for a in ACTIONS}
    if sum(counts.values()) - counts["delete"] > OVERFULL * rows_per_bucket * before.buckets:
        return _rewritten(target, source, keys, hash_col, folder, rows_per_bucket)
    touched = sorted({r["bucket"] for r in per_bucket if r[ACTION] != "unchanged"})
    if not touched:
        return Merged(before, counts, [])
    names = [str(b) for b in touched]
    new = source.where(_bucket(keys, before.buckets).isin(touched))
    merged = sync_changed(before.read(spark, names), new, keys, hash_col).where(F.col(ACTION) != "delete").drop(ACTION)
    written = _write(merged, keys, before.buckets, folder)
    kept = {b: f for b, f in before.folders.items() if b not in names}
    return Merged(Snapshot(before.buckets, kept | written, before.schema), counts, names)


def _rewritten(target: DataFrame | None, source: DataFrame, keys: Sequence[str], hash_col: str, folder: str, rows_per_bucket: int) -> Merged:
    """The whole table in new buckets, as many as its size asks for."""
    merged = sync_changed(target, source, keys, hash_col)
    counts = {r[ACTION]: r["count"] for r in merged.groupBy(ACTION).count().collect()}
    counts = {a: counts.get(a, 0) for a in ACTIONS}
    buckets = 1 + (sum(counts.values()) - counts["delete"]) // rows_per_bucket
    written = _write(merged.where(F.col(ACTION) != "delete").drop(ACTION), keys, buckets, folder)
    return Merged(Snapshot(buckets, written, source.schema.jsonValue()), counts, sorted(written))


def _write(rows: DataFrame, keys: Sequence[str], buckets: int, folder: str) -> dict[str, str]:
    """Write rows by bucket; returns the folder of every bucket that has any."""
    placed = rows.withColumn("_bucket", _bucket(keys, buckets))
    placed = placed.repartition("_bucket") if buckets > 1 else placed
    placed.write.partitionBy("_bucket").parquet(folder)
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName().startswith("_bucket=")]
    return {name.split("=")[1]: f"{folder}/{name}" for name in names}
