"""Dealing documents into shards of nearly equal size, equal texts staying together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to the
least-loaded shard, which a heap finds.  Large groups are scheduled one by one.
Those too small to matter for the balance are first gathered into parcels by a hash,
so the schedule has a bounded number of items however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table, stored

# Parcels for each shard.  The loads of two shards can differ by about one parcel.
PARCELS = 1024
# Pieces of a shard that are numbered apart.
PIECES = 1024


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of every item: items by falling size, each into the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], shard))
        placed[item] = shard
    return placed


def deal_into_shards(docs: DataFrame, shards: int = 16, parcels: int = PARCELS) -> DataFrame:
    """``docs`` without ``text``, with ``size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes plus one.  Shards are nearly equal in size;
    only a group of equal texts that outweighs a shard makes its own larger.
    ``slot`` numbers the rows of a shard from 0 without gaps.  NULL counts as the empty text,
    repeated rows stay together, and columns named like the results are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = [c for c in docs.columns if c not in ("text", "size", "text_crc32", "shard", "slot")]
    rows = docs.select(
        F.struct(*own).alias("_row"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_group"),
    )
    rows = stored(rows, "shard_rows")
    units = shards * parcels
    small = F.pmod("_group", F.lit(units)).cast("long")
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most one group for each parcel can be as large as a parcel.
    items = groups.withColumn("large", F.col("bytes") * units >= total)
    items = items.groupBy("large", F.when(F.col("large"), F.col("_group")).otherwise(small).alias("item")).agg(F.sum("bytes"))
    placed = longest_first({(large, item): size for large, item, size in items.collect()}, shards)

    def table(large: bool, key: str, shard: str) -> DataFrame:
        found = [(item, shard) for (is_large, item), shard in placed.items() if is_large == large]
        return F.broadcast(docs.sparkSession.createDataFrame(found, f"{key} long, {shard} int"))

    dealt = rows.withColumn("_parcel", small).join(table(True, "_group", "_alone"), "_group", "left")
    dealt = dealt.join(table(False, "_parcel", "_shared"), "_parcel", "left")
    dealt = dealt.select("_row", "size", "text_crc32", F.coalesce("_alone", "_shared").alias("shard"))
    return _numbered(dealt).select("_row.*", "size", "text_crc32", "shard", "slot")


def _numbered(dealt: DataFrame) -> DataFrame:
    """Add ``slot``: a shard's rows are numbered in pieces, each starting where the one before it ends."""
    # The row with its size and checksum decides the piece, so a large group of copies is spread over many.
    dealt = dealt.withColumn("_piece", F.pmod(F.xxhash64("_row"), F.lit(PIECES)))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("shard", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("_row"))
    numbered = dealt.withColumn("_within", within).join(F.broadcast(starts), ["shard", "_piece"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_within") - 1)


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, sixteen shards balanced by bytes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return deal_into_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
