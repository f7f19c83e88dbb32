"""Join of documents whose sets of word n-grams are alike (Jaccard similarity).

Candidates come from a forest of sorted MinHash signatures: each tree orders
documents by its own signature, and documents that share a prefix are
candidates.  The prefix starts at full depth and is shortened until pairs at the
threshold meet in some tree with the target probability.  Candidates form
groups; inside a group every pair of different texts is compared exactly, block
against block, so no link is lost and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.llm.components import connected_components
from jsonstrata.llm.tables import read_table, stored
from jsonstrata.llm.words import mix, shingle_hashes, texts_as_bytes, word_hashes

TREES, DEPTH = 24, 12
# Texts compared with each other in one task.
BLOCK = 768


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix by which pairs at ``threshold`` meet in one of the trees with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _tree_keys(ngram: int, depth: int) -> object:
    """Rows ``tree, text_id``: the tree and prefix that each text lies under."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            seen, ids, keys = set(), [], []
            for text_id, text in zip(batch.column("text_id").to_pylist(), texts_as_bytes(batch.column("text"))):
                shingles = shingle_hashes(word_hashes(text), ngram)
                if text_id in seen or not len(shingles):
                    continue
                seen.add(text_id)
                least = np.full(len(seeds), np.uint64(2**64 - 1))
                for at in range(0, len(shingles), 512):  # in slices that stay in the processor's cache
                    least = np.minimum(least, (shingles[at : at + 512] * seeds[:, None]).min(axis=1))
                prefixes = least.reshape(TREES, depth)
                key = np.arange(TREES, dtype=np.uint64)
                for level in range(depth):
                    key = mix(key * seeds[0] + prefixes[:, level])
                ids.append(text_id)
                keys.append(key.view(np.int64))
            tree = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree), pa.array(np.repeat(np.array(ids, np.int64), TREES))], names=["tree", "text_id"]
            )

    return run


def _shingle_sets(ngram: int) -> object:
    """Replace ``text`` by its packed, sorted n-gram hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_hashes(word_hashes(t), ngram).tobytes() for t in texts_as_bytes(batch.column("text"))]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(packed, pa.binary()))

    return run


def _compare(threshold: float) -> object:
    """Links between the texts of one block, or between those of two."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text_id")
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        crossing = block.min() != block.max()
        links, root, mark = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(distinct), np.int32)
        for i in range(len(rows) if len(rows) > 1 else 0):
            own = codes[starts[i] : starts[i] + sizes[i]]
            mark[own] = 1
            shared = np.add.reduceat(mark[codes], starts)
            mark[own] = 0
            alike = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
            alike[i] = False
            if crossing:
                alike &= block != block[i]
            near = np.flatnonzero(alike)
            if len(near):
                links[i] = copies[near].sum()
                joined = np.unique(root[np.append(near, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        ids = rows["text_id"].to_numpy()
        return pd.DataFrame({"text_id": ids, "links": links, "root": ids[root]})

    return run


def near_document_classes(
    docs: DataFrame, threshold: float = 0.8, ngram: int = 5, recall: float = 0.998
) -> DataFrame:
    """``doc_id, class_id, links`` for every row of ``docs`` (``doc_id, text``).

    ``links`` counts the other rows whose n-gram sets have a Jaccard similarity of
    at least ``threshold``; ``class_id`` is the least ``doc_id`` reachable over
    such links.  Equal texts are linked.  A text with fewer than ``ngram`` words
    is one n-gram; a NULL or blank text has none, no links and its own class.
    """
    docs = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_id"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    depth = prefix_length(threshold, recall)
    leaves = stored(docs.select("text_id", "text").mapInArrow(_tree_keys(ngram, depth), "tree long, text_id long"), "tree_keys")
    hubs = leaves.groupBy("tree").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("_last")).where("hub != _last")
    groups = connected_components(leaves.join(hubs, "tree").where("text_id != hub").select("text_id", "hub"))
    groups = groups.select(F.col("node").alias("text_id"), F.col("component").alias("group"))

    texts = docs.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"))
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "group").join(texts, "text_id")
    members = members.withColumn("block", F.pmod(F.hash("text_id"), "blocks"))
    sets = docs.select("key", "text").join(members, "key").select("text", "text_id", "copies", "group", "block", "blocks")
    sets = sets.mapInArrow(_shingle_sets(ngram), "text_id long, copies long, group long, block int, blocks int, shingles binary")
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = paired.groupBy("group", F.least("block", "other").alias("_i"), F.greatest("block", "other").alias("_j"))
    found = stored(compared.applyInPandas(_compare(threshold), "text_id long, links long, root long"), "links")

    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("text_id", "root")).withColumnRenamed("node", "text_id")
    blank = F.coalesce(F.trim(F.regexp_replace("text", r"[\t-\r]", " ")), F.lit("")) == ""
    rows = docs.select("doc_id", "text_id", blank.alias("blank"))
    rows = rows.join(texts.drop("key"), "text_id").join(links, "text_id", "left").join(classes, "text_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "text_id"))
    named = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return rows.join(named, "component").select(
        "doc_id",
        F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("blank"), F.lit(0)).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )


def near_document_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of near copies (five-word n-grams, similarity 0.8 or more) of every document."""
    return near_document_classes(read_table(spark, base_dir, "documents"))
