"""Removal of long passages that occur more than once in a corpus.

A passage repeats when a window of consecutive words also starts anywhere else.
Windows are not compared one by one.  Word positions whose remainder modulo
``PERIOD`` lies in a *difference cover* are anchors: whatever the distance of two
equal windows, some offset inside them puts an anchor at both.  So only a short
run of words at each anchor is hashed and shuffled; around the anchors that two
places share, the windows are extended to their full length and compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table, schema_of
from jsonstrata.llm.words import mix, run_hashes, texts_as_bytes, word_hashes, word_spans

# Every difference modulo 21 is a difference of two of these remainders.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _hits(keys: list[int], hashes: list[np.ndarray], places: list[np.ndarray], known: list[bool]) -> pa.RecordBatch:
    """One row for each hashed place of a batch, with repeats inside the batch settled.

    A place whose hash occurs again in the batch is marked ``repeated`` and dealt
    out by itself; one row without a place stands for all of them, so that a
    very common passage reaches the comparison once per batch.
    """
    value = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    place = np.concatenate(places) if places else np.zeros(0, np.int64)
    sizes = [len(h) for h in hashes]
    key = np.repeat(np.array(keys, np.int64), sizes)
    settled = np.repeat(np.array(known, bool), sizes)
    distinct, group, count = np.unique(value, return_inverse=True, return_counts=True)
    shared = np.zeros(len(distinct), bool)
    shared[group[settled]] = True
    shared |= count > 1
    repeated, witness = shared[group], distinct[shared]
    kept = ~settled  # places known to repeat need no answer, only their witness
    own = np.where(repeated, mix(key.view(np.uint64) + place.astype(np.uint64)), value)[kept]
    blank = len(witness)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([own, witness]).view(np.int64)),
            pa.array(np.concatenate([key[kept], np.zeros(blank, np.int64)])),
            pa.array(np.concatenate([place[kept], np.full(blank, -1)]).astype(np.int32)),
            pa.array(np.concatenate([repeated[kept], np.zeros(blank, bool)])),
        ],
        names=["hash", "key", "place", "repeated"],
    )


HITS = "hash long, key long, place int, repeated boolean"


def _repeated_places(hits: DataFrame) -> DataFrame:
    """``key, places``: for each text the hashed places whose hash occurs elsewhere too."""
    again = F.count(F.lit(1)).over(Window.partitionBy("hash")) > 1
    found = hits.withColumn("again", again).where("place >= 0 and (again or repeated)")
    return found.groupBy("key").agg(F.collect_list("place").alias("places"))


def _anchors(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    length = window - PERIOD + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, places = [], [], []
            for key, text in zip(batch.column("key").to_pylist(), texts_as_bytes(batch.column("text"))):
                found = run_hashes(word_hashes(text), length)
                at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
                keys.append(key)
                hashes.append(found[at])
                places.append(at)
            yield _hits(keys, hashes, places, [False] * len(keys))

    return run


def _windows(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, places = [], [], []
            for key, text, anchors in zip(batch.column("key").to_pylist(), texts_as_bytes(batch.column("text")), batch.column("places")):
                found = run_hashes(word_hashes(text), window)
                near = np.zeros(len(found) + 1, np.int32)
                anchors = anchors.values.to_numpy()
                np.add.at(near, np.clip(anchors - PERIOD + 1, 0, len(found)), 1)
                np.add.at(near, np.clip(anchors + 1, 0, len(found)), -1)
                at = np.flatnonzero(np.cumsum(near[:-1]))
                keys.append(key)
                hashes.append(found[at])
                places.append(at)
            yield _hits(keys, hashes, places, [c > 1 for c in batch.column("copies").to_pylist()])

    return run


def _strip(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            copies = batch.column("copies").to_pylist()
            for text, places, many in zip(texts_as_bytes(batch.column("text")), batch.column("places"), copies):
                starts, ends = word_spans(text)
                total = len(starts)
                covered = np.zeros(total + 1, np.int32)
                if many != 1 and total >= window:  # the same text exists again: every window repeats
                    covered[:] = 1
                elif places.is_valid:
                    at = places.values.to_numpy()
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                    covered = np.cumsum(covered)
                raw, left = text.tobytes(), np.flatnonzero(covered[:total] == 0)
                n_words.append(total)
                n_removed.append(total - len(left))
                if len(left) < total:  # stretches of kept words keep the white space between them
                    first = left[np.diff(left, prepend=-2) > 1]
                    last = left[np.diff(left, append=total + 1) > 1]
                    raw = b" ".join([raw[s:e] for s, e in zip(starts[first].tolist(), ends[last].tolist())])
                kept.append(raw.decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id, text``).

    Each word inside a window of ``window`` words that also starts anywhere else
    in the input, the same text included, is removed; a gap closes to one space.
    A NULL text has no words; repeated rows and texts that exist
    twice lose all their windows; texts shorter than a window lose nothing.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    # One row stands for all copies of a text; the others need no comparison.
    leads = (
        docs.groupBy(F.xxhash64("text").alias("_h"), F.hash("text").alias("_g"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"))
        .select("key", "copies")
    )
    texts = docs.repartition("key")  # dealt out once; the three steps below share it
    compared = texts.join(leads, "key")
    anchors = compared.mapInArrow(_anchors(window), HITS)
    windows = compared.join(_repeated_places(anchors), "key").mapInArrow(_windows(window), HITS)
    marked = texts.join(leads, "key", "left").join(_repeated_places(windows), "key", "left")
    schema = schema_of(docs.select("doc_id"), "n_words long, n_removed long, kept_text string")
    return marked.mapInArrow(_strip(window), schema)


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once windows of 35 repeated words are removed."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"), 35)
    words = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
