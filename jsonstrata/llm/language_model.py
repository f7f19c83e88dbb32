"""Scoring of texts by a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it; all of them share one
parent, a restaurant for the whole corpus.  Customers are the counted tokens; how
many tables a word has is sampled, in turn for the pairs and for their parent.
Counts come from every training token, and every pair of neighbours that occurs
in training has its own.  Pairs and words are tables that grow with the corpus: a
text meets its own in a join.  Only the most frequent ones, which would be asked
for all the time, are at hand wherever a text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.llm.tables import discard, read_table, stored
from jsonstrata.llm.words import mix, texts_as_bytes, word_hashes

# Words and pairs whose values are at hand while texts are scored; all others are joined.
FREQUENT, FREQUENT_PAIRS = 1 << 15, 1 << 17
DISCOUNT, STRENGTH = 0.7, 10.0
# How often pairs and parent are seated in turn, and draws averaged each time.
ROUNDS, DRAWS = 2, 8
# The token that ends every text; it is also what the first word follows.
END = np.uint64(0x5851F42D4C957F2D)
# Tokens worked on at a time.
PART = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(text: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text with A-Z in lower case, then the end token."""
    return np.append(word_hashes(_LOWER[text]), END)


def _parts(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Tokens of consecutive texts, about ``PART`` at a time, and the place of the first text."""
    first, found, size = 0, [], 0
    for text in texts_as_bytes(column):
        found.append(tokens(text))
        size += len(found[-1])
        if size >= PART:
            yield first, found
            first, found, size = first + len(found), [], 0
    if found:
        yield first, found


def _neighbours(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's predecessor, the tokens, and the keys of these pairs."""
    before, word = np.concatenate([np.roll(t, 1) for t in texts]), np.concatenate(texts)
    return before, word, (before << np.uint64(1) | before >> np.uint64(63)) ^ word


def _pair_key() -> Column:
    """The key of a pair ``before, word``, as above."""
    turned = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))
    return turned.bitwiseXOR(F.col("word"))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``before, word, n``: every distinct pair of neighbouring tokens of the column ``text`` and its count."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _parts(batch.column(0)):
                before, word, key = _neighbours(found)
                order = np.argsort(key)
                first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
                n = np.diff(np.append(first, len(key)))
                columns = before[order[first]].view(np.int64), word[order[first]].view(np.int64), n.astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["before", "word", "n"])

    pairs = texts.select(F.col("text").cast("string")).mapInArrow(run, "before long, word long, n long")
    return pairs.groupBy("before", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Seat every word's customers anew and return its number of tables.

    A customer opens a table in proportion to ``opening``, the parent's share of
    the word, and joins one in proportion to those seated.  Customers sit down in
    groups that grow by an eighth, so a word of n takes O(log n) draws.
    """
    seated = np.minimum(customers, 1).astype(np.int64)
    found = seated.astype(np.float64)
    active = np.flatnonzero(customers > seated)
    while len(active):
        group = np.minimum(np.maximum(seated[active] // 8, 1), customers[active] - seated[active])
        join = np.maximum(seated[active] - DISCOUNT * found[active], 1e-9)
        found[active] += rng.binomial(group, opening[active] / (opening[active] + join))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return found


def _seat_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``before, word, n, tables`` of pairs that occur more than once, seated under their parent."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n, rng = frame["n"].to_numpy(), np.random.default_rng(len(frame))
            opening = frame.pop("opening").to_numpy() * frame.pop("p").to_numpy()
            yield frame.assign(tables=sum(seat(n, opening, rng) for _ in range(DRAWS)) / DRAWS)

    return _with_parent(pairs, words).mapInPandas(run, "before long, word long, n long, tables double")


def _with_parent(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with ``p``, the parent's probability of the word, and ``opening``, the weight of the parent."""
    return pairs.join(words.select("word", "p"), "word").join(words.select(F.col("word").alias("before"), "opening"), "before").select(*pairs.columns, "p", "opening")


@dataclass
class Words:
    """The restaurant of the whole corpus.

    ``table`` has for every word its count ``n``, its probability ``p`` and, for what
    follows it, the weight ``opening`` of new tables; ``unseen`` is the probability of a new word.
    """

    table: DataFrame
    total: int
    distinct: int
    unseen: float


def _shares(pairs: DataFrame) -> DataFrame:
    """``word, n, served, own``: tables of all ``pairs`` that serve a word, and tables of the restaurant it has itself."""
    served = pairs.select("word", "n", F.col("tables").alias("served"), F.lit(0.0).alias("own"))
    own = pairs.select(F.col("before").alias("word"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("served"), F.col("tables").alias("own"))
    return _added(served.unionByName(own))


def _added(shares: DataFrame) -> DataFrame:
    return shares.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "served", "own")])


def _seat_words(shares: DataFrame) -> Words:
    """Seat the parent, whose customers are the tables of all pairs."""
    words = _added(shares).withColumn("served", F.round("served").cast("long"))
    words = stored(words, "words")
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    distinct, total, customers = words.agg(F.count(F.lit(1)), zero("n"), zero("served")).first()

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n, rng = frame["served"].to_numpy(), np.random.default_rng(len(frame))
            tables = np.minimum(n, 1).astype(np.float64)
            for _ in range(DRAWS):
                # The batch stands for the whole restaurant: its tables are scaled up.
                every = tables.sum() * customers / max(n.sum(), 1)
                tables = seat(n, np.full(len(n), (STRENGTH + DISCOUNT * every) / (distinct + 1)), rng)
            yield frame.assign(tables=tables)

    seated = stored(words.mapInPandas(run, "word long, n long, served long, own double, tables double"), "seated_words")
    discard(words)
    uniform = (STRENGTH + DISCOUNT * float(seated.agg(zero("tables")).first()[0])) / (distinct + 1)
    p = (F.col("served") - DISCOUNT * F.col("tables") + uniform) / (STRENGTH + customers)
    table = seated.select("word", "n", p.alias("p"), (STRENGTH + DISCOUNT * F.col("own")).alias("opening"))
    return Words(table, int(total), distinct, uniform / (STRENGTH + customers))


def fit(training: DataFrame) -> tuple[DataFrame, Words]:
    """Seated pairs (``before, word, n, tables``) and words of the column ``text``."""
    pairs = stored(count_pairs(training), "pair_counts")
    # A pair that occurs once has one table, however the others are seated.
    seated = pairs.withColumn("tables", F.lit(1.0))
    once, again = seated.where("n = 1"), seated.where("n > 1")
    shares = stored(_shares(once), "shares")
    words = _seat_words(shares.unionByName(_shares(again)))
    for _ in range(ROUNDS):
        again = stored(_seat_pairs(again.drop("tables"), words.table), "seated_pairs")
        words = _seat_words(shares.unionByName(_shares(again)))
    discard(shares)
    return once.unionByName(again), words


def pair_gains(pairs: DataFrame, words: Words) -> DataFrame:
    """``key, n, value``: how much likelier (log10) a word is after its predecessor than the parent alone makes it."""
    own = F.col("n") - DISCOUNT * F.col("tables")
    return _with_parent(pairs, words.table).select(_pair_key().alias("key"), "n", F.log10(1 + own / (F.col("opening") * F.col("p"))).alias("value"))


def word_values(words: Words) -> DataFrame:
    """``key, n, value``: log10 of a word's probability in the parent and of the parent's weight after the word."""
    return words.table.select(F.col("word").alias("key"), "n", (F.log10("p") + F.log10(F.col("opening") / (STRENGTH + F.col("n")))).alias("value"))


class AtHand:
    """The most frequent rows of a table ``key, n, value``, to be looked up in arrays."""

    def __init__(self, table: DataFrame, many: int):
        top = table.orderBy(F.desc("n"), "key").limit(many).toPandas()
        keys = top["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        # The last entry is for keys that are not here.
        self.n, self.value = (np.append(top[c].to_numpy(np.float64)[order], 0.0) for c in ("n", "value"))

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """Index of every key, and ``len(self.keys)`` for those that are not here."""
        if not len(self.keys):
            return np.zeros(len(keys), int)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``training`` has the column ``text`` to learn from.  A NULL text is empty and
    holds the end token alone.  ``base_score`` is the add-one unigram score;
    both scores are log10 probabilities of the whole text.
    """
    pairs, words = fit(training)
    gains, values, unseen = stored(pair_gains(pairs, words), "pair_gains"), word_values(words), float(np.log10(words.unseen))
    top_words, top_pairs = AtHand(values, FREQUENT), AtHand(gains, FREQUENT_PAIRS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("row").to_numpy()
            for first, found in _parts(batch.column("text")):
                lengths = np.array([len(t) for t in found])
                starts, rows = np.cumsum(lengths) - lengths, numbers[first : first + len(found)]
                _, word, pair = _neighbours(found)
                place, pair_place = top_words.locate(word), top_pairs.locate(pair)
                rare, rare_pair = place == len(top_words.keys), pair_place == len(top_pairs.keys)
                # The first rows carry what is at hand of every text, the others ask for the rest.
                score = np.where(rare, unseen, top_words.value[place]) + top_pairs.value[pair_place]
                sums = [np.add.reduceat(x, starts) for x in (~rare * 1.0, np.log10(top_words.n + 1)[place], score)]
                each = np.repeat(rows, lengths)
                asked = np.concatenate([mix(rows.view(np.uint64)), word[rare], pair[rare_pair]]).view(np.int64)
                empty = pa.nulls(len(asked) - len(rows), pa.float64())
                own = [pa.concat_arrays([pa.array(x.astype(np.float64)), empty]) for x in (lengths, *sums)]
                columns = [pa.array(np.concatenate([rows, each[rare], each[rare_pair]])), *own, pa.array(asked)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n_tokens", "n_known", "known", "score", "key"])

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select("row", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "row long, n_tokens double, n_known double, known double, score double, key long"
    )
    joined = values.unionByName(gains.withColumn("n", F.lit(None).cast("long")))
    # Words that training lacks count as unseen above; the others are told from those here.
    joined = joined.select("key", "n", F.when(F.col("n").isNotNull(), F.col("value") - unseen).otherwise(F.col("value")).alias("value"))
    sums = parts.join(joined, "key", "left").groupBy("row").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        (F.sum("n_known").cast("long") + F.count("n")).alias("n_known"),
        (F.sum("known") + F.coalesce(F.sum(F.log10(F.col("n") + 1.0)), F.lit(0.0))).alias("known"),
        (F.sum("score") + F.coalesce(F.sum("value"), F.lit(0.0))).alias("score"),
    )
    return numbered.drop("text").join(sums, "row").select(
        *[c for c in docs.columns if c != "text"],
        "n_tokens",
        "n_known",
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("known") - F.col("n_tokens") * np.log10(words.total + words.distinct + 1.0).item()).alias("base_score"),
        "score",
    )


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and unigram scores of every document; a seventh of the documents is held out of learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
