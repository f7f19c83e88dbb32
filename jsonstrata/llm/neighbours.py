"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Centroids come from a bounded sample, split at medians so that lists have about
equal size.  A vector near the border of several lists is posted to each of them.
Centroids are found by walking an in-memory neighbour graph; a query reads the
lists whose distance is within a ratio of the nearest one's.  Equal vectors are
indexed once, and a list that grew too long is read in parts, so no task depends
on how often a vector occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonstrata.llm.tables import read_table, stored

# Vectors sampled to place the centroids, and sampled vectors per list.
SAMPLE, MAX_LISTS = 20_000, 2048
LIST_SIZE = 400
DEGREE, BEAM = 24, 48
# Lists a vector is posted to and a query reads: at most so many, within this ratio of the nearest distance.
POSTED, POST_RATIO = 6, 1.15
PROBED, PROBE_RATIO = 40, 1.6


@dataclass
class ListIndex:
    """Centroids, their neighbour graph and the length that all lifted vectors share."""

    centroids: np.ndarray
    graph: np.ndarray
    length: float

    @staticmethod
    def build(vectors: np.ndarray, length: float, lists: int) -> ListIndex:
        """Halve ``vectors`` at the median of their main spread until there are ``lists`` parts."""
        lifted, parts, rng = _lift(vectors, length), [np.arange(len(vectors))], np.random.default_rng(3)
        while len(parts) < lists:
            parts.sort(key=len)
            part = parts.pop()
            if len(part) < 2:
                parts.append(part)
                break
            own = lifted[part] - lifted[part].mean(axis=0)
            axis = rng.normal(size=own.shape[1])
            for _ in range(8):
                axis = own.T @ (own @ axis)
                axis /= np.linalg.norm(axis) or 1.0
            order = np.argsort(own @ axis, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        centroids = np.stack([lifted[p].mean(axis=0) for p in parts])
        near = np.argsort(_distances(centroids, centroids), axis=1)[:, 1 : DEGREE + 1]
        far = rng.integers(0, len(parts), (len(parts), 4))  # a few long links keep the graph connected
        return ListIndex(centroids, np.hstack([near, far]), length)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists and distances for each lifted vector, nearest first, by a beam search over the graph."""
        width = min(BEAM, len(self.centroids))
        entry = np.linspace(0, len(self.centroids) - 1, width).astype(int)
        beam = np.tile(entry, (len(vectors), 1))
        rows = np.arange(len(vectors))[:, None]
        distance = np.full((len(vectors), len(self.centroids)), np.inf)  # of the lists reached so far
        reached = np.zeros(distance.shape, dtype=bool)
        while True:
            before = reached.copy()
            reached[rows, beam] = True
            reached[rows, self.graph[beam].reshape(len(beam), -1)] = True
            row, place = np.nonzero(reached & ~before)
            distance[row, place] = np.sqrt(((self.centroids[place] - vectors[row]) ** 2).sum(axis=1))
            found = np.argsort(distance, axis=1, kind="stable")[:, :width]
            if (found == beam).all():
                return found, np.take_along_axis(distance, found, axis=1)
            beam = found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _lift(vectors: np.ndarray, length: float) -> np.ndarray:
    """Add a coordinate that gives all vectors one length: the nearest is then that of largest inner product."""
    rest = np.maximum(length**2 - (vectors**2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _routes(df: DataFrame, index: ListIndex, most: int, ratio: float, query: bool) -> DataFrame:
    """A row ``key, vector, list`` for each list that a vector is posted to or, as a query, reads."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 64):
                part = frame.iloc[at : at + 64]
                vectors = np.stack(part["vector"]).astype(np.float64)
                if query:  # only a query's direction matters
                    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
                    lifted = np.hstack([vectors / norm * index.length, np.zeros((len(vectors), 1))])
                else:
                    lifted = _lift(vectors, index.length)
                lists, distance = index.nearest(lifted)
                chosen = distance[:, :most] <= ratio * distance[:, :1] + 1e-12
                row, place = np.nonzero(chosen)
                yield part.iloc[row].assign(list=lists[row, place])

    return df.select("key", "vector").mapInPandas(run, "key long, vector array<double>, list int")


def _best(k: int) -> object:
    """The ``k`` vectors of one list part with the largest inner product for each of its queries."""

    def run(posted: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(posted) or not len(queries):
            return pd.DataFrame({"query": [], "key": [], "score": []}).astype({"query": "int64", "key": "int64"})
        keys, vectors = posted["key"].to_numpy(), np.stack(posted["vector"])
        found = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at : at + 512]
            scores = np.stack(part["vector"]) @ vectors.T
            last = min(k, len(keys)) - 1
            least = -np.partition(-scores, last, axis=1)[:, last : last + 1]
            row, place = np.nonzero(scores >= least)  # ties at the border stay
            found.append(pd.DataFrame({"query": part["key"].to_numpy()[row], "key": keys[place], "score": scores[row, place]}))
        return pd.concat(found)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each of ``queries``.

    Both inputs have ``vec_id, embedding``; a vector is no neighbour of its own
    id.  Score is the inner product in double precision; ties go to the smaller
    id.  Vectors that are NULL, zero, hold a NULL or non-finite component, or have
    another dimension than most, take no part.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select("vec_id", vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
        # -0.0 and 0.0 are the same component.
        return df.withColumn("vector", F.transform("vector", lambda x: x + 0.0)).withColumn("key", F.xxhash64("vector"))

    spark = vectors.sparkSession
    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == size["size"]) for df in (rows, asked))
    distinct = stored(rows.groupBy("key").agg(F.first("vector").alias("vector")), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    many, longest = distinct.agg(F.count(F.lit(1)), F.max(squares)).first()
    sample = distinct.orderBy("key").limit(SAMPLE).toPandas()
    lists = min(MAX_LISTS, -(-many // LIST_SIZE), len(sample))
    index = ListIndex.build(np.stack(sample["vector"]), float(np.sqrt(longest)), lists)

    posted = stored(_routes(distinct, index, POSTED, POST_RATIO, query=False), "postings")
    parts = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / (8 * LIST_SIZE)).cast("int").alias("parts"))
    posted = posted.join(F.broadcast(parts), "list").withColumn("part", F.pmod("key", "parts").cast("int"))
    probes = _routes(asked.groupBy("key").agg(F.first("vector").alias("vector")), index, PROBED, PROBE_RATIO, query=True)
    probes = probes.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (
        posted.select("list", "part", "key", "vector").groupBy("list", "part")
        .cogroup(probes.select("list", "part", "key", "vector").groupBy("list", "part"))
        .applyInPandas(_best(k + 1), "query long, key long, score double")
    )
    found = found.groupBy("query", "key").agg(F.max("score").alias("score"))

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    by_id = Window.partitionBy("key").orderBy("vec_id")
    members = rows.select("key", "vec_id").withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1).drop("_n")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.join(members, "key").withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1)
    top = top.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("found"))
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(top, "query")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    answers = answers.select("query_id", F.posexplode(others).alias("place", "one"))
    return answers.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
